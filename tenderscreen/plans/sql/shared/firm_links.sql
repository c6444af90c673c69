-- Each link between two different firms once, with its ends in order and its period closed.
links AS (
  SELECT DISTINCT *, least(subject_a_inn, subject_b_inn) AS inn_a,
         greatest(subject_a_inn, subject_b_inn) AS inn_b,
         coalesce(valid_from, '-infinity') AS starts, coalesce(valid_to, 'infinity') AS ends,
         status IS DISTINCT FROM 'опровергнуто' AS stands
  FROM corporate_links WHERE subject_a_inn <> subject_b_inn
)
