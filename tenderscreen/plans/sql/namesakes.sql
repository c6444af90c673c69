WITH firms AS (
  SELECT participant_inn AS inn, participant_name AS name,
         regexp_replace(trim(participant_name, ' '), ' +', ' ', 'g') AS clean_name,
         [lower(word) FOR word IN regexp_extract_all(participant_name, '[\pL\p{Nd}]+')
          IF lower(word) NOT IN ('ооо', 'ао', 'пао', 'ип')] AS words
  FROM participants
),
phrases AS (SELECT *, ' ' || array_to_string(words, ' ') || ' ' AS text FROM firms WHERE words > [])
SELECT a.inn AS inn_a, b.inn AS inn_b,
       CASE WHEN a.text = b.text THEN 'equal' WHEN contains(b.text, a.text) THEN 'a_in_b'
            WHEN contains(a.text, b.text) THEN 'b_in_a' END AS relation,
       a.name AS name_a, b.name AS name_b, a.clean_name AS clean_name_a,
       b.clean_name AS clean_name_b
FROM phrases a JOIN phrases b ON a.inn < b.inn WHERE relation IS NOT NULL
