WITH fields AS (
  SELECT procurement_id, string_agg(participant_inn, '__' ORDER BY participant_inn) AS members,
         count(*) AS member_count
  FROM participations GROUP BY ALL HAVING count(*) > 1
)
SELECT members, member_count, count(DISTINCT procurement_id) AS procurement_count,
       count(DISTINCT participant_inn) FILTER (rank = 1) AS distinct_winners,
       count(DISTINCT customer_inn) AS customers, count(DISTINCT region) AS regions
FROM fields JOIN participations USING (procurement_id) LEFT JOIN procurements USING (procurement_id)
GROUP BY ALL HAVING procurement_count > 1
