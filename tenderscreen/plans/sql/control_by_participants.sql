WITH priced AS (
  SELECT procurement_id, participant_inn AS rival_inn, rank = 1 AS won,
         100 * ((nmck - final_price) / nmck) AS reduction
  FROM participations JOIN procurements USING (procurement_id)
  WHERE nmck > 0 AND final_price IS NOT NULL
),
presence AS (
  SELECT procurement_id, participant_inn AS focal_inn, true AS present FROM participations
),
pairs AS (
  SELECT focal_inn, rival_inn FROM priced JOIN presence USING (procurement_id)
  WHERE focal_inn <> rival_inn GROUP BY ALL HAVING count(*) > 1
)
SELECT focal_inn, rival_inn, count(present) AS entries_with,
       count(present) FILTER (won) AS wins_with,
       avg(reduction) FILTER (present) AS mean_reduction_with,
       count(*) FILTER (present IS NULL) AS entries_without,
       count(*) FILTER (present IS NULL AND won) AS wins_without,
       avg(reduction) FILTER (present IS NULL) AS mean_reduction_without
FROM pairs JOIN priced USING (rival_inn) LEFT JOIN presence USING (procurement_id, focal_inn)
GROUP BY ALL
