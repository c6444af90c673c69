WITH entered AS (
  SELECT procurement_id, participant_inn AS inn, coalesce(rank = 1, false)::INT AS won,
         count(*) OVER (PARTITION BY procurement_id) AS firms
  FROM participations
)
SELECT a.inn AS inn_a, b.inn AS inn_b, c.inn AS inn_c, count(*) AS meetings,
       count(*) FILTER (a.firms = 3) AS alone,
       count(*) FILTER (a.won + b.won + c.won > 0) AS trio_wins,
       max(a.won) + max(b.won) + max(c.won) AS distinct_winners
FROM entered a JOIN entered b USING (procurement_id) JOIN entered c USING (procurement_id)
WHERE a.inn < b.inn AND b.inn < c.inn GROUP BY ALL HAVING count(*) >= 3
