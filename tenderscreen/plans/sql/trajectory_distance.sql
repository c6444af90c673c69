WITH
-- include shared/priced_bids
, grid AS (
  SELECT procurement_id, point, min(micros) + (max(micros) - min(micros)) * point // 4 AS instant
  FROM priced, range(5) t(point) WHERE nmck > 0 GROUP BY procurement_id, point
),
sampled AS (
  SELECT procurement_id, point, participant_inn, arg_max(price / nmck, step_no) AS value
  FROM grid JOIN priced USING (procurement_id) WHERE micros <= instant GROUP BY ALL
)
SELECT procurement_id, a.participant_inn AS inn_a, b.participant_inn AS inn_b, count(*) AS points,
       sqrt(avg((a.value - b.value) ** 2)) AS distance,
       max(abs(a.value - b.value)) AS max_difference
FROM sampled a JOIN sampled b USING (procurement_id, point) WHERE inn_a < inn_b GROUP BY ALL
