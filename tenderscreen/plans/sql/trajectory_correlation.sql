WITH
-- include shared/priced_bids
, closing AS (
  SELECT procurement_id, participant_inn, floor(micros / 120e6) AS slot,
         arg_max(price, step_no) AS price
  FROM priced GROUP BY ALL
),
changes AS (
  SELECT *, price - lag(price) OVER (PARTITION BY procurement_id, participant_inn ORDER BY slot)
              AS change
  FROM closing QUALIFY change IS NOT NULL
),
shared AS (
  SELECT procurement_id, a.participant_inn AS inn_a, b.participant_inn AS inn_b, a.change AS x,
         b.change AS y
  FROM changes a JOIN changes b USING (procurement_id, slot) WHERE inn_a < inn_b
),
ranked AS (
  SELECT *, rank() OVER (pair ORDER BY x) - rank() OVER (pair ORDER BY x DESC) AS rank_x,
         rank() OVER (pair ORDER BY y) - rank() OVER (pair ORDER BY y DESC) AS rank_y
  FROM shared WINDOW pair AS (PARTITION BY procurement_id, inn_a, inn_b)
),
measured AS (
  SELECT procurement_id, inn_a, inn_b, count(*) AS shared_windows, corr(x, y) AS pearson,
         corr(rank_x, rank_y) AS spearman,
         count(*) >= 3 AND count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 AS is_defined
  FROM ranked GROUP BY ALL
)
SELECT procurement_id, inn_a, inn_b, shared_windows, if(is_defined, pearson, NULL) AS pearson,
       if(is_defined, spearman, NULL) AS spearman
FROM measured
