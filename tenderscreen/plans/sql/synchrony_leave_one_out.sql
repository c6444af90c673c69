WITH
-- include shared/all_bid_pairs
, left_out AS (
  SELECT *, sum(near) OVER rest / sum(crossing) OVER rest AS fraction
  FROM duels WINDOW rest AS (PARTITION BY inn_a, inn_b ROWS BETWEEN UNBOUNDED PRECEDING
                             AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
)
SELECT inn_a, inn_b, count(*) AS procurement_count, sum(crossing)::BIGINT AS cross_pairs,
       sum(near)::BIGINT AS near_pairs, near_pairs / cross_pairs AS near_fraction,
       min(fraction) AS min_fraction, max(fraction) AS max_fraction,
       near_fraction >= 0.1 AND min_fraction < 0.1 AS fragile
FROM left_out GROUP BY inn_a, inn_b HAVING count(*) > 1
