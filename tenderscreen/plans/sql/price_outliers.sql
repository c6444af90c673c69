WITH
-- include shared/winning_reductions
, markets AS (
  SELECT region, okpd2, count(*) AS market_size, quantile_cont(reduction_pct, 0.25) AS q1_pct,
         quantile_cont(reduction_pct, 0.75) AS q3_pct
  FROM reductions GROUP BY ALL
)
SELECT * EXCLUDE (nmck),
       CASE WHEN market_size < 5 THEN 'not_assessed'
            WHEN reduction_pct > q3_pct + 1.5 * (q3_pct - q1_pct) + 1e-9 THEN 'high'
            WHEN reduction_pct < q1_pct - 1.5 * (q3_pct - q1_pct) - 1e-9 THEN 'low'
            ELSE 'usual' END AS flag
FROM reductions JOIN markets USING (region, okpd2)
