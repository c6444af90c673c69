WITH
-- include shared/winning_reductions
SELECT a.procurement_id, a.reduction_pct, count(b.procurement_id) AS controls,
       avg(b.reduction_pct) AS control_mean, avg(a.reduction_pct - b.reduction_pct) AS difference
FROM reductions a LEFT JOIN reductions b
  ON a.region = b.region AND a.okpd2 = b.okpd2 AND a.procurement_id <> b.procurement_id
  AND abs(a.nmck - b.nmck) <= least(a.nmck, b.nmck)
GROUP BY ALL
