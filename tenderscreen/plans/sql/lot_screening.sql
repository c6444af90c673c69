WITH awarded AS (
-- include lot_reductions
),
lots AS (
  SELECT l.*, region, okpd2, (
    SELECT if(count(DISTINCT supplier_inn) = 1, min(supplier_inn), NULL) FROM contracts c
    WHERE c.procurement_id = l.procurement_id AND (lot_index = 0 OR c.lot_number = l.lot_number)
  ) AS supplier_inn
  FROM awarded l JOIN procurements USING (procurement_id)
),
priced AS (
  SELECT *, count(*) OVER market AS size, quantile_cont(reduction_pct, 0.25) OVER market AS q1,
         quantile_cont(reduction_pct, 0.75) OVER market AS q3
  FROM lots WHERE nmck > 0 AND COLUMNS(['reduction_pct', 'region', 'okpd2']) IS NOT NULL
  WINDOW market AS (PARTITION BY region, okpd2)
),
compared AS (
  SELECT a.procurement_id, a.lot_index,
         CASE WHEN a.size < 5 THEN 'not_assessed'
              WHEN a.reduction_pct > a.q3 + 1.5 * (a.q3 - a.q1) + 1e-9 THEN 'high'
              WHEN a.reduction_pct < a.q1 - 1.5 * (a.q3 - a.q1) - 1e-9 THEN 'low'
              ELSE 'usual' END AS flag,
         count(b.nmck) AS controls, avg(b.reduction_pct) AS control_mean
  FROM priced a LEFT JOIN priced b
    ON a.region = b.region AND a.okpd2 = b.okpd2 AND a.procurement_id <> b.procurement_id
    AND abs(a.nmck - b.nmck) <= least(a.nmck, b.nmck)
  GROUP BY ALL
),
holders AS (SELECT DISTINCT procurement_id, supplier_inn FROM lots),
partners AS (
  FROM (
    SELECT procurement_id, a.supplier_inn, b.supplier_inn AS partner_inn,
           count(*) OVER (PARTITION BY a.supplier_inn, b.supplier_inn) AS shared
    FROM holders a JOIN holders b USING (procurement_id) WHERE a.supplier_inn <> b.supplier_inn
  )
  QUALIFY row_number() OVER (
    PARTITION BY procurement_id, supplier_inn ORDER BY shared DESC, partner_inn
  ) = 1
)
SELECT procurement_id, lot_index, reduction_pct, coalesce(flag, 'not_assessed') AS flag,
       coalesce(controls, 0) AS controls, control_mean, supplier_inn, partner_inn,
       coalesce(shared, 0) AS shared_procurements
FROM lots LEFT JOIN compared USING (procurement_id, lot_index)
LEFT JOIN partners USING (procurement_id, supplier_inn)
