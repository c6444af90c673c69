WITH listed AS (
  SELECT procurement_id, generate_subscripts(lots, 1) AS lot_index, unnest(lots) AS lot
  FROM procurements
),
parts AS (
  SELECT procurement_id, lot_index, lot.lot_number, lot.nmck FROM listed WHERE lot IS NOT NULL
  UNION ALL
  SELECT procurement_id, 0, NULL, nmck FROM procurements WHERE coalesce(len(lots), 0) = 0
),
totals AS (
  SELECT l.*, count(contract_id) AS contract_count,
         if(count(contract_price) = count(contract_id), sum(contract_price), NULL) AS contract_total
  FROM parts l LEFT JOIN contracts c
    ON c.procurement_id = l.procurement_id AND (lot_index = 0 OR c.lot_number = l.lot_number)
  GROUP BY ALL
)
SELECT *, 100 * ((nmck - contract_total) / nullif(nmck, 0)) AS reduction_pct FROM totals
