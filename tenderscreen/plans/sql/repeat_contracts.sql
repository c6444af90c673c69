WITH products AS (
  SELECT c.*, okpd2 FROM contracts c LEFT JOIN procurements USING (procurement_id)
),
breaks AS (
  SELECT contract_id, min(event_date) AS ended_on FROM execution_events
  WHERE event_type IN ('termination', 'unilateral_refusal') AND event_date IS NOT NULL
  GROUP BY ALL
)
SELECT c.contract_id, c.customer_inn, c.supplier_inn, ended_on, n.contract_id AS next_contract_id,
       n.supplier_inn AS next_supplier_inn, n.contract_date - ended_on AS gap_days,
       CASE WHEN n.contract_id IS NULL THEN 'none'
            WHEN c.supplier_inn IS NULL OR n.supplier_inn IS NULL THEN 'unknown'
            WHEN c.supplier_inn = n.supplier_inn THEN 'same_supplier'
            WHEN p.participant_inn IS NOT NULL THEN 'former_rival'
            ELSE 'other' END AS relation
FROM products c JOIN breaks USING (contract_id)
LEFT JOIN products n ON n.customer_inn = c.customer_inn AND n.okpd2 = c.okpd2
  AND n.procurement_id <> c.procurement_id AND n.contract_date >= ended_on
LEFT JOIN participations p
  ON p.procurement_id = c.procurement_id AND p.participant_inn = n.supplier_inn
QUALIFY row_number() OVER (PARTITION BY c.contract_id ORDER BY n.contract_date, n.contract_id) = 1
