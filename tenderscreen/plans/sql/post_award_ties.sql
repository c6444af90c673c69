WITH paid AS (
  SELECT c.contract_id, payee_inn AS rival_inn, c.procurement_id, supplier_inn, rank AS rival_rank,
         count(*) AS event_count, sum(amount) AS total_amount, min(event_date) AS first_on
  FROM (SELECT DISTINCT * FROM execution_events) e
  JOIN contracts c ON c.contract_id = e.contract_id AND supplier_inn = payer_inn
  JOIN participations p ON p.procurement_id = c.procurement_id AND participant_inn = payee_inn
  WHERE event_type IN ('subcontract', 'transfer') AND payer_inn <> payee_inn GROUP BY ALL
)
SELECT *, EXISTS (FROM paid b WHERE b.rival_inn = a.supplier_inn AND b.supplier_inn = a.rival_inn)
            AS reciprocal
FROM paid a
