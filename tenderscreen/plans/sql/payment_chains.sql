WITH RECURSIVE steps AS (
  SELECT DISTINCT contract_id, payer_inn, payee_inn, event_date FROM execution_events
  WHERE event_type IN ('subcontract', 'transfer') AND event_date IS NOT NULL
    AND payer_inn <> payee_inn
),
limits AS (SELECT contract_id, count(DISTINCT payee_inn) AS firms FROM steps GROUP BY ALL),
chains (contract_id, inn, hops, day) AS (
  SELECT contract_id, supplier_inn, 0, DATE '-infinity' FROM contracts
  UNION
  SELECT contract_id, payee_inn, hops + 1, event_date
  FROM chains JOIN steps USING (contract_id) JOIN limits USING (contract_id)
  WHERE payer_inn = inn AND event_date >= day AND hops < firms
)
SELECT contract_id, inn AS reached_inn, supplier_inn, min(hops) AS hops, min(day) AS reached_on,
       count(participant_inn) > 0 AS is_rival
FROM chains JOIN contracts c USING (contract_id)
LEFT JOIN participations p ON p.procurement_id = c.procurement_id AND participant_inn = inn
WHERE inn <> supplier_inn GROUP BY ALL
