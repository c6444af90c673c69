WITH
-- include shared/all_meetings
, clients AS (
  SELECT payee_inn, payer_inn, count(*) AS events, sum(amount) AS amount,
         count(*) OVER (PARTITION BY payee_inn) AS payers
  FROM (SELECT DISTINCT * FROM execution_events)
  WHERE event_type = 'subcontract' AND payer_inn <> payee_inn GROUP BY payee_inn, payer_inn
)
SELECT payee_inn AS subcontractor_inn, inn_a, inn_b, times AS meetings, a.events AS events_a,
       b.events AS events_b, a.amount AS amount_a, b.amount AS amount_b, a.payers
FROM clients a JOIN clients b USING (payee_inn)
JOIN met ON inn_a = a.payer_inn AND inn_b = b.payer_inn
