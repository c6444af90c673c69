WITH profiles AS (
  SELECT contract_id, supplier_inn,
         count(*) FILTER (event_type = 'act') AS acts,
         count(*) FILTER (event_type = 'payment') AS payments,
         count(*) FILTER (event_type = 'amendment') AS amendments,
         count(*) FILTER (event_type = 'penalty') AS penalties,
         count(*) FILTER (event_type = 'termination') AS terminations,
         count(*) FILTER (event_type = 'unilateral_refusal') AS refusals,
         sum(amount) FILTER (event_type = 'act') AS accepted_amount,
         sum(amount) FILTER (event_type = 'payment') AS paid_amount,
         sum(amount) FILTER (event_type = 'amendment') AS price_change,
         sum(amount) FILTER (event_type = 'penalty') AS penalty_amount,
         max(event_date) AS last_event_on
  FROM contracts LEFT JOIN (SELECT DISTINCT * FROM execution_events) USING (contract_id)
  GROUP BY ALL
)
SELECT *, if(supplier_inn IS NULL, NULL,
             avg((terminations + refusals > 0)::INT) OVER (PARTITION BY supplier_inn))
            AS supplier_broken_share
FROM profiles
