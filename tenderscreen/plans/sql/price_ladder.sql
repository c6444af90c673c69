WITH offers AS (
  SELECT procurement_id, participant_inn, list(price ORDER BY submitted_at, bid_id) AS prices
  FROM bids WHERE submitted_at IS NOT NULL AND price IS NOT NULL GROUP BY ALL
),
signed AS (
  SELECT procurement_id, supplier_inn AS participant_inn, sum(contract_price) AS contract_price
  FROM contracts GROUP BY ALL
),
settled AS (
  SELECT procurement_id, supplier_inn AS participant_inn,
         sum(amount) FILTER (event_type = 'amendment') AS amendments,
         sum(amount) FILTER (event_type = 'act') AS executed_amount
  FROM contracts JOIN (SELECT DISTINCT * FROM execution_events) USING (contract_id) GROUP BY ALL
)
SELECT procurement_id, participant_inn, nmck, prices[1] AS first_bid, prices[-1] AS last_bid,
       final_price,
       min(final_price) FILTER (rank = 1) OVER (PARTITION BY procurement_id) AS winning_price,
       contract_price, contract_price + coalesce(amendments, 0) AS amended_price, executed_amount
FROM participations LEFT JOIN procurements USING (procurement_id)
LEFT JOIN offers USING (procurement_id, participant_inn)
LEFT JOIN signed USING (procurement_id, participant_inn)
LEFT JOIN settled USING (procurement_id, participant_inn)
