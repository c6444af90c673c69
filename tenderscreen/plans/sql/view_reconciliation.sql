WITH derived AS (
  SELECT DISTINCT key_name, key, true AS in_view FROM (
-- include affiliation_view
  ) UNPIVOT (key FOR key_name IN (procurement_id, contract_id, participant_inn))
),
sources (key_name, key, is_stored) AS (
  SELECT 'procurement_id', procurement_id, true FROM procurements
  UNION SELECT 'contract_id', contract_id, true FROM contracts
  UNION SELECT 'participant_inn', participant_inn, true FROM participants
)
SELECT key_name, count(in_view) AS in_derived, count(is_stored) AS in_source,
       count(*) - count(in_view) AS not_in_derived, count(*) - count(is_stored) AS not_in_source
FROM derived FULL JOIN sources USING (key_name, key) GROUP BY ALL
