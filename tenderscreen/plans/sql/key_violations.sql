WITH fields (table_name, row_key, field_name, text, is_required, parent) AS (
  SELECT 'procurements', procurement_id, 'procurement_id', procurement_id, true, NULL
  FROM procurements
  UNION ALL
  SELECT 'participants', participant_inn, 'participant_inn', participant_inn, true, NULL
  FROM participants
  UNION ALL
  SELECT 'participations', procurement_id || '__' || participant_inn,
         unnest(['procurement_id', 'participant_inn']), unnest([procurement_id, participant_inn]),
         true, unnest(['procurements', 'participants'])
  FROM participations
  UNION ALL
  SELECT 'contracts', contract_id, unnest(['contract_id', 'procurement_id', 'supplier_inn']),
         unnest([contract_id, procurement_id, supplier_inn]), unnest([true, false, false]),
         unnest([NULL, 'procurements', 'participants'])
  FROM contracts
  UNION ALL
  SELECT 'bids', bid_id, unnest(['bid_id', 'procurement_id', 'participant_inn']),
         unnest([bid_id, procurement_id, participant_inn]), true,
         unnest([NULL, 'procurements', 'participants'])
  FROM bids
)
SELECT table_name, row_key, field_name, 'missing' AS problem
FROM fields WHERE is_required AND coalesce(trim(text, ' '), '') = ''
UNION
SELECT table_name, row_key, field_name, 'invalid' FROM fields
WHERE table_name = 'participants' AND NOT regexp_full_match(text, ' *|\d{10}|\d{12}')
UNION
SELECT table_name, row_key, field_name, 'repeated' FROM fields
WHERE parent IS NULL OR (table_name, parent) = ('participations', 'participants')
GROUP BY ALL HAVING count(*) > 1
UNION
SELECT c.table_name, c.row_key, c.field_name, 'orphan'
FROM fields c ANTI JOIN fields p ON p.table_name = c.parent AND p.row_key = c.text
WHERE c.parent IS NOT NULL AND c.text IS NOT NULL
