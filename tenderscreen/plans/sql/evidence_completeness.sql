WITH traceable AS (
  FROM source_documents
  WHERE trim(url, ' ') <> '' AND trim(sha256, ' ') <> '' AND downloaded_at IS NOT NULL
),
bidder_items AS (
  SELECT entity_id AS procurement_id, participant_inn, 'application' AS item FROM traceable
  WHERE entity_type = 'procurement' AND document_type = 'application'
  UNION
  SELECT procurement_id, entity_id, 'extract'
  FROM participations p JOIN traceable ON entity_id = p.participant_inn
  WHERE entity_type = 'participant' AND document_type = 'extract'
  UNION
  SELECT procurement_id, participant_inn, 'bids' FROM bids
  WHERE submitted_at IS NOT NULL AND price IS NOT NULL AND step_number IS NOT NULL
  UNION
  SELECT procurement_id, participant_inn, 'traces' FROM bids
  WHERE trim(concat(ip, session_id, device, certificate), ' ') <> ''
),
counted AS (
  SELECT contract_id, procurement_id, supplier_inn, count(DISTINCT participant_inn) AS bidders,
         count(*) FILTER (item = 'application') AS with_application,
         count(*) FILTER (item = 'extract') AS with_extract,
         count(*) FILTER (item = 'bids') AS with_bids,
         count(*) FILTER (item = 'traces') AS with_traces
  FROM contracts LEFT JOIN participations USING (procurement_id)
  LEFT JOIN bidder_items USING (procurement_id, participant_inn)
  GROUP BY ALL
),
present(contract_id, item) AS (
  SELECT contract_id, replace(name, 'with_', '')
  FROM counted UNPIVOT (firms FOR name IN (COLUMNS('^with_'))) WHERE firms = bidders AND firms > 0
  UNION
  SELECT contract_id, 'procurement' FROM contracts JOIN procurements USING (procurement_id)
  UNION
  SELECT contract_id, document_type FROM contracts JOIN traceable ON entity_id = procurement_id
  WHERE entity_type = 'procurement' AND document_type IN ('notice', 'specification', 'protocol')
  UNION
  SELECT entity_id, document_type FROM traceable
  WHERE entity_type = 'contract' AND document_type = 'contract_card'
  UNION
  SELECT contract_id, event_type FROM execution_events WHERE event_type IN ('act', 'payment')
)
SELECT counted.*, [
  item FOR item IN ['act', 'application', 'bids', 'contract_card', 'extract', 'notice', 'payment',
                    'procurement', 'protocol', 'specification', 'traces']
  IF list_contains(items, item) IS NOT TRUE
] AS missing
FROM counted
LEFT JOIN (SELECT contract_id, list(item) AS items FROM present GROUP BY ALL) USING (contract_id)
