SELECT 'orphan_contract' AS check_name, contract_id AS row_key,
       'missing_document' AS problem_class, 1::BIGINT AS row_count
FROM contracts WHERE procurement_id NOT IN (SELECT procurement_id FROM procurements)
UNION ALL
SELECT 'unlinked_contract', contract_id, 'missing_value', 1
FROM contracts WHERE procurement_id IS NULL
UNION ALL
SELECT 'incomplete_bid', bid_id, 'missing_value', 1
FROM bids WHERE submitted_at IS NULL OR price IS NULL
UNION ALL
SELECT 'bad_start_price', procurement_id, if(nmck IS NULL, 'missing_value', 'bad_format'), 1
FROM procurements WHERE nmck IS NULL OR nmck <= 0
UNION ALL
SELECT 'duplicate_document', sha256, 'source_conflict', count(*)
FROM source_documents WHERE sha256 IS NOT NULL GROUP BY sha256 HAVING count(*) > 1
