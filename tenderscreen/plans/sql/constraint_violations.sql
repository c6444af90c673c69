WITH required AS (
  SELECT 'source_documents' AS table_name, document_id AS row_key, field_name, text
  FROM (SELECT COLUMNS(*)::VARCHAR FROM source_documents)
  UNPIVOT INCLUDE NULLS (text FOR field_name IN (url, downloaded_at, sha256, evidence_level))
  UNION ALL
  SELECT 'corporate_links', link_id, field_name, text
  FROM (SELECT COLUMNS(*)::VARCHAR FROM corporate_links)
  UNPIVOT INCLUDE NULLS (text FOR field_name IN (
    subject_a_inn, subject_b_inn, link_type, valid_from, source_document_id, evidence_level))
  UNION ALL
  SELECT 'technical_indicators', indicator_id, field_name, text
  FROM (SELECT COLUMNS(*)::VARCHAR FROM technical_indicators)
  UNPIVOT INCLUDE NULLS (text FOR field_name IN (
    indicator_type, value, threshold, method, source_document_id, alternative_explanation, status))
  UNION ALL
  SELECT 'execution_events', event_id, field_name, text
  FROM (SELECT COLUMNS(*)::VARCHAR FROM execution_events)
  UNPIVOT INCLUDE NULLS (text FOR field_name IN (
    contract_id, event_date, event_type, evidence_level))
)
SELECT table_name, row_key, field_name, CASE
  WHEN text IS NULL OR trim(text, ' ') = '' THEN 'missing'
  WHEN field_name = 'evidence_level' AND text NOT IN ('A', 'B', 'C', 'D')
    OR field_name LIKE 'subject%' AND NOT regexp_full_match(text, '\d{10}|\d{12}')
    OR field_name = 'status' AND text NOT IN ('наблюдается', 'требует проверки', 'опровергнуто',
                                              'подтверждено документом', 'не оценено')
    THEN 'invalid'
  WHEN field_name = 'contract_id' AND text NOT IN (SELECT contract_id FROM contracts) THEN 'orphan'
END AS problem
FROM required WHERE problem IS NOT NULL
UNION
SELECT 'corporate_links', link_id::VARCHAR, 'valid_to', 'invalid'
FROM corporate_links WHERE valid_to < valid_from
