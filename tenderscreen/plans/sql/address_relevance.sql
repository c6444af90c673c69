WITH texts (procurement_id, priority, text, is_reliable) AS (
  SELECT procurement_id, 1, subject, true FROM procurements
  UNION ALL
  SELECT procurement_id, 2, execution_address, true FROM contracts
  UNION ALL
  SELECT entity_id, 3, body, evidence_level IN ('A', 'B')
  FROM source_documents WHERE document_type = 'specification'
  UNION ALL
  SELECT procurement_id, 4, body, evidence_level IN ('A', 'B')
  FROM source_documents JOIN contracts ON contract_id = entity_id WHERE document_type = 'attachment'
  UNION ALL
  SELECT procurement_id, 5, customer_name, true FROM procurements
),
searched AS (
  SELECT *, regexp_matches(regexp_replace(lower(text), '[\s\v\x{85}\pZ]+', ' ', 'g'),
                           'ул\. янтарная|улица янтарная|янтарная ул|дом связистов') AS is_exact
  FROM texts WHERE contains(lower(text), 'тальмирск')
)
SELECT procurement_id,
       coalesce(['название', 'место исполнения', 'техническое задание', 'приложение', 'заказчик']
                  [min(priority) FILTER (is_exact)], 'не подтверждено') AS address_match_type,
       CASE WHEN count(*) FILTER (is_exact AND is_reliable) = 0
                 OR published_at < TIMESTAMPTZ '2017-01-01 00:00:00+00' THEN 'context'
            WHEN bool_and(priority = 4) FILTER (is_exact) THEN 'review' ELSE 'core' END AS layer
FROM searched JOIN procurements USING (procurement_id) GROUP BY procurement_id, published_at
