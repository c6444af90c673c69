WITH
-- include shared/typed_rows
, stored AS (
  SELECT 'procurements' AS table_name, procurement_id AS row_key, * FROM procurements
  UNION ALL BY NAME
  SELECT 'participants' AS table_name, participant_inn AS row_key, * FROM participants
  UNION ALL BY NAME
  SELECT 'participations' AS table_name, procurement_id || '__' || participant_inn AS row_key, *
  FROM participations
  UNION ALL BY NAME
  SELECT 'contracts' AS table_name, contract_id AS row_key, * FROM contracts
  UNION ALL BY NAME
  SELECT 'bids' AS table_name, bid_id AS row_key, * FROM bids
),
versions AS (
  SELECT *, false AS is_new FROM stored
  UNION ALL BY NAME
  SELECT * REPLACE (instant AS published_at, instant AS submitted_at, amount AS nmck,
                    amount AS final_price, amount AS contract_price, amount AS price,
                    number AS rank, number AS step_number, day AS contract_date,
                    CASE WHEN lower(admitted) IN ('true', 'да', '1') THEN true
                         WHEN lower(admitted) IN ('false', 'нет', '0') THEN false END AS admitted),
         batch_id AS source_batch_id, true AS is_new
  FROM winners
),
logged(table_name, names) AS (
  VALUES ('procurements', ['ikz', 'law', 'procurement_method', 'customer_inn', 'customer_name',
                           'subject', 'okpd2', 'published_at', 'nmck', 'region']),
         ('participants', ['participant_name', 'ogrn', 'legal_address']),
         ('participations', ['role', 'admitted', 'rank', 'final_price', 'result']),
         ('contracts', ['procurement_id', 'customer_inn', 'supplier_inn', 'contract_date',
                        'contract_price', 'status', 'execution_address']),
         ('bids', ['procurement_id', 'participant_inn', 'submitted_at', 'price', 'step_number',
                   'stage'])
),
fields AS (
  FROM (SELECT COLUMNS(*)::VARCHAR
        FROM (SELECT * REPLACE (strftime(published_at, '%Y-%m-%d %H:%M:%S.%f') AS published_at,
                                strftime(submitted_at, '%Y-%m-%d %H:%M:%S.%f') AS submitted_at)
              FROM versions))
  UNPIVOT INCLUDE NULLS (text FOR field_name IN (
    COLUMNS(* EXCLUDE (table_name, row_key, is_new, source_batch_id, source_document_id))))
)
SELECT table_name, row_key, field_name, o.text AS old_value, n.text AS new_value,
       CASE WHEN o.text IS NULL THEN 'filled' WHEN n.text IS NULL THEN 'erased' ELSE 'changed' END
         AS change_kind,
       o.source_batch_id::BIGINT AS old_batch_id, n.source_batch_id::BIGINT AS new_batch_id,
       o.source_document_id AS old_document_id, n.source_document_id AS new_document_id
FROM fields o JOIN fields n USING (table_name, row_key, field_name) JOIN logged USING (table_name)
WHERE n.is_new = 'true' AND o.is_new = 'false' AND list_contains(names, field_name)
  AND o.text IS DISTINCT FROM n.text AND (n.text IS NOT NULL OR table_name <> 'participants')
