-- Staged rows with every field read as its type, and the rows that each table accepts.
texts AS (
  SELECT row_id, batch_id, entity,
         nullif(regexp_replace(COLUMNS('_inn$|^ogrn$'), '[^0-9]', '', 'g'), ''),
         nullif(trim(COLUMNS(* EXCLUDE (row_id, batch_id, entity, customer_inn, participant_inn,
                                        supplier_inn, ogrn)), ' '), ''),
         procurement_id IS NULL AS without_procurement, supplier_inn IS NULL AS without_supplier
  FROM staged_rows
),
spelled AS (
  SELECT *,
         replace(replace(CASE entity WHEN 'procurements' THEN nmck WHEN 'bids' THEN price
                                     WHEN 'participants' THEN final_price
                                     WHEN 'contracts' THEN contract_price END,
                         ' ', ''), ',', '.') AS amount_text,
         regexp_replace(CASE entity WHEN 'procurements' THEN published_at
                                    WHEN 'contracts' THEN contract_date
                                    WHEN 'bids' THEN submitted_at END,
                        '^(\d\d)\.(\d\d)\.(\d{4})', '\3-\2-\1') AS time_text,
         if(entity = 'bids', step_number, rank) AS count_text
  FROM texts
),
typed AS (
  SELECT *,
         try_cast(regexp_extract(amount_text, '^\d+(\.\d+)?$') AS DECIMAL(18, 2)) AS amount,
         try_cast(regexp_extract(count_text, '^\d+$') AS INTEGER) AS number,
         try_cast(regexp_extract(time_text, '^\d{4}-\d\d-\d\d$') AS DATE) AS day,
         try_cast(regexp_extract(time_text,
           '^\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?$'
         ) AS TIMESTAMPTZ) AS instant,
         coalesce(length(participant_inn) IN (10, 12), false) AS has_inn
  FROM spelled
),
checked AS (
  SELECT *,
         coalesce(procurement_id IN (
           SELECT procurement_id FROM procurements
           UNION SELECT procurement_id FROM typed WHERE entity = 'procurements'
         ), false) AS procurement_known,
         coalesce(if(entity = 'contracts', supplier_inn, participant_inn) IN (
           SELECT participant_inn FROM participants
           UNION SELECT participant_inn FROM typed WHERE entity = 'participants' AND has_inn
         ), false) AS firm_known
  FROM typed
),
routed AS (
  SELECT *, 'procurements' AS table_name, procurement_id AS row_key
  FROM checked WHERE entity = 'procurements'
  UNION ALL
  SELECT *, 'participants', if(has_inn, participant_inn, NULL)
  FROM checked WHERE entity = 'participants'
  UNION ALL
  SELECT *, 'participations',
         if(has_inn AND procurement_known, procurement_id || '__' || participant_inn, NULL)
  FROM checked WHERE entity = 'participants'
  UNION ALL
  SELECT *, 'contracts', if((without_procurement OR procurement_known)
                            AND (without_supplier OR firm_known), contract_id, NULL)
  FROM checked WHERE entity = 'contracts'
  UNION ALL
  SELECT *, 'bids', if(procurement_known AND firm_known, bid_id, NULL)
  FROM checked WHERE entity = 'bids'
),
stored_rows AS (
  SELECT 'procurements' AS table_name, procurement_id AS row_key, source_batch_id,
         source_document_id, nmck AS amount FROM procurements
  UNION ALL
  SELECT 'participants', participant_inn, source_batch_id, source_document_id, NULL
  FROM participants
  UNION ALL
  SELECT 'participations', procurement_id || '__' || participant_inn, source_batch_id,
         source_document_id, final_price FROM participations
  UNION ALL
  SELECT 'contracts', contract_id, source_batch_id, source_document_id, contract_price
  FROM contracts
  UNION ALL
  SELECT 'bids', bid_id, source_batch_id, source_document_id, price FROM bids
),
judged AS (
  SELECT r.*, s.row_key IS NOT NULL AS is_stored,
         coalesce(s.source_batch_id > r.batch_id, false) AS is_stale,
         row_number() OVER (PARTITION BY r.table_name, r.row_key
                            ORDER BY batch_id DESC, row_id DESC) = 1 AS is_newest
  FROM routed r LEFT JOIN stored_rows s USING (table_name, row_key)
),
winners AS (SELECT * FROM judged WHERE row_key IS NOT NULL AND is_newest AND NOT is_stale)
