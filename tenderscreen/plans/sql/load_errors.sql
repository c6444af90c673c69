WITH
-- include shared/typed_rows
, fields AS (
  SELECT row_id, field_name, raw_value, coalesce(trim(raw_value, ' ') = '', true) AS is_blank
  FROM staged_rows UNPIVOT INCLUDE NULLS (raw_value FOR field_name IN (
    procurement_id, contract_id, bid_id, participant_inn, supplier_inn, nmck, final_price,
    contract_price, price, published_at, contract_date, submitted_at))
),
faults AS (
  SELECT f.*, batch_id, entity, entity || '.' || field_name AS place, CASE
    WHEN place IN ('procurements.procurement_id', 'contracts.contract_id', 'bids.bid_id')
         AND is_blank THEN 'BAD_KEY'
    WHEN place = 'participants.participant_inn' AND NOT has_inn THEN 'BAD_INN'
    WHEN entity = 'contracts' AND raw_value IS NULL THEN NULL
    WHEN place IN ('participants.procurement_id', 'bids.procurement_id', 'contracts.procurement_id')
         AND NOT procurement_known THEN 'ORPHAN'
    WHEN place IN ('bids.participant_inn', 'contracts.supplier_inn') AND NOT firm_known
      THEN 'ORPHAN'
    WHEN is_blank THEN NULL
    WHEN place IN ('procurements.nmck', 'participants.final_price', 'contracts.contract_price',
                   'bids.price') AND amount IS NULL THEN 'BAD_AMOUNT'
    WHEN place IN ('procurements.published_at', 'bids.submitted_at') AND instant IS NULL
         OR place = 'contracts.contract_date' AND day IS NULL THEN 'BAD_DATE'
  END AS error_code
  FROM fields f JOIN checked USING (row_id)
)
SELECT row_id, field_name, batch_id, entity, error_code,
       CASE WHEN is_blank THEN 'missing_value' WHEN error_code = 'ORPHAN' THEN 'missing_document'
            ELSE 'bad_format' END AS problem_class,
       raw_value,
       field_name || CASE error_code
         WHEN 'BAD_KEY' THEN ' is blank, so the row cannot be identified'
         WHEN 'BAD_INN' THEN ' does not have the 10 or 12 digits of a tax id'
         WHEN 'ORPHAN' THEN ' refers to nothing that was loaded when the row arrived'
         WHEN 'BAD_AMOUNT' THEN ' cannot be read as an amount'
         WHEN 'BAD_DATE' THEN ' cannot be read as a date' END AS error_message
FROM faults WHERE error_code IS NOT NULL
