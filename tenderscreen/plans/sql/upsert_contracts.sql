WITH
-- include shared/typed_rows
, loaded AS (
  SELECT contract_id, procurement_id, customer_inn, supplier_inn, day AS contract_date,
         amount AS contract_price, status, execution_address, batch_id AS source_batch_id,
         source_document_id
  FROM winners WHERE table_name = 'contracts'
)
FROM loaded
UNION ALL BY NAME
SELECT * EXCLUDE (updated_at, lot_number) FROM contracts ANTI JOIN loaded USING (contract_id)
