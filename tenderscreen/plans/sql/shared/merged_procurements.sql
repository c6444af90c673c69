-- include shared/typed_rows
, loaded AS (
  SELECT procurement_id, ikz, law, procurement_method, customer_inn, customer_name, subject, okpd2,
         instant AS published_at, amount AS nmck, region, batch_id AS source_batch_id,
         source_document_id
  FROM winners WHERE table_name = 'procurements'
)
