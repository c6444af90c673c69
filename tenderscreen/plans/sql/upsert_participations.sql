WITH
-- include shared/typed_rows
, loaded AS (
  SELECT procurement_id, participant_inn, role,
         CASE WHEN lower(admitted) IN ('true', 'да', '1') THEN true
              WHEN lower(admitted) IN ('false', 'нет', '0') THEN false END AS admitted,
         number AS rank, amount AS final_price, result, batch_id AS source_batch_id,
         source_document_id
  FROM winners WHERE table_name = 'participations'
)
FROM loaded
UNION ALL BY NAME
FROM participations ANTI JOIN loaded USING (procurement_id, participant_inn)
