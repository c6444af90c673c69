WITH
-- include shared/typed_rows
, loaded AS (
  SELECT bid_id, procurement_id, participant_inn, instant AS submitted_at, amount AS price,
         number AS step_number, stage, batch_id AS source_batch_id, source_document_id
  FROM winners WHERE table_name = 'bids'
)
FROM loaded
UNION ALL BY NAME
SELECT * EXCLUDE (ip, session_id, device, certificate) FROM bids ANTI JOIN loaded USING (bid_id)
