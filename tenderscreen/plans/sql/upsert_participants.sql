WITH
-- include shared/typed_rows
SELECT participant_inn, coalesce(w.participant_name, p.participant_name) AS participant_name,
       coalesce(w.ogrn, p.ogrn) AS ogrn,
       coalesce(w.legal_address, p.legal_address) AS legal_address, valid_from, valid_to,
       coalesce(w.batch_id, p.source_batch_id) AS source_batch_id,
       if(w.batch_id IS NULL, p.source_document_id, w.source_document_id) AS source_document_id
FROM participants p
FULL JOIN (FROM winners WHERE table_name = 'participants') w USING (participant_inn)
