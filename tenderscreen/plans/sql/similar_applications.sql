WITH
-- include shared/application_lines
SELECT document_a, document_b, a.participant_inn AS inn_a, b.participant_inn AS inn_b,
       shared / (len(a.lines) + len(b.lines) - shared) AS similarity,
       a.entity_id = b.entity_id AS same_procurement
FROM common JOIN applications a ON a.document_id = document_a
JOIN applications b ON b.document_id = document_b
WHERE inn_a <> inn_b AND similarity >= 0.8
