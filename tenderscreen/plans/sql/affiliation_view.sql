SELECT p.procurement_id, c.contract_id, e.participant_inn, participant_name, p.customer_inn,
       published_at, subject, okpd2, nmck, final_price,
       100 * ((nmck - final_price) / nullif(nmck, 0)) AS reduction_pct, role, rank,
       (SELECT count(DISTINCT link_id) FROM corporate_links
        WHERE e.participant_inn IN (subject_a_inn, subject_b_inn)) AS corporate_link_count,
       (SELECT count(DISTINCT indicator_id) FROM technical_indicators i
        WHERE i.procurement_id = p.procurement_id) AS technical_indicator_count,
       (SELECT count(*) FROM source_documents
        WHERE entity_id IN (p.procurement_id, c.contract_id)) AS source_document_count
FROM procurements p JOIN participations e USING (procurement_id)
LEFT JOIN contracts c USING (procurement_id) LEFT JOIN participants USING (participant_inn)
