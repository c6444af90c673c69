WITH
-- include shared/all_meetings
, entered AS (
  SELECT *, (published_at AT TIME ZONE 'UTC')::DATE AS day,
         coalesce((SELECT list(contract_id) FROM contracts c
                   WHERE c.procurement_id = p.procurement_id AND supplier_inn = participant_inn),
                  []) AS contract_ids
  FROM participations p JOIN procurements USING (procurement_id)
  LEFT JOIN participants USING (participant_inn)
),
papers AS (
  SELECT procurement_id, e.participant_inn, count(*) AS documents,
         min(evidence_level) FILTER (evidence_level IN ('A', 'B', 'C', 'D')) AS best,
         max(evidence_level) FILTER (evidence_level IN ('A', 'B', 'C', 'D')) AS worst
  FROM (SELECT *, unnest(list_distinct(contract_ids || [procurement_id])) AS entity_id
        FROM entered) e
  JOIN source_documents USING (entity_id) GROUP BY ALL
),
counted AS (
  SELECT procurement_id, list_min(contract_ids) AS contract_id, participant_inn, participant_name,
         customer_inn, published_at, subject, okpd2, nmck, final_price,
         100 * ((nmck - final_price) / nullif(nmck, 0)) AS reduction_pct,
         role AS participant_role, rank AS winner_rank,
         (SELECT coalesce(max(times), 0) FROM meetings m JOIN met USING (inn_a, inn_b)
          WHERE m.procurement_id = e.procurement_id AND e.participant_inn IN (inn_a, inn_b))
           AS pair_repeat_count,
         (SELECT count(DISTINCT link_id) FROM corporate_links l
          WHERE e.participant_inn IN (subject_a_inn, subject_b_inn)
            AND coalesce(l.valid_from, '-infinity') <= day
            AND day < coalesce(l.valid_to, 'infinity')) AS corporate_link_count,
         (SELECT count(DISTINCT indicator_id) FROM technical_indicators i
          WHERE i.procurement_id = e.procurement_id
            AND e.participant_inn IN (subject_a_inn, subject_b_inn)) AS technical_indicator_count,
         (SELECT count(DISTINCT event_id) FROM execution_events JOIN contracts c USING (contract_id)
          WHERE c.procurement_id = e.procurement_id AND supplier_inn = e.participant_inn)
           AS execution_event_count,
         best AS evidence_level_min, worst AS evidence_level_max,
         coalesce(documents, 0) AS source_document_count
  FROM entered e LEFT JOIN papers USING (procurement_id, participant_inn)
)
SELECT *, if(corporate_link_count + technical_indicator_count > 0, 'требует проверки', 'не оценено')
            AS manual_review_status
FROM counted
