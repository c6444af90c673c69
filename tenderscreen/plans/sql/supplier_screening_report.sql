WITH
-- include shared/all_meetings
, firms AS (SELECT participant_inn AS firm FROM participants)
SELECT firm AS participant_inn,
       (SELECT count(*) FROM participations p WHERE p.participant_inn = firm) AS entries,
       (SELECT count(*) FROM participations p WHERE p.participant_inn = firm AND rank = 1) AS wins,
       (SELECT count(*) FROM contracts WHERE supplier_inn = firm) AS contract_count,
       (SELECT sum(contract_price) FROM contracts WHERE supplier_inn = firm) AS contract_total,
       (SELECT count(DISTINCT contract_id) FROM contracts JOIN execution_events USING (contract_id)
        WHERE supplier_inn = firm AND event_type IN ('termination', 'unilateral_refusal'))
         AS broken_contracts,
       (SELECT median(100 * ((nmck - final_price) / nmck))
        FROM participations p JOIN procurements USING (procurement_id)
        WHERE p.participant_inn = firm AND nmck > 0) AS median_reduction_pct,
       (SELECT first(rival ORDER BY times DESC, rival) FROM rivals WHERE inn = firm)
         AS top_rival_inn,
       (SELECT coalesce(max(times), 0) FROM rivals WHERE inn = firm) AS top_rival_meetings,
       (SELECT max(signed) / sum(signed)
        FROM (SELECT count(*) AS signed FROM contracts
              WHERE supplier_inn = firm AND customer_inn IS NOT NULL GROUP BY customer_inn))
         AS top_customer_share,
       (SELECT count(DISTINCT indicator_id) FROM technical_indicators
        WHERE firm IN (subject_a_inn, subject_b_inn) AND status = 'требует проверки')
         AS open_indicators,
       (SELECT count(DISTINCT link_id) FROM corporate_links
        WHERE firm IN (subject_a_inn, subject_b_inn) AND evidence_level IN ('A', 'B'))
         AS official_links,
       (SELECT count(DISTINCT link_id) FROM corporate_links
        WHERE firm IN (subject_a_inn, subject_b_inn)
          AND coalesce(evidence_level, '') NOT IN ('A', 'B')) AS unverified_links
FROM firms
