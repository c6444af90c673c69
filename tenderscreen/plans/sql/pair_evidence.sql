WITH
-- include shared/all_meetings
, notes AS (
  SELECT *, least(subject_a_inn, subject_b_inn) AS inn_a,
         greatest(subject_a_inn, subject_b_inn) AS inn_b
  FROM (FROM corporate_links UNION ALL BY NAME FROM technical_indicators)
  WHERE subject_a_inn <> subject_b_inn
)
SELECT inn_a || '__' || inn_b AS pair_key, count(DISTINCT link_id) AS link_count,
       count(DISTINCT indicator_id) AS indicator_count,
       count(DISTINCT procurement_id) AS indicator_procurements,
       coalesce(times, 0) AS shared_procurements,
       list_sort(list_distinct(list(source_document_id))) AS source_document_ids
FROM notes LEFT JOIN met USING (inn_a, inn_b) GROUP BY ALL
