WITH weights (indicator_type, weight) AS (
  VALUES ('document', 3), ('network', 2), ('price', 1), ('rotation', 2), ('timing', 2)
),
kinds AS (
  SELECT least(subject_a_inn, subject_b_inn) AS inn_a,
         greatest(subject_a_inn, subject_b_inn) AS inn_b, indicator_type, weight,
         count(DISTINCT indicator_id) AS notes,
         list(nullif(trim(source_document_id, ' '), '')) AS sources,
         list(nullif(trim(alternative_explanation, ' '), '')) AS explanations
  FROM technical_indicators JOIN weights USING (indicator_type)
  WHERE subject_a_inn <> subject_b_inn AND status IS DISTINCT FROM 'опровергнуто' GROUP BY ALL
)
SELECT inn_a, inn_b, sum(weight)::BIGINT AS score,
       rank() OVER (ORDER BY sum(weight) DESC) AS priority,
       list_sort(list(concat_ws(':', indicator_type, weight, notes))) AS components,
       list_sort(list_distinct(flatten(list(sources)))) AS source_document_ids,
       list_sort(list_distinct(flatten(list(explanations)))) AS alternative_explanations
FROM kinds GROUP BY inn_a, inn_b
