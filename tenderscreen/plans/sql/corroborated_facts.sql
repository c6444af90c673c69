WITH
-- include shared/firm_details
SELECT inn, attribute_type, value, list_sort(list_distinct(list(source))) AS sources,
       count(DISTINCT source) > 1 AS corroborated, min(evidence_level) AS best_level,
       max(evidence_level) AS worst_level,
       if(min(evidence_level) IN ('A', 'B'), 'fact', 'indicator') AS standing,
       max(observed_on) AS last_checked
FROM tying GROUP BY ALL
