WITH
-- include shared/firm_details
, claims AS (
  SELECT inn, attribute_type, valid_from,
         first(value ORDER BY evidence_level NULLS LAST, observed_on DESC NULLS LAST, value)
           AS chosen_value,
         min(evidence_level) AS chosen_level, list_sort(list(DISTINCT value)) AS rejected_values,
         count(DISTINCT source) AS sources
  FROM single_valued GROUP BY ALL HAVING count(DISTINCT value) > 1
)
SELECT * REPLACE ([v FOR v IN rejected_values IF v <> chosen_value] AS rejected_values) FROM claims
