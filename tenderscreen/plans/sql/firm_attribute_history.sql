WITH
-- include shared/firm_details
, daily AS (
  SELECT inn, attribute_type, observed_on,
         first(value ORDER BY evidence_level NULLS LAST, value) AS value
  FROM single_valued WHERE observed_on IS NOT NULL GROUP BY ALL
),
islands AS (
  SELECT *, row_number() OVER (PARTITION BY inn, attribute_type ORDER BY observed_on)
          - row_number() OVER (PARTITION BY inn, attribute_type, value ORDER BY observed_on) AS run
  FROM daily
)
SELECT inn, attribute_type, min(observed_on) AS valid_from,
       lead(min(observed_on)) OVER (PARTITION BY inn, attribute_type ORDER BY min(observed_on))
         AS valid_to,
       value, max(observed_on) AS last_seen, count(DISTINCT observed_on) AS days_observed,
       list_sort(list_distinct(list(source))) AS sources
FROM islands JOIN single_valued USING (inn, attribute_type, observed_on, value)
GROUP BY inn, attribute_type, value, run
