WITH tests AS (
  SELECT DISTINCT indicator_id, indicator_type, value AS p_value FROM technical_indicators
  WHERE method IN ('permutation', 'exact_test') AND value BETWEEN 0 AND 1
),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY indicator_type) AS family_size,
         count(*) OVER (PARTITION BY indicator_type ORDER BY p_value) AS p_rank
  FROM tests
)
SELECT *,
       min(p_value * family_size / p_rank) OVER (PARTITION BY indicator_type ORDER BY p_value DESC)
         AS q_value,
       q_value <= 0.05 + 1e-12 AS significant
FROM ranked
