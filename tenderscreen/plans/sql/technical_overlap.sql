WITH
-- include shared/shared_markers
, users AS (
  SELECT marker_type, marker_value, count(DISTINCT participant_inn) AS marker_users
  FROM markers GROUP BY ALL
)
SELECT shared.*,
       count(DISTINCT procurement_id) OVER (PARTITION BY inn_a, inn_b, marker_type)
         AS pair_procurements,
       marker_users
FROM shared JOIN users USING (marker_type, marker_value)
