WITH
-- include shared/typed_rows
, dated AS (
  SELECT *, NOT is_stored AND batch_id = min(batch_id) OVER (PARTITION BY table_name, row_key)
              AS is_new
  FROM judged
)
SELECT batch_id, table_name, count(*) AS rows_staged,
       count(*) FILTER (row_key IS NULL) AS rows_rejected, count(DISTINCT row_key) AS rows_clean,
       count(DISTINCT row_key) FILTER (is_new) AS keys_new,
       count(DISTINCT row_key) FILTER (NOT is_new AND NOT is_stale) AS keys_updated,
       count(DISTINCT row_key) FILTER (is_stale) AS keys_stale
FROM dated GROUP BY ALL
