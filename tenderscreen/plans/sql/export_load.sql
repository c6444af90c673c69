WITH
-- include shared/typed_rows
, counts AS (
  SELECT table_name, count(*) AS staged, count(*) FILTER (row_key IS NULL) AS rejected,
         count(row_key) FILTER (is_newest AND NOT is_stored) AS inserted,
         count(row_key) FILTER (is_newest AND is_stored AND NOT is_stale) AS updated,
         count(row_key) FILTER (is_newest AND is_stale) AS stale
  FROM judged GROUP BY ALL
)
SELECT t.table_name, coalesce(staged, 0) AS rows_staged, coalesce(rejected, 0) AS rows_rejected,
       coalesce(inserted, 0) AS keys_inserted, coalesce(updated, 0) AS keys_updated,
       coalesce(stale, 0) AS keys_stale,
       coalesce(inserted, 0)
         + (SELECT count(*) FROM stored_rows s WHERE s.table_name = t.table_name) AS rows_after
FROM unnest(['procurements', 'participants', 'participations', 'contracts', 'bids']) t(table_name)
LEFT JOIN counts USING (table_name)
