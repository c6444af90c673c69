WITH
-- include shared/registry_records
,
-- include shared/card_hits
, received AS (
  SELECT segments[2] AS supplier_inn, segments[3] AS law, count(*) AS file_count,
         count(*) - count(items) AS files_rejected,
         coalesce(sum(len(items)), 0)::BIGINT AS rows_received
  FROM responses WHERE len(segments) = 5 GROUP BY ALL
),
kept AS (
  SELECT segments[2] AS supplier_inn, segments[3] AS law, number,
         first(eis_url ORDER BY file_id, place) AS eis_url
  FROM records WHERE len(segments) = 5 AND number IS NOT NULL GROUP BY ALL
)
SELECT received.*, count(number) AS unique_rows, count(termination) AS rows_scanned,
       count(*) FILTER (len(termination || unilateral_refusal || nonperformance) > 0)
         AS rows_with_hits
FROM received LEFT JOIN kept USING (supplier_inn, law) LEFT JOIN hits USING (eis_url) GROUP BY ALL
