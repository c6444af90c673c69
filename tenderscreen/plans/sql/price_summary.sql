WITH entered AS (
  SELECT unnest([participant_inn, 'ALL']) AS participant_inn, procurement_id,
         nmck - final_price IS NOT NULL AS priced,
         100 * ((nmck - final_price) / nullif(nmck, 0)) AS pct,
         coalesce(role ILIKE '%победитель%' AND role NOT ILIKE '%не победитель%', false) AS won
  FROM participations LEFT JOIN procurements USING (procurement_id)
)
SELECT participant_inn, count(*) AS rows_in_source,
       count(*) FILTER (priced) AS rows_with_both_prices,
       count(DISTINCT procurement_id) FILTER (priced) AS unique_procurements,
       count(*) FILTER (priced AND won) AS winner_rows,
       count(*) FILTER (priced AND NOT won) AS other_rows,
       min(pct) AS min_pct, quantile_cont(pct, 0.25) AS q1_pct, median(pct) AS median_pct,
       avg(pct) AS mean_pct, quantile_cont(pct, 0.75) AS q3_pct, max(pct) AS max_pct
FROM entered GROUP BY ALL
