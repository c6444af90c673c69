WITH
-- include shared/all_bid_pairs
, logs AS (
  SELECT procurement_id,
         bool_and(submitted_at IS NOT NULL AND price IS NOT NULL)
           AND list_sort(list(step_number)) IS NOT DISTINCT FROM generate_series(1, count(*))
           AS complete_log
  FROM bids GROUP BY ALL HAVING count(submitted_at) > 0
)
SELECT procurement_id, delta_seconds, count(*) FILTER (different_bidders) AS cross_pairs,
       count(*) FILTER (different_bidders AND gap_seconds <= delta_seconds) AS near_pairs,
       near_pairs / nullif(cross_pairs, 0) AS near_fraction,
       if(cross_pairs > 0, avg((gap_seconds <= delta_seconds)::INT), NULL) AS expected_fraction,
       complete_log
FROM logs LEFT JOIN bid_pairs USING (procurement_id), unnest([1, 5, 30]) t(delta_seconds)
GROUP BY procurement_id, delta_seconds, complete_log
