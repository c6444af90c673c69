WITH
-- include shared/priced_bids
, bidders AS (
  SELECT procurement_id, participant_inn, count(*) AS bid_count,
         min(micros - epoch_us(opened_at)) / 1e6 AS first_bid_seconds,
         (max(micros) - min(micros)) / 1e6 / nullif(count(*) - 1, 0) AS mean_interval_seconds,
         max(step_no) AS last_step, arg_max(price, step_no) AS last_price,
         arg_max(100 * ((nmck - price) / nullif(nmck, 0)), step_no) AS final_reduction_pct
  FROM priced GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY procurement_id ORDER BY last_price) AS place FROM bidders
