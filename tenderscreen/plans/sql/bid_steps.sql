WITH
-- include shared/priced_bids
SELECT bid_id, procurement_id, participant_inn, step_no, price / nullif(nmck, 0) AS relative_price,
       100 * ((nmck - price) / nullif(nmck, 0)) AS reduction_pct,
       lag(price) OVER auction - price AS step_drop,
       100 * (step_drop / nullif(lag(price) OVER auction, 0)) AS step_drop_pct,
       (micros - lag(micros) OVER auction) / 1e6 AS gap_seconds
FROM priced WINDOW auction AS (PARTITION BY procurement_id ORDER BY step_no)
