WITH
-- include shared/priced_bids
, bidders AS (
  SELECT procurement_id, participant_inn, nmck, count(*) AS bids, min(micros) AS first_at,
         max(micros) AS last_at, arg_max(price, step_no) AS last_price
  FROM priced WHERE nmck > 0 GROUP BY ALL
),
signs AS (
  SELECT participant_inn, (bids = 1)::INT AS single_bid,
         (last_price >= 0.99 * nmck::DECIMAL(30, 2))::INT AS token_reduction,
         (2 * last_at < min(first_at) OVER auction + max(last_at) OVER auction)::INT AS early_exit,
         (single_bid + token_reduction + early_exit >= 2
          AND last_price > min(last_price) OVER auction)::INT AS passive
  FROM bidders WINDOW auction AS (PARTITION BY procurement_id) QUALIFY count(*) OVER auction > 1
)
SELECT participant_inn, count(*) AS entries, sum(COLUMNS(* EXCLUDE (participant_inn)))::BIGINT,
       avg(COLUMNS(* EXCLUDE (participant_inn))) AS "\0_rate"
FROM signs GROUP BY participant_inn
