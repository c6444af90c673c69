-- Every pair of timed bids in every procurement, the earlier one first.
timed AS (FROM bids WHERE submitted_at IS NOT NULL),
bid_pairs AS (
  SELECT a.bid_id AS first_bid_id, b.bid_id AS second_bid_id, procurement_id,
         a.participant_inn AS first_inn, b.participant_inn AS second_inn,
         (epoch_us(b.submitted_at) - epoch_us(a.submitted_at)) / 1e6 AS gap_seconds,
         first_inn <> second_inn AS different_bidders
  FROM timed a JOIN timed b USING (procurement_id)
  WHERE (a.submitted_at, a.bid_id) < (b.submitted_at, b.bid_id)
),
duels AS (
  SELECT procurement_id, least(first_inn, second_inn) AS inn_a,
         greatest(first_inn, second_inn) AS inn_b, count(*) AS crossing,
         count(*) FILTER (gap_seconds <= 5) AS near
  FROM bid_pairs WHERE different_bidders GROUP BY ALL
)
