WITH
-- include shared/all_bid_pairs
, auctions AS (
  SELECT procurement_id, count(*) AS bid_count, count(DISTINCT participant_inn) AS bidders
  FROM timed GROUP BY ALL
)
SELECT auctions.*, count(gap_seconds) AS cross_pairs, avg((gap_seconds <= 5)::INT) AS near_fraction,
       min(gap_seconds) AS min_gap_seconds
FROM auctions LEFT JOIN (FROM bid_pairs WHERE different_bidders) USING (procurement_id) GROUP BY ALL
