WITH
-- include shared/all_bid_pairs
FROM bid_pairs WHERE gap_seconds <= 5
