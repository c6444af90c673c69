WITH
-- include shared/all_meetings
SELECT inn_a, inn_b, count(*) AS meetings, count(*) FILTER (won_a) AS wins_a,
       count(*) FILTER (won_b) AS wins_b, count(*) FILTER (same_price) AS equal_prices
FROM meetings GROUP BY ALL HAVING count(*) >= 3
