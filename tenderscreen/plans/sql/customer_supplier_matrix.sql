WITH cells AS (
  SELECT participant_inn, customer_inn, region, year(published_at AT TIME ZONE 'UTC') AS year,
         count(*) AS entries, count(*) FILTER (rank = 1) AS wins,
         sum(final_price) FILTER (rank = 1) AS won_amount
  FROM participations JOIN procurements USING (procurement_id)
  WHERE customer_inn IS NOT NULL GROUP BY ALL
)
SELECT *, wins / nullif(sum(wins) OVER (PARTITION BY customer_inn, region, year), 0) AS win_share,
       (sum(entries) OVER pair)::BIGINT AS pair_entries, (sum(wins) OVER pair)::BIGINT AS pair_wins
FROM cells WINDOW pair AS (PARTITION BY participant_inn, customer_inn)
