WITH timed AS (
  SELECT procurement_id, participant_inn, row_number() OVER auction AS step,
         participant_inn IS DISTINCT FROM lag(participant_inn) OVER auction AS is_turn,
         row_number() OVER (PARTITION BY procurement_id, participant_inn
                            ORDER BY submitted_at, bid_id) = 1 AS is_entry
  FROM bids WHERE submitted_at IS NOT NULL
  WINDOW auction AS (PARTITION BY procurement_id ORDER BY submitted_at, bid_id)
),
sequences AS (
  SELECT procurement_id, string_agg(participant_inn, '>' ORDER BY step) AS bidder_order,
         count(*) AS turns,
         string_agg(participant_inn, '>' ORDER BY step) FILTER (is_entry) AS entry_order
  FROM timed WHERE is_turn GROUP BY ALL HAVING count(*) > 1
)
SELECT *, count(*) OVER (PARTITION BY bidder_order) AS order_repeats,
       count(*) OVER (PARTITION BY entry_order) AS entry_repeats
FROM sequences
