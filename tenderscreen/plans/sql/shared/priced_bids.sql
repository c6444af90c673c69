-- The bids with a time and a price, numbered within their procurement.
priced AS (
  SELECT bid_id, procurement_id, participant_inn, price, nmck, opened_at,
         epoch_us(submitted_at) AS micros,
         row_number() OVER (PARTITION BY procurement_id ORDER BY submitted_at, bid_id) AS step_no
  FROM bids LEFT JOIN procurements USING (procurement_id)
  WHERE submitted_at IS NOT NULL AND price IS NOT NULL
)
