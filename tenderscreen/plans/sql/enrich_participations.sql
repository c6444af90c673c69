WITH
-- include shared/typed_rows
, exported AS (
  SELECT procurement_id, participant_inn, role, amount AS final_price, count(*) AS copies
  FROM typed
  WHERE entity = 'participants' AND procurement_id IS NOT NULL AND participant_inn IS NOT NULL
  GROUP BY ALL
)
SELECT e.*, count(*) OVER (PARTITION BY procurement_id, participant_inn) AS versions, customer_inn,
       published_at, nmck, 100 * ((nmck - final_price) / nullif(nmck, 0)) AS reduction_pct
FROM exported e LEFT JOIN procurements USING (procurement_id)
