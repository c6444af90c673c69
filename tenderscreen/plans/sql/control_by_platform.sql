WITH
-- include shared/all_bid_pairs
, measured AS (
  SELECT procurement_id, platform, epoch_us(published_at) AS published,
         sum(near) / sum(crossing) AS near_fraction
  FROM duels JOIN procurements USING (procurement_id)
  WHERE platform IS NOT NULL AND published_at IS NOT NULL GROUP BY ALL
)
SELECT a.procurement_id, a.platform, a.near_fraction, count(b.procurement_id) AS controls,
       avg(b.near_fraction) AS control_mean,
       count(*) FILTER (b.near_fraction > 0) AS controls_with_near
FROM measured a LEFT JOIN measured b
  ON a.platform = b.platform AND a.procurement_id <> b.procurement_id
  AND abs(a.published - b.published) <= 720 * 3600000000
GROUP BY ALL
