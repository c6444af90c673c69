-- The winner's reduction in each procurement that has a market and a start price.
reductions AS (
  SELECT procurement_id, region, okpd2, nmck,
         100 * ((nmck - min(final_price)) / nmck) AS reduction_pct
  FROM procurements JOIN participations USING (procurement_id)
  WHERE rank = 1 AND nmck > 0 AND COLUMNS(['final_price', 'region', 'okpd2']) IS NOT NULL
  GROUP BY procurement_id, region, okpd2, nmck
)
