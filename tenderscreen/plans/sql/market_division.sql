WITH won AS (
  SELECT okpd2, participant_inn, region, customer_inn,
         count(*) OVER (PARTITION BY okpd2, participant_inn, region) AS in_region,
         count(*) OVER (PARTITION BY okpd2, participant_inn, customer_inn) AS with_customer,
         count(*) OVER (PARTITION BY okpd2, region) AS all_in_region
  FROM participations JOIN procurements USING (procurement_id)
  WHERE rank = 1 AND COLUMNS(['okpd2', 'region', 'customer_inn']) IS NOT NULL
)
SELECT okpd2, participant_inn, count(*) AS wins, count(DISTINCT region) AS regions,
       count(DISTINCT customer_inn) AS customers, avg(in_region) / count(*) AS region_concentration,
       avg(with_customer) / count(*) AS customer_concentration,
       first(region ORDER BY in_region DESC, region) AS top_region,
       first(in_region / all_in_region ORDER BY in_region DESC, region) AS top_region_dominance
FROM won GROUP BY ALL
