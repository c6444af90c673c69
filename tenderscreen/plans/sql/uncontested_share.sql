WITH fields AS (
  SELECT procurement_id, region, okpd2, year(published_at AT TIME ZONE 'UTC') AS year,
         count(participant_inn) AS firms, count(final_price) FILTER (admitted) AS active
  FROM procurements LEFT JOIN participations USING (procurement_id) GROUP BY ALL
)
SELECT region, okpd2, year, count(*) AS procurement_count,
       count(*) FILTER (active < 2) AS uncontested, count(*) FILTER (firms = 0) AS no_bidders,
       avg((active < 2)::INT) AS uncontested_share
FROM fields GROUP BY ALL
