WITH RECURSIVE
-- include shared/firm_links
, entered AS (
  SELECT procurement_id, participant_inn AS inn, rank,
         year(published_at AT TIME ZONE 'UTC') AS year,
         count(*) OVER (PARTITION BY procurement_id) AS all_bidders
  FROM participations JOIN procurements USING (procurement_id)
),
edges AS (
  SELECT year, unnest([inn_a, inn_b]) AS inn, unnest([inn_b, inn_a]) AS neighbour
  FROM links JOIN (SELECT DISTINCT year FROM entered)
    ON stands AND starts <= make_date(year, 1, 1) AND make_date(year, 1, 1) < ends
),
reached (year, inn, origin) AS (
  SELECT year, inn, inn FROM edges
  UNION
  SELECT year, neighbour, origin FROM reached JOIN edges USING (year, inn) WHERE origin < neighbour
),
labelled AS (SELECT year, inn, min(origin) AS group_id FROM reached GROUP BY ALL)
SELECT procurement_id, group_id, year, count(*) AS group_bidders, all_bidders,
       count(*) = all_bidders AS group_only, count(*) FILTER (rank = 1) > 0 AS group_won
FROM entered JOIN labelled USING (year, inn)
GROUP BY procurement_id, group_id, year, all_bidders HAVING count(*) > 1
