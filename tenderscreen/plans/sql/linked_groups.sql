WITH RECURSIVE
-- include shared/firm_links
, edges AS (
  SELECT link_id, unnest([inn_a, inn_b]) AS inn, unnest([inn_b, inn_a]) AS neighbour
  FROM links WHERE stands AND starts <= '2025-12-31' AND ends > '2025-12-31'
),
reached (inn, origin) AS (
  SELECT inn, inn FROM edges
  UNION
  SELECT neighbour, origin FROM reached JOIN edges USING (inn) WHERE origin < neighbour
),
labelled AS (SELECT inn, min(origin) AS group_id FROM reached GROUP BY ALL),
sizes AS (
  SELECT group_id, count(DISTINCT inn) AS group_size, count(DISTINCT link_id) AS group_links
  FROM labelled JOIN edges USING (inn) GROUP BY ALL
)
SELECT inn, group_id, group_size, group_links, count(DISTINCT neighbour) AS neighbours
FROM labelled JOIN sizes USING (group_id) JOIN edges USING (inn) GROUP BY ALL
