-- From both ends of every link, the graph is searched without that link.
WITH RECURSIVE
-- include shared/firm_links
, used AS (
  SELECT link_id, inn_a, inn_b,
         if(evidence_level IN ('A', 'B', 'C', 'D'), evidence_level, NULL) AS level,
         row_number() OVER (ORDER BY level NULLS LAST, link_id) AS place
  FROM links WHERE stands AND starts <= '2025-12-31' AND ends > '2025-12-31'
),
edges AS (
  SELECT place, unnest([inn_a, inn_b]) AS inn, unnest([inn_b, inn_a]) AS neighbour FROM used
),
reached (place, origin, inn, by_earlier) AS (
  SELECT place, inn, inn, true FROM edges
  UNION
  SELECT r.place, origin, neighbour, by_earlier AND e.place < r.place
  FROM reached r JOIN edges e USING (inn) WHERE e.place <> r.place
)
SELECT link_id, inn_a, inn_b, min(inn) AS group_id, level AS evidence_level,
       NOT bool_or(origin = inn_a AND inn = inn_b AND by_earlier) AS in_backbone,
       NOT bool_or(origin = inn_a AND inn = inn_b) AS is_bridge,
       if(is_bridge, least(count(DISTINCT inn) FILTER (origin = inn_a),
                           count(DISTINCT inn) FILTER (origin = inn_b)), 0) AS cut_off
FROM used JOIN reached USING (place) GROUP BY link_id, inn_a, inn_b, level
