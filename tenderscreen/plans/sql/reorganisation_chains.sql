WITH RECURSIVE
-- include shared/firm_links
, edges AS (
  SELECT DISTINCT subject_a_inn AS source, subject_b_inn AS target
  FROM links WHERE stands AND link_type = 'successor'
),
chains (source, target, hops) AS (
  SELECT source, target, 1 FROM edges
  UNION
  SELECT c.source, e.target, hops + 1 FROM chains c JOIN edges e ON e.source = c.target
  WHERE e.target <> c.source AND hops < (SELECT count(DISTINCT source) FROM edges)
)
SELECT source AS predecessor_inn, target AS successor_inn, min(hops) AS hops,
       target NOT IN (SELECT source FROM edges) AS is_final,
       EXISTS (FROM chains b WHERE b.source = a.target AND b.target = a.source) AS in_cycle
FROM chains a GROUP BY source, target
