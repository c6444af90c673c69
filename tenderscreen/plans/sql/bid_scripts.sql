-- All frequent scripts are listed, and then those that a longer one explains are left out.
WITH RECURSIVE steps AS (
  SELECT procurement_id, participant_inn AS inn,
         row_number() OVER (PARTITION BY procurement_id ORDER BY submitted_at, bid_id) AS step
  FROM bids WHERE submitted_at IS NOT NULL
),
turns AS (
  SELECT procurement_id, inn, unnest(['entry', 'exit']) AS kind,
         unnest([min(step), max(step)]) AS step
  FROM steps GROUP BY procurement_id, inn
),
lists AS (SELECT kind, procurement_id, list(inn ORDER BY step) AS bidders FROM turns GROUP BY ALL),
pairs AS (
  SELECT kind, a.inn AS inn_a, b.inn AS inn_b, list_sort(list(procurement_id)) AS places
  FROM turns a JOIN turns b USING (kind, procurement_id)
  WHERE a.step < b.step GROUP BY ALL HAVING count(*) >= 3
),
frequent (kind, firms, places) AS (
  SELECT kind, [inn_a, inn_b], places FROM pairs
  UNION ALL
  SELECT f.kind, list_append(firms, inn_b), list_sort(list_intersect(f.places, p.places)) AS shared
  FROM frequent f JOIN pairs p ON f.kind = p.kind AND inn_a = firms[-1] WHERE len(shared) >= 3
),
closed AS (
  FROM frequent f WHERE NOT EXISTS (
    FROM frequent g
    WHERE g.kind = f.kind AND g.places = f.places
      AND len(g.firms) > len(f.firms) AND list_has_all(g.firms, f.firms)
  )
)
SELECT kind AS script_kind, array_to_string(firms, '>') AS script, len(firms) AS member_count,
       len(places) AS followed,
       count(*) FILTER (bidders[list_position(bidders, firms[1]):][:len(firms)] = firms)
         AS uninterrupted,
       count(*) AS meetings, len(places) / count(*) AS consistency
FROM closed JOIN lists USING (kind) WHERE list_has_all(bidders, firms) GROUP BY kind, firms, places
