-- All frequent sets are listed, and then those that are not closed are left out.
WITH RECURSIVE pairs AS (
  SELECT a.participant_inn AS inn_a, b.participant_inn AS inn_b, list(procurement_id) AS places
  FROM participations a JOIN participations b USING (procurement_id)
  WHERE inn_a < inn_b GROUP BY ALL HAVING count(*) >= 3
),
frequent (firms, places) AS (
  SELECT [inn_a, inn_b], places FROM pairs
  UNION ALL
  SELECT list_append(firms, inn_b), list_intersect(f.places, p.places) AS shared
  FROM frequent f JOIN pairs p ON inn_a = firms[-1] WHERE len(shared) >= 3
),
seats AS (
  SELECT firms, meetings, procurement_id, participant_inn AS inn, rank = 1 AS won,
         list_contains(firms, participant_inn) AS inside,
         count(*) OVER (PARTITION BY firms, participant_inn) AS visits,
         count(*) OVER (PARTITION BY firms, procurement_id) AS field
  FROM (SELECT firms, len(places) AS meetings, unnest(places) AS procurement_id FROM frequent)
  JOIN participations USING (procurement_id)
)
SELECT array_to_string(firms, '__') AS members, len(firms) AS member_count, meetings,
       count(DISTINCT procurement_id) FILTER (field = len(firms)) AS alone,
       count(DISTINCT inn) FILTER (NOT inside) AS outsiders,
       count(DISTINCT procurement_id) FILTER (inside AND won) AS core_wins,
       count(DISTINCT inn) FILTER (inside AND won) AS distinct_winners,
       bool_and(inside OR visits < 3) AS maximal
FROM seats GROUP BY firms, meetings HAVING bool_and(inside OR visits < meetings)
