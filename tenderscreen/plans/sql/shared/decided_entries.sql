-- The entrants of procurements that have several of them and exactly one winner.
decided AS (
  SELECT procurement_id, participant_inn, coalesce(rank = 1, false) AS won,
         count(*) OVER field AS entrants
  FROM participations WHERE admitted IS NOT false
  WINDOW field AS (PARTITION BY procurement_id)
  QUALIFY entrants > 1 AND count(*) FILTER (rank = 1) OVER field = 1
)
