WITH
-- include shared/decided_entries
, firms AS (
  SELECT participant_inn, count(*) FILTER (won) AS wins, count(*) FILTER (NOT won) AS losses
  FROM decided GROUP BY ALL
),
pairs AS (
  SELECT a.participant_inn, b.participant_inn AS rival_inn, count(*) AS shared,
         count(*) FILTER (a.won) AS wins_with
  FROM decided a JOIN decided b USING (procurement_id)
  WHERE a.participant_inn <> b.participant_inn GROUP BY ALL HAVING count(*) >= 3
),
terms AS (
  SELECT *, unnest(generate_series(greatest(0, shared - losses), wins_with)) AS k
  FROM pairs JOIN firms USING (participant_inn)
)
SELECT participant_inn, rival_inn, wins_with, shared - wins_with AS losses_with,
       wins - wins_with AS wins_without, losses - shared + wins_with AS losses_without,
       greatest(1e-9, sum(exp(
         lgamma(wins + 1) - lgamma(k + 1) - lgamma(wins - k + 1)
         + lgamma(losses + 1) - lgamma(shared - k + 1) - lgamma(losses - shared + k + 1)
         - lgamma(wins + losses + 1) + lgamma(shared + 1) + lgamma(wins + losses - shared + 1)
       ))) AS p_value
FROM terms GROUP BY ALL
