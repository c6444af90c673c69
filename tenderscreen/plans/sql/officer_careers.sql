WITH tenures AS (
  SELECT lower(regexp_replace(trim(value, ' '), ' +', ' ', 'g')) AS person, inn,
         list_sort(list(DISTINCT attribute_type)) AS roles,
         min(coalesce(valid_from, '-infinity')) AS since,
         max(coalesce(valid_to, 'infinity')) AS until
  FROM firm_records
  WHERE inn IS NOT NULL AND attribute_type IN ('director', 'founder') AND trim(value, ' ') <> ''
    AND (valid_to <= valid_from) IS NOT TRUE
  GROUP BY ALL
),
rivals AS (
  SELECT DISTINCT a.participant_inn AS one, b.participant_inn AS other
  FROM participations a JOIN participations b USING (procurement_id)
)
SELECT t.person, t.inn, t.roles, nullif(t.since, '-infinity') AS joined_on,
       nullif(t.until, 'infinity') AS left_on, count(o.inn) AS other_firms,
       count(*) FILTER (o.since < t.until AND t.since < o.until) AS concurrent_firms,
       count(one) AS rival_firms,
       first(o.inn ORDER BY o.until DESC, o.inn) FILTER (o.until <= t.since) AS previous_inn,
       t.since - max(o.until) FILTER (o.until <= t.since) AS gap_days
FROM tenures t
LEFT JOIN tenures o ON o.person = t.person AND o.inn <> t.inn
LEFT JOIN rivals ON one = t.inn AND other = o.inn
GROUP BY t.person, t.inn, t.roles, t.since, t.until
