WITH
-- include shared/firm_details
, periods AS (
  SELECT inn, attribute_type, value, coalesce(valid_from, '-infinity') AS starts,
         coalesce(valid_to, 'infinity') AS ends
  FROM details WHERE attribute_type IN ('debarment', 'court_case')
),
cases AS (
  SELECT inn, attribute_type = 'debarment' AS is_ban, value,
         bool_or(starts <= '2025-12-31' AND ends > '2025-12-31') AS is_current,
         bool_or(ends <= '2025-12-31') AS has_ended
  FROM periods GROUP BY ALL
),
banned AS (
  SELECT participant_inn, count(*) AS entries, count(*) FILTER (rank = 1) AS wins
  FROM (SELECT *, (published_at AT TIME ZONE 'UTC')::DATE AS day
        FROM participations JOIN procurements USING (procurement_id))
  WHERE EXISTS (FROM periods WHERE inn = participant_inn AND attribute_type = 'debarment'
                                   AND starts <= day AND day < ends)
  GROUP BY ALL
)
SELECT participant_inn, count(*) FILTER (is_ban AND is_current) AS current_debarments,
       count(*) FILTER (is_ban AND has_ended AND NOT is_current) AS past_debarments,
       count(*) FILTER (NOT is_ban AND is_current) AS current_court_cases,
       count(*) FILTER (NOT is_ban AND has_ended AND NOT is_current) AS past_court_cases,
       coalesce(entries, 0) AS entries_while_debarred, coalesce(wins, 0) AS wins_while_debarred
FROM participants LEFT JOIN banned USING (participant_inn) LEFT JOIN cases ON inn = participant_inn
GROUP BY ALL
