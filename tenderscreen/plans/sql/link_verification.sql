WITH
-- include shared/firm_details
,
-- include shared/firm_links
, held AS (
  SELECT inn, attribute_type, value, coalesce(evidence_level IN ('A', 'B'), false) AS official,
         coalesce(valid_from, '-infinity') AS starts, coalesce(valid_to, 'infinity') AS ends
  FROM tying WHERE attribute_type <> 'bank_account'
),
matches AS (
  SELECT a.inn AS inn_a, b.inn AS inn_b, a.official AND b.official AS is_official,
         if(attribute_type IN ('phone', 'email'), 'contact', attribute_type) AS link_type,
         greatest(a.starts, b.starts) AS since, least(a.ends, b.ends) AS until
  FROM held a JOIN held b USING (attribute_type, value) WHERE a.inn < b.inn AND since < until
),
combined AS (
  SELECT *, greatest(since, starts) < least(until, ends) AS backs
  FROM (FROM links WHERE link_type IN ('director', 'founder', 'address', 'contact'))
  FULL JOIN matches USING (inn_a, inn_b, link_type)
),
domains AS (
  SELECT inn, split_part(value, '@', -1) AS domain,
         count(DISTINCT inn) OVER (PARTITION BY domain) AS holders
  FROM held WHERE attribute_type = 'email' AND contains(value, '@') AND domain <> ''
)
SELECT inn_a, inn_b, link_type, count(DISTINCT link_id) AS link_count,
       coalesce(bool_or(is_official), false) AS official,
       CASE WHEN count(link_id) = 0 THEN 'unrecorded'
            WHEN count(is_official) = 0 THEN 'unsupported'
            WHEN bool_or(backs AND is_official) THEN 'confirmed'
            WHEN bool_or(backs) THEN 'unofficial'
            ELSE 'other_period' END AS verdict,
       (SELECT min(a.holders) FROM domains a JOIN domains b USING (domain)
        WHERE a.inn = inn_a AND b.inn = inn_b) AS domain_holders
FROM combined GROUP BY inn_a, inn_b, link_type
