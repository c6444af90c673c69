WITH priced AS (
  SELECT procurement_id, platform, date_trunc('quarter', published_at) AS quarter, region, okpd2,
         (nmck::DECIMAL(38,2) * 100)::HUGEINT AS cents, length(cents::VARCHAR) AS band,
         cents - (won::DECIMAL(38,2) * 100)::HUGEINT AS fall,
         sign(fall) * ((20000 * abs(fall) + cents) // (2 * cents)) AS hundredths
  FROM procurements
  JOIN (SELECT procurement_id, min(final_price) AS won FROM participations WHERE rank = 1
        GROUP BY ALL) USING (procurement_id)
  WHERE nmck > 0 AND won IS NOT NULL
),
entered AS (
  SELECT procurement_id, participant_inn AS inn
  FROM participations SEMI JOIN priced USING (procurement_id)
),
cases AS (
  SELECT a.inn AS inn_a, b.inn AS inn_b, priced.*, count(*) OVER (PARTITION BY a.inn, b.inn) AS cases
  FROM entered a JOIN entered b USING (procurement_id) JOIN priced USING (procurement_id)
  WHERE a.inn < b.inn QUALIFY cases >= 3
),
matched AS (
  SELECT c.*, 'platform' AS control_group, p.procurement_id AS control
  FROM cases c JOIN priced p USING (platform, quarter)
  UNION ALL
  SELECT c.*, 'subject', p.procurement_id FROM cases c JOIN priced p USING (region, okpd2, band)
  UNION ALL
  SELECT c.*, 'participants', e.procurement_id FROM cases c JOIN entered e ON inn IN (inn_a, inn_b)
),
compared AS (
  SELECT m.inn_a, m.inn_b, control_group, unnest(['absolute', 'percent']) AS normalisation,
         unnest([m.fall - p.fall, m.hundredths - p.hundredths]) AS lead
  FROM matched m JOIN priced p ON p.procurement_id = control
  ANTI JOIN cases c ON (c.inn_a, c.inn_b, c.procurement_id) = (m.inn_a, m.inn_b, control)
),
counted AS (
  SELECT inn_a, inn_b, control_group, normalisation, tie_rule, cases, count(lead) AS comparisons,
         count(*) FILTER (lead < 0) AS smaller, count(*) FILTER (lead = 0) AS tied
  FROM (SELECT DISTINCT inn_a, inn_b, cases FROM cases)
  CROSS JOIN (VALUES ('platform'), ('subject'), ('participants')) g(control_group)
  CROSS JOIN (VALUES ('absolute'), ('percent')) n(normalisation)
  CROSS JOIN (VALUES ('half'), ('drop')) r(tie_rule)
  LEFT JOIN compared USING (inn_a, inn_b, control_group, normalisation)
  GROUP BY ALL
),
shares AS (
  SELECT *, if(tie_rule = 'half', (smaller + tied / 2) / nullif(comparisons, 0),
               smaller / nullif(comparisons - tied, 0)) AS smaller_share
  FROM counted
)
SELECT *, coalesce(bool_and(smaller_share > 0.5) OVER pair OR bool_and(smaller_share < 0.5) OVER pair,
                   false) AS stable
FROM shares WINDOW pair AS (PARTITION BY inn_a, inn_b)
