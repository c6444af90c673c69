WITH
-- include shared/all_meetings
,
-- include shared/all_bid_pairs
,
-- include shared/shared_markers
,
-- include shared/firm_links
, traced AS (
  SELECT DISTINCT procurement_id, inn_a, inn_b, true AS has_trace
  FROM shared WHERE marker_type <> 'subnet'
),
measures AS (
  SELECT inn_a, inn_b, count(*)::DOUBLE AS pair_repeat,
         least(sum(won_a::INT), sum(won_b::INT))
           / nullif(greatest(sum(won_a::INT), sum(won_b::INT)), 0) AS rotation,
         sum(near) / sum(crossing) AS synchrony, count(has_trace)::DOUBLE AS technical,
         (SELECT count(*) FROM links l WHERE l.inn_a = m.inn_a AND l.inn_b = m.inn_b)::DOUBLE
           AS corporate
  FROM meetings m LEFT JOIN duels USING (procurement_id, inn_a, inn_b)
  LEFT JOIN traced USING (procurement_id, inn_a, inn_b)
  GROUP BY m.inn_a, m.inn_b HAVING count(*) >= 3
),
screens (indicator_type, threshold, source_table, method, alternative_explanation) AS (VALUES
  ('pair_repeat', 5e0, 'participations', 'Number of procurements that both firms entered.',
   'Few firms may serve this product in this region.'),
  ('rotation', 0.5, 'participations',
   'The smaller of the two firms'' wins in their common procurements divided by the larger.',
   'Evenly matched firms share wins without any agreement.'),
  ('synchrony', 0.1, 'bids', 'Share of the two firms'' pairs of bids at most 5 seconds apart.',
   'Both react to the same public bids, perhaps automatically, and clocks may be coarse.'),
  ('technical', 1, 'bids',
   'Number of procurements with a shared IP address, session, device or certificate.',
   'The firms may share an internet provider, an office building or a bidding agent.'),
  ('corporate', 1, 'corporate_links',
   'Number of recorded corporate links between the firms, whatever their dates or status.',
   'A link may be out of date or mistaken, and affiliation is lawful in itself.')
)
SELECT inn_a, inn_b, indicator_type, value, threshold,
       CASE WHEN value IS NULL THEN 'не оценено' WHEN value >= threshold THEN 'требует проверки'
            ELSE 'наблюдается' END AS status,
       source_table, method, alternative_explanation
FROM (FROM measures UNPIVOT INCLUDE NULLS (
        value FOR indicator_type IN (pair_repeat, rotation, synchrony, technical, corporate)))
JOIN screens USING (indicator_type)
