-- Technical markers, and the pairs of bidders who used the same one in a procurement.
markers AS (
  SELECT DISTINCT * FROM (
    SELECT procurement_id, participant_inn, ip, session_id AS session, device, certificate,
           regexp_extract(ip, '^(\d+\.\d+\.\d+)\.\d+$', 1) AS subnet
    FROM bids
  ) UNPIVOT (marker_value FOR marker_type IN (ip, session, device, certificate, subnet))
  WHERE marker_value <> ''
),
shared AS (
  SELECT procurement_id, a.participant_inn AS inn_a, b.participant_inn AS inn_b, marker_type,
         marker_value
  FROM markers a JOIN markers b USING (procurement_id, marker_type, marker_value)
  WHERE inn_a < inn_b
)
