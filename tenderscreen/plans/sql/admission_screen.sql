WITH judged_entries AS (
  SELECT customer_inn, participant_inn, admitted,
         NOT admitted AND coalesce(contains(lower(result), 'отозван'), false) AS is_withdrawn,
         NOT admitted AND NOT is_withdrawn AS is_rejected,
         rank = 1 AND admitted IS NOT FALSE AND (
           SELECT bool_and(o.admitted IS FALSE) FROM participations o
           WHERE o.procurement_id = e.procurement_id AND o.participant_inn <> e.participant_inn
         ) AS is_sole_win
  FROM participations e JOIN procurements USING (procurement_id)
  WHERE customer_inn IS NOT NULL
),
counts AS (
  SELECT customer_inn, participant_inn, count(*) AS entries,
         count(*) FILTER (is_rejected OR admitted) AS judged,
         count(*) FILTER (is_rejected) AS rejected, count(*) FILTER (is_withdrawn) AS withdrawn,
         count(*) FILTER (is_sole_win) AS sole_wins
  FROM judged_entries GROUP BY ALL
)
SELECT * EXCLUDE (sole_wins), rejected / nullif(judged, 0) AS rejection_rate,
       (SELECT sum(rejected) / nullif(sum(judged), 0) FROM counts o
        WHERE o.participant_inn = c.participant_inn AND o.customer_inn <> c.customer_inn)
         AS firm_rate_elsewhere,
       (SELECT sum(rejected) / nullif(sum(judged), 0) FROM counts o
        WHERE o.customer_inn = c.customer_inn AND o.participant_inn <> c.participant_inn)
         AS customer_rate_others,
       sole_wins
FROM counts c
