WITH RECURSIVE flows AS (
  SELECT DISTINCT event_id, payer_inn AS payer, payee_inn AS payee, event_date, amount
  FROM execution_events WHERE event_type IN ('subcontract', 'transfer') AND payer_inn <> payee_inn
),
reached (origin, inn) AS (
  SELECT payer, payee FROM flows
  UNION
  SELECT origin, payee FROM reached JOIN flows ON payer = inn
),
mates AS (
  SELECT a.origin AS inn, a.inn AS mate
  FROM reached a JOIN reached b ON a.origin = b.inn AND a.inn = b.origin
),
circles AS (SELECT inn, min(mate) AS circle_id, count(*) AS circle_size FROM mates GROUP BY ALL),
chains (origin, inn, day, hops, longest) AS (
  SELECT inn, inn, '-infinity'::DATE, 0, circle_size FROM circles
  UNION
  SELECT origin, payee, event_date, hops + 1, longest FROM chains JOIN flows ON payer = inn
  WHERE event_date >= day AND hops < longest
)
SELECT c.*,
       (SELECT sum(amount) FROM flows JOIN mates m ON (payer, payee) = (m.inn, mate)
        WHERE m.inn = c.inn) AS paid,
       (SELECT sum(amount) FROM flows JOIN mates m ON (payee, payer) = (m.inn, mate)
        WHERE m.inn = c.inn) AS received,
       (SELECT count(DISTINCT mate)
        FROM participations a JOIN participations b USING (procurement_id)
        JOIN mates m ON a.participant_inn = m.inn AND b.participant_inn = mate
        WHERE m.inn = c.inn AND mate <> c.inn) AS rivals,
       (SELECT min(hops) FROM chains r WHERE origin = c.inn AND r.inn = c.inn AND hops > 0)
         AS return_hops,
       (SELECT min(day) FROM chains r WHERE origin = c.inn AND r.inn = c.inn AND hops > 0)
         AS returned_on
FROM circles c
