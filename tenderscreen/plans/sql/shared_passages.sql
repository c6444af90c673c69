-- All equal runs of 20 words are paired, and those that follow each other are joined up.
WITH texts AS (
  SELECT document_id, entity_id, participant_inn AS inn,
         [lower(word) FOR word IN regexp_extract_all(body, '[\p{L}\p{Nd}]+')] AS words
  FROM source_documents WHERE document_type = 'application' AND participant_inn IS NOT NULL
),
runs AS (
  SELECT document_id, inn, start, array_to_string(words[start:start + 19], ' ') AS run
  FROM texts, unnest(range(1, len(words) - 18)) AS starts(start)
),
equal_runs AS (
  SELECT a.document_id AS document_a, b.document_id AS document_b, a.start AS at_a, b.start AS at_b,
         a.start - row_number() OVER (
           PARTITION BY a.document_id, b.document_id, a.start - b.start ORDER BY a.start
         ) AS island
  FROM runs a JOIN runs b USING (run) WHERE a.document_id < b.document_id AND a.inn <> b.inn
),
spans AS (
  SELECT document_a, document_b, min(at_a) AS start_a, min(at_b) AS start_b,
         count(*) + 19 AS word_count
  FROM equal_runs GROUP BY document_a, document_b, at_a - at_b, island
),
passages AS (
  SELECT document_a, document_b, start_a, start_b, a.inn AS inn_a, b.inn AS inn_b, word_count,
         array_to_string(a.words[start_a:start_a + word_count - 1], ' ') AS passage,
         a.entity_id = b.entity_id AS same_procurement
  FROM spans JOIN texts a ON a.document_id = document_a JOIN texts b ON b.document_id = document_b
),
held AS (
  SELECT passage, count(DISTINCT inn) AS holders
  FROM (SELECT DISTINCT passage FROM passages)
  JOIN (SELECT inn, ' ' || array_to_string(words, ' ') || ' ' AS line FROM texts)
    ON contains(line, ' ' || passage || ' ')
  GROUP BY ALL
)
SELECT * EXCLUDE (same_procurement), same_procurement FROM passages JOIN held USING (passage)
