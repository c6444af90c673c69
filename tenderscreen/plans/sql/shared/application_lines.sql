-- Applications with their distinct lines, and the lines that each two of them share.
applications AS (
  SELECT *, coalesce(list_distinct([
           nullif(trim(regexp_replace(line, '[\s\v\x{85}\pZ]+', ' ', 'g'), ' '), '')
           FOR line IN string_split(lower(body), chr(10))]), []) AS lines
  FROM source_documents WHERE document_type = 'application' AND participant_inn IS NOT NULL
),
lines AS (SELECT document_id, unnest(lines) AS line FROM applications),
common AS (
  SELECT a.document_id AS document_a, b.document_id AS document_b, count(*) AS shared
  FROM lines a JOIN lines b USING (line) WHERE document_a < document_b GROUP BY ALL
)
