-- Every distinct line is compared with every earlier one that has nearly its length and, as one
-- edit requires, its first or its last four characters. Short lines are all compared.
WITH lines AS (
    SELECT doc_id, number, raw, trim(raw, ' ' || chr(9) || chr(13)) AS line
    FROM (
        SELECT doc_id, unnest(parts) AS raw, unnest(range(len(parts))) AS number
        FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
    )
),
firsts AS (
    SELECT line, length(line) AS size, min([doc_id, number]) AS place FROM lines GROUP BY line
),
ends AS (
    SELECT *, unnest([left(line, 4), right(line, 4)]) AS piece FROM firsts WHERE size >= 8
    UNION ALL
    SELECT *, '' FROM firsts WHERE size BETWEEN 1 AND 9
),
candidates AS MATERIALIZED (
    SELECT x.place, x.line AS a, y.line AS b, greatest(x.size, y.size) - 1 AS unedited
    FROM ends x JOIN ends y USING (piece)
    WHERE y.place < x.place AND abs(x.size - y.size) <= 1
      AND (x.size < 2 OR left(x.line, x.size // 2 - 1) = left(y.line, x.size // 2 - 1)
           OR right(x.line, x.size // 2 - 1) = right(y.line, x.size // 2 - 1))
),
kept AS (
    SELECT place FROM firsts
    EXCEPT
    SELECT place FROM candidates
    WHERE list_bool_or([
        left(a, i) = left(b, i) AND right(a, unedited - i) = right(b, unedited - i)
        FOR i IN range(unedited + 1)
    ])
),
judged AS (
    SELECT lines.*, line = '' OR place IS NOT NULL AS stays
    FROM lines LEFT JOIN kept ON place = [doc_id, number]
)
SELECT doc_id,
       CASE WHEN count(raw) > 0
           THEN coalesce(string_agg(raw, chr(10) ORDER BY number) FILTER (stays), '')
       END AS text,
       count(raw) AS n_lines, count(raw) FILTER (NOT stays) AS n_removed
FROM (SELECT doc_id FROM documents) LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
