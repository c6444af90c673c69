-- Every pair of usable vectors with one label is measured.
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
      AND len([x FOR x IN embedding IF x <> 0]) > 0
),
links AS (
    SELECT x.vec_id AS a, y.vec_id AS b
    FROM usable x JOIN usable y USING (label)
    WHERE x.vec_id <> y.vec_id AND CASE
        WHEN len(x.vector) = len(y.vector) THEN list_cosine_similarity(x.vector, y.vector) >= 0.98
    END
),
reach(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT vec_id, b FROM reach JOIN links ON a = other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links,
       min(other) AS component_id, min(other) = vec_id AS kept
FROM reach
GROUP BY vec_id
