-- Every pair of usable vectors is compared. Ids are taken to be unique, and lengths to be equal.
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(embedding) = len([value FOR value IN embedding IF isfinite(value)])
        AND len([value FOR value IN embedding IF value <> 0]) > 0
), links AS (
    SELECT one.vec_id AS a, other.vec_id AS b
    FROM usable one JOIN usable other ON one.vec_id <> other.vec_id
    WHERE list_cosine_similarity(one.vector, other.vector) >= 0.95
), reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT vec_id, b FROM reached JOIN links ON a = other
)
SELECT
    vec_id,
    (SELECT count(*) FROM links WHERE a = vec_id) AS n_links,
    min(other) AS component_id,
    vec_id = min(other) AS kept
FROM reached
GROUP BY vec_id
