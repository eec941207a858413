-- The components of the vectors with a cosine of 0.9 or more, from all pairs of equal length.
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x != 0]) > 0),
links AS MATERIALIZED (
    SELECT a.vec_id AS one, b.vec_id AS other
    FROM usable a JOIN usable b ON len(a.vector) = len(b.vector) AND a.vec_id != b.vec_id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.9),
degrees AS (
    SELECT vec_id, count(other) AS n_links FROM embeddings LEFT JOIN links ON vec_id = one GROUP BY vec_id),
reached (vec_id, member) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT vec_id, other FROM reached JOIN links ON member = one)
SELECT vec_id, n_links, min(member) AS component_id, vec_id = min(member) AS kept
FROM degrees JOIN reached USING (vec_id)
GROUP BY vec_id, n_links
