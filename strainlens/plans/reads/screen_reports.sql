-- The lines of all four reports of every sample. The myco report counts only pairs with a marker-gene hit.
WITH calls AS (
    SELECT * FROM ${read_classification}
    QUALIFY db != 'myco' OR bool_or(db = '16S' AND hits > 0) OVER (PARTITION BY pair_id)
), steps AS (
    SELECT sample_id, db, pairs, tax_id AS assigned, unnest(coalesce(ancestors, [NULL])) AS node
    FROM (SELECT *, count(*) OVER (PARTITION BY sample_id, db) AS pairs FROM calls)
    LEFT JOIN ${taxon_lineages} USING (tax_id)
)
SELECT sample_id, db, coalesce(rank_code, 'U') AS rank_code, coalesce(node, 0) AS tax_id,
       coalesce(name, 'unclassified') AS name, count(*) AS clade_fragment,
       count(*) FILTER (assigned IS NOT DISTINCT FROM node) AS taxon_fragment, 100 * count(*) / max(pairs) AS percentage
FROM steps LEFT JOIN taxa ON taxa.tax_id = node
GROUP BY ALL
