WITH present AS (
    SELECT sample_id, taxon, count(*) OVER (PARTITION BY taxon) AS samples
    FROM ${taxon_shares}
    WHERE db = '16S' AND reads >= 10
)
SELECT a.taxon AS taxon_a, b.taxon AS taxon_b, count(*) AS together, a.samples AS samples_a, b.samples AS samples_b,
       together / (a.samples + b.samples - together) AS jaccard,
       together * (SELECT count(DISTINCT sample_id) FROM present) / (a.samples * b.samples) AS lift
FROM present a JOIN present b ON a.sample_id = b.sample_id AND a.taxon < b.taxon
GROUP BY a.taxon, b.taxon, a.samples, b.samples
HAVING together >= 2
