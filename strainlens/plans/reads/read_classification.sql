WITH ancestry AS (SELECT tax_id, unnest(ancestors) AS ancestor, generate_subscripts(ancestors, 1) AS level
                  FROM ${taxon_lineages}),
sequences AS (SELECT pair_id, 31 AS k, bases FROM ${judged_mates}),
hit_taxa AS (
    SELECT pair_id, db, tax_id, count(*) AS hits
    FROM ${canonical_words} JOIN ${kmer_taxon_index} USING (kmer)
    GROUP BY ALL
), leaders AS (
    SELECT own.pair_id, own.db, own.tax_id
    FROM hit_taxa own JOIN ancestry USING (tax_id)
    JOIN hit_taxa up ON up.pair_id = own.pair_id AND up.db = own.db AND up.tax_id = ancestor
    GROUP BY own.pair_id, own.db, own.tax_id
    QUALIFY rank() OVER (PARTITION BY own.pair_id, own.db ORDER BY sum(up.hits) DESC) = 1
), winners AS (
    SELECT pair_id, db, ancestor AS winner
    FROM (SELECT *, count(*) OVER (PARTITION BY pair_id, db) AS tied FROM leaders) JOIN ancestry USING (tax_id)
    GROUP BY pair_id, db, ancestor, level, tied
    HAVING count(*) = tied
    QUALIFY level = max(level) OVER (PARTITION BY pair_id, db)
)
SELECT pair_id, db, sample_id, coalesce(sum(hits), 0)::INT AS hits, if(sum(hits) >= 2, max(winner), NULL) AS tax_id
FROM (SELECT pair_id, sample_id, unnest(['human', 'fungi', 'myco', '16S']) AS db FROM read_pairs)
LEFT JOIN hit_taxa USING (pair_id, db)
LEFT JOIN winners USING (pair_id, db)
GROUP BY ALL
