WITH lineages AS ${taxon_lineages},
sequences AS (SELECT contig, db, tax_id, 31 AS k, bases FROM genomes),
holders AS (
    SELECT db, kmer, ancestors, count(*) OVER (PARTITION BY db, kmer) AS holder_count
    FROM (SELECT DISTINCT * FROM ${canonical_words}) JOIN lineages USING (tax_id)
), covering AS (
    SELECT db, kmer, tax_id, holder_count
    FROM (SELECT db, kmer, unnest(ancestors) AS tax_id, holder_count FROM holders)
    GROUP BY ALL
    HAVING count(*) = holder_count
)
SELECT db, kmer, arg_max(tax_id, depth) AS tax_id, holder_count AS sequences
FROM covering JOIN lineages USING (tax_id)
GROUP BY ALL
