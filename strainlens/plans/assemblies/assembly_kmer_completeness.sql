WITH own AS (
    WITH sequences AS (SELECT sample_id, 101 AS k, bases FROM contigs WHERE length(bases) >= 500)
    SELECT DISTINCT sample_id, kmer FROM ${canonical_words}
), expected AS (
    WITH sequences AS (SELECT assembly, 101 AS k, bases FROM genomes WHERE assembly IS NOT NULL)
    SELECT DISTINCT assembly, kmer, true AS shared FROM ${canonical_words}
)
SELECT sample_id, assembly, reference_kmers, count(shared) AS shared_kmers,
       count(kmer) - count(shared) AS foreign_kmers, 100 * count(shared) / reference_kmers AS completeness_pct
FROM (SELECT DISTINCT sample_id FROM contigs WHERE length(bases) >= 500)
JOIN ${sample_reference_job} USING (sample_id)
JOIN (SELECT assembly, count(*) AS reference_kmers FROM expected GROUP BY ALL) USING (assembly)
LEFT JOIN own USING (sample_id)
LEFT JOIN expected USING (assembly, kmer)
GROUP BY sample_id, assembly, reference_kmers
