WITH members AS (
    SELECT *, unnest(['SPECIES', 'GENUS', 'ALL']) AS level,
           unnest([species, split_part(species, '_', 1), 'all']) AS name
    FROM ${paired_assembly_figures} LEFT JOIN ${completeness_qc_job} USING (sample_id)
    WHERE species IS NOT NULL
)
SELECT level, name, count(*) AS samples, median(n50) AS median_n50, median(n_contigs) AS median_contigs,
       avg(genome_fraction_pct) AS mean_genome_fraction_pct, avg(complete_pct) AS mean_complete_pct
FROM members
GROUP BY ALL
