SELECT sample_id, a.species, max(number) FILTER (metric = 'n_contigs') AS n_contigs,
       max(number) FILTER (metric = 'n50') AS n50,
       max(number) FILTER (metric = 'genome_fraction_pct') AS genome_fraction_pct
FROM ${assembly_qc_job} a LEFT JOIN ${assembly_numbers} USING (sample_id, kind)
WHERE kind = 'assembly'
GROUP BY ALL
