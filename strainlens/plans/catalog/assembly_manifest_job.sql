WITH assemblies AS (
    SELECT path, split_part(file_name, '.', 1) AS stem, split_part(stem, '_', 1) AS run_id,
           run_id || '_' || split_part(stem, '_', 2) AS sample_id,
           '/lab/fq/' || run_id || '/' || sample_id || '_1.fq.gz' AS reads1,
           '/lab/fq/' || run_id || '/' || sample_id || '_2.fq.gz' AS reads2
    FROM ${files_by_suffix}
    WHERE search_name = 'assemblies' AND contains(stem, '_')
)
SELECT path, run_id, sample_id, reads1, reads2, reported_species AS species, fasta_path,
       CASE WHEN label IS NULL THEN 'NO_REFERENCE'
            WHEN fasta_count = 0 THEN 'NO_GENOME'
            WHEN fasta_count > 1 THEN 'AMBIGUOUS_GENOME'
            WHEN reads2 NOT IN (SELECT path FROM file_listing) THEN 'NO_READS'
            WHEN reads1 NOT IN (SELECT path FROM file_listing) THEN 'R2_ONLY'
            ELSE 'READY' END AS status
FROM assemblies LEFT JOIN ${sample_reference_job} USING (sample_id)
