WITH firsts AS (
    SELECT path, split_part(file_name, '.', 1) AS stem, split_part(stem, '_', 1) AS run_id,
           run_id || '_' || split_part(stem, '_', 2) AS sample_id,
           replace(replace(path, '_1.fastq.gz', '_2.fastq.gz'), '_1.fq.gz', '_2.fq.gz') AS mate_path
    FROM ${files_by_suffix}
    WHERE search_name = 'reads_tree' AND contains(stem, '_')
)
SELECT *, mate_path != path AND mate_path IN (SELECT path FROM file_listing) AS paired,
       replace(replace(path, '_1.fastq.gz', ''), '_1.fq.gz', '') || '*' AS pair_glob,
       [sample_id || '_' || db || '.kreport' FOR db IN ['human', 'fungi', 'myco', '16S']] AS report_names,
       stem || '.fasta' AS fasta_name
FROM firsts
