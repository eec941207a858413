WITH firsts AS (
    SELECT path, file_name[:-4] AS stem, split_part(stem, '_', 1) AS run_id,
           run_id || '_' || split_part(stem, '_', 2) AS sample_id,
           replace(replace(file_name, '_1.fastq.gz', '_2.fastq.gz'), '_1.fq.gz', '_2.fq.gz') AS mate_name
    FROM ${files_by_suffix}
    WHERE search_name = 'reads_tree' AND contains(file_name, '_')
)
SELECT firsts.*, printf('@RG\tID:%s\tLB:%s\tPL:MGI\tPM:G50\tSM:%s', sample_id, run_id, sample_id) AS read_group,
       sample_id || '.bam' AS bam_name, sample_id || '_ploidy.vcf' AS vcf_name,
       if(fasta_count = 1, fasta_path, NULL) AS fasta_path
FROM firsts LEFT JOIN ${sample_reference_job} USING (sample_id)
