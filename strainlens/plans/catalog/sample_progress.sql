WITH reports AS (SELECT sample_id, db FROM report_lines UNION SELECT sample_id, db FROM ${report_file_keys}),
written AS (SELECT path FROM file_listing WHERE size_bytes > 0),
flags AS (
    SELECT sample_id,
           count(*) FILTER (db IN ('human', 'fungi', '16S')) = 3 AS primary_done,
           count(*) FILTER (db = 'myco') = 1 AS myco_done,
           '/lab/fasta/' || sample_id || '.fasta' IN (FROM written)
               OR '/lab/fasta/' || sample_id || '_r2.fasta' IN (FROM written) AS assembly_done,
           sample_id IN (SELECT sample_id FROM ${valid_assembly_reports}) AS assembly_qc_done,
           '/lab/vcf/' || sample_id || '_ploidy.vcf' IN (FROM written) AS variants_done
    FROM (SELECT DISTINCT sample_id FROM ${read_manifest_job}) LEFT JOIN reports USING (sample_id)
    GROUP BY sample_id
)
SELECT *, ['primary', 'myco', 'assembly', 'assembly_qc', 'variants'][
    list_position([primary_done, myco_done, assembly_done, assembly_qc_done, variants_done], false)] AS next_step
FROM flags
