SELECT sample_id, kind, reported_species AS species, report.* EXCLUDE (report_id, sample_id, kind, written_at)
FROM ${valid_assembly_reports} report LEFT JOIN ${sample_reference_job} USING (sample_id)
QUALIFY row_number() OVER (PARTITION BY sample_id, kind ORDER BY written_at, report_id) = 1
