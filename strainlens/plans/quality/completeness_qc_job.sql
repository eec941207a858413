SELECT * EXCLUDE (report_id, kind, written_at)
FROM ${valid_completeness_reports}
QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY written_at, report_id) = 1
