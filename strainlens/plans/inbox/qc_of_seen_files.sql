-- QC rows from the report files whose paths the enclosing statement lists in seen_files.
WITH reports AS (
    SELECT sample_id, db, min(path) AS path
    FROM ${report_file_keys} SEMI JOIN seen_files USING (path)
    WHERE sample_id IS NOT NULL
    GROUP BY ALL
), lines AS (
    SELECT * FROM ${taxon_report_parse} SEMI JOIN reports USING (path)
)
SELECT * FROM ${qc_of_reports}
