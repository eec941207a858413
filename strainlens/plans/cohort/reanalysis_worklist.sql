WITH reports AS ${chosen_reports},
checks AS (
    SELECT sample_id, db,
           CASE WHEN count(other_reports) = 0 THEN 'MISSING_REPORT'
                WHEN count(line_no) = 0 THEN 'EMPTY_REPORT'
                WHEN db IN ('human', 'fungi') AND NOT bool_or(rank_code = 'R') THEN 'NO_ROOT'
                WHEN db = 'myco' AND NOT bool_or(rank_code IN ('G1', 'S', 'S1')) THEN 'NO_TAXA'
                WHEN db = '16S' AND NOT bool_or(rank_code = 'S') THEN 'NO_TAXA'
                WHEN sum(taxon_fragment) = 0 THEN 'NO_READS' END AS reason,
           coalesce(max(other_reports), 0) AS other_reports
    FROM (SELECT DISTINCT sample_id, unnest(['human', 'fungi', 'myco', '16S']) AS db FROM reports)
    LEFT JOIN reports USING (sample_id, db)
    LEFT JOIN ${chosen_report_lines} USING (sample_id, db)
    GROUP BY sample_id, db
)
SELECT * FROM checks
LEFT JOIN (SELECT sample_id, min(path) AS reads_path FROM ${read_manifest_job} WHERE paired GROUP BY ALL)
    USING (sample_id)
WHERE reason IS NOT NULL
