WITH valid AS (
    SELECT report_id, true AS is_valid, complete_pct FROM ${valid_completeness_reports}
    UNION ALL BY NAME
    SELECT report_id, true AS is_valid, n50 FROM ${valid_assembly_reports}
)
SELECT sample_id, kind, count(is_valid) AS valid_reports, count(*) - count(is_valid) AS invalid_reports,
       first(report_id ORDER BY written_at, report_id) FILTER (is_valid) AS report_id,
       first(complete_pct ORDER BY written_at, report_id) FILTER (is_valid) AS complete_pct,
       first(n50 ORDER BY written_at, report_id) FILTER (is_valid) AS n50
FROM (SELECT DISTINCT * FROM quality_reports) LEFT JOIN valid USING (report_id)
WHERE kind IN ('completeness', 'assembly', 'assembly_r2')
GROUP BY sample_id, kind
