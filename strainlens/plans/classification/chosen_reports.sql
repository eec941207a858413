SELECT sample_id, db, min(path) AS path, count(DISTINCT path) - 1 AS other_reports
FROM report_lines
WHERE db IN ('human', 'fungi', 'myco', '16S')
GROUP BY ALL
