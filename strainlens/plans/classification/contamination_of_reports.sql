-- The enclosing statement defines reports and their usable lines.
WITH per_report AS (
    SELECT sample_id, db, count(line_no) AS line_count, sum(taxon_fragment)::BIGINT AS reads,
           first(clade_fragment ORDER BY line_no) FILTER (rank_code = 'R') AS root_reads
    FROM reports LEFT JOIN lines USING (sample_id, db)
    GROUP BY ALL
), per_sample AS (
    SELECT sample_id,
           coalesce(first(reads ORDER BY list_position(['human', 'fungi', 'myco', '16S'], db)) FILTER (reads > 0), 0)
               AS total_reads,
           max(root_reads) FILTER (db = 'human') AS human_reads,
           max(root_reads) FILTER (db = 'fungi') AS fungi_reads,
           CASE WHEN count(*) FILTER (db IN ('human', 'fungi')) < 2 THEN 'MISSING_REPORT'
                WHEN min(line_count) FILTER (db IN ('human', 'fungi')) = 0 THEN 'EMPTY_REPORT'
                WHEN human_reads IS NULL OR fungi_reads IS NULL THEN 'NO_ROOT'
                WHEN total_reads = 0 THEN 'NO_READS'
                ELSE 'OK' END AS status
    FROM per_report
    GROUP BY sample_id
)
SELECT * EXCLUDE (share), share * 100 AS contamination_pct, coalesce(1 - share, 0.01e0) AS factor
FROM (
    SELECT *, if(status = 'OK', round_even((human_reads + fungi_reads) / total_reads * 1e6, 0) / 1e6, NULL) AS share
    FROM per_sample
)
