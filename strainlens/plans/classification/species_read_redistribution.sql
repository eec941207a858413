WITH RECURSIVE above AS MATERIALIZED (
    SELECT * FROM ${line_ancestors} SEMI JOIN ${chosen_reports} USING (sample_id, db, path)
    WHERE db = 'myco' AND ancestor_no < line_no
), species AS MATERIALIZED (
    SELECT sample_id, line_no, taxon, clade_fragment
    FROM ${chosen_report_lines} ANTI JOIN (FROM above WHERE rank_code = 'S') USING (sample_id, line_no)
    WHERE db = 'myco' AND rank_code = 'S' AND clade_fragment > 0
), estimates AS (
    SELECT 0 AS step, *, clade_fragment::DOUBLE AS estimated_reads FROM species
    UNION ALL
    SELECT step + 1, sample_id, line_no, taxon, clade_fragment, clade_fragment + coalesce(sum(received), 0)
    FROM (
        SELECT e.*, a.taxon_fragment * estimated_reads / sum(estimated_reads) OVER (PARTITION BY sample_id, ancestor_no)
                   AS received
        FROM estimates e LEFT JOIN above a USING (sample_id, line_no)
        WHERE step < 20
    )
    GROUP BY step, sample_id, line_no, taxon, clade_fragment
)
SELECT * EXCLUDE (step), estimated_reads / sum(estimated_reads) OVER (PARTITION BY sample_id) AS share
FROM estimates
WHERE step = 20
