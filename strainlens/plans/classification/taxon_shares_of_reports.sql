-- The enclosing statement defines reports and their usable lines.
WITH named AS (
    SELECT sample_id, db, rank_code, taxon, last(taxon_fragment ORDER BY line_no) AS reads, min(line_no) AS first_line
    FROM lines
    WHERE taxon_fragment > 0
    GROUP BY ALL
)
SELECT sample_id, db, rank_code, taxon, reads, reads * factor / rank_reads AS ratio,
       round_even(ratio * 100 * 1e2, 0) / 1e2 AS pct,
       row_number() OVER (PARTITION BY sample_id, db, rank_code ORDER BY ratio DESC, first_line)::INT AS place
FROM named
JOIN ${rank_totals_of_reports} USING (sample_id, db, rank_code)
JOIN ${contamination_of_reports} USING (sample_id)
