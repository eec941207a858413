-- The enclosing statement defines reports and their usable lines.
SELECT sample_id, db, rank_code, sum(taxon_fragment)::BIGINT AS rank_reads,
       count(DISTINCT taxon) FILTER (taxon_fragment > 0) AS taxon_count,
       round_even(rank_reads / nullif(max(total_reads), 0) * 100 * 1e2, 0) / 1e2 AS identified_pct
FROM lines JOIN ${contamination_of_reports} USING (sample_id)
WHERE (db = 'myco' AND rank_code IN ('G1', 'S', 'S1')) OR (db = '16S' AND rank_code = 'S')
GROUP BY sample_id, db, rank_code
