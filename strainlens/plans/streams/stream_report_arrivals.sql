SELECT make_timestamp(epoch_us(written_at))::DATE AS report_day, db, count(*) AS line_count,
       count(DISTINCT path) AS reports, coalesce(sum(taxon_fragment) FILTER (taxon_fragment >= 0), 0)::BIGINT AS reads,
       coalesce(sum(taxon_fragment) FILTER (taxon_fragment >= 0 AND rank_code = 'U'), 0)::BIGINT AS unclassified_reads,
       100 * unclassified_reads / nullif(reads, 0) AS unclassified_pct
FROM (SELECT DISTINCT * FROM report_lines)
GROUP BY report_day, db
