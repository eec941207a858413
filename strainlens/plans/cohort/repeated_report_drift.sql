WITH entries AS (
    SELECT sample_id, db, path, rank_code, taxon, sum(taxon_fragment) AS entry_reads, min(written_at) AS written_at
    FROM ${usable_report_lines}
    GROUP BY ALL
), series AS (
    SELECT sample_id, db, path, lag(path) OVER in_turn AS previous_path, sum(entry_reads)::BIGINT AS reads,
           lag(reads) OVER in_turn AS previous_reads
    FROM entries
    GROUP BY sample_id, db, path
    HAVING reads > 0
    WINDOW in_turn AS (PARTITION BY sample_id, db ORDER BY min(written_at), path)
)
SELECT s.*, sum(least(this.entry_reads / reads, coalesce(that.entry_reads, 0) / previous_reads)) AS overlap
FROM series s
JOIN entries this USING (sample_id, db, path)
LEFT JOIN entries that ON (that.sample_id, that.db, that.path, that.rank_code, that.taxon)
                          = (s.sample_id, s.db, s.previous_path, this.rank_code, this.taxon)
WHERE previous_path IS NOT NULL
GROUP BY ALL
