WITH seen_files AS (SELECT path FROM inbox_files WHERE modified_at < TIMESTAMPTZ '2024-07-01 00:00:00+00')
SELECT * FROM ${qc_of_seen_files}
