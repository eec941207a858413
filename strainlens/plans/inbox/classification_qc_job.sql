WITH seen_files AS (SELECT path FROM inbox_files)
SELECT * FROM ${qc_of_seen_files}
