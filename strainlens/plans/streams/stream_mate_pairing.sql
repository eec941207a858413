WITH read_files AS (
    SELECT path, modified_at, regexp_extract(path, '_([12])\.(fastq|fq)\.gz$', 1) AS mate
    FROM file_listing
    WHERE prefix(path, '/lab/fq/')
)
SELECT coalesce(a.path, b.path) AS path,
       CASE WHEN b.path IS NULL THEN 'FIRST_ONLY' WHEN a.path IS NULL THEN 'SECOND_ONLY' ELSE 'PAIRED' END AS status,
       if(status = 'PAIRED', b.path, NULL) AS mate_path,
       greatest(a.modified_at, b.modified_at) + to_hours(if(status = 'PAIRED', 0, 1)) AS decided_at
FROM (FROM read_files WHERE mate = '1') a
FULL JOIN (FROM read_files WHERE mate = '2') b
    ON b.path = regexp_replace(a.path, '_1\.(fastq|fq)\.gz$', '_2.\1.gz')
   AND abs(epoch_us(a.modified_at) - epoch_us(b.modified_at)) <= 3600000000
