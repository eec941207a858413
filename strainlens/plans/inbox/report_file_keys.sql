WITH named AS (
    SELECT path, string_split(string_split(path, '/')[-1][:-9], '_') AS token
    FROM inbox_files
    WHERE suffix(path, '.kreport')
), judged AS (
    SELECT *, len(token) >= 3 AND token[1] != '' AND token[2] != ''
              AND token[-1] IN ('human', 'fungi', 'myco', '16S') AS good
    FROM named
), keyed AS (
    SELECT path, if(good, token[1], NULL) AS run_id, if(good, token[1] || '_' || token[2], NULL) AS sample_id,
           if(good, token[-1], NULL) AS db
    FROM judged
)
SELECT *, CASE WHEN sample_id IS NULL THEN 'BAD_NAME'
               WHEN path = min(path) OVER (PARTITION BY sample_id, db) THEN 'CHOSEN'
               ELSE 'SUPERSEDED' END AS status
FROM keyed
