WITH entries AS (
    SELECT * FROM (
        SELECT string_split(path, '/')[-1] AS list_name,
               unnest(string_split(regexp_replace(content, '[\r\n]', '', 'g'), ',')) AS entry
        FROM inbox_files
        WHERE suffix(path, 'clude')
    ) WHERE entry != ''
)
SELECT sample_id, run_id,
       CASE WHEN EXISTS (FROM entries WHERE list_name = run_id || '.exclude' AND entry = sample_id) THEN 'EXCLUDED'
            WHEN EXISTS (FROM entries WHERE list_name = run_id || '.include' AND entry = sample_id) THEN 'SELECTED'
            WHEN EXISTS (FROM entries WHERE list_name = run_id || '.include') THEN 'NOT_INCLUDED'
            ELSE 'SELECTED' END AS decision
FROM (SELECT DISTINCT sample_id, run_id FROM ${report_file_keys} WHERE sample_id IS NOT NULL)
