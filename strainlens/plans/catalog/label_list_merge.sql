WITH entries AS (
    SELECT regexp_replace(split_part(line, ':', 1), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS sample_id,
           nullif(regexp_replace(line[instr(line, ':') + 1:], '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '')
               AS listed,
           path
    FROM ${inbox_lines}
    WHERE suffix(path, '.labels.yaml') AND contains(line, ':') AND sample_id != '' AND NOT prefix(sample_id, '#')
    QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY modified_at DESC, path DESC, line_no DESC) = 1
)
SELECT sample_id, if(path IS NULL, label, listed) AS species, path AS source_path,
       CASE WHEN list_name IS NULL THEN 'INSERTED' WHEN species IS DISTINCT FROM label THEN 'UPDATED' ELSE 'KEPT' END
           AS outcome
FROM ${current_labels} FULL JOIN entries USING (sample_id)
