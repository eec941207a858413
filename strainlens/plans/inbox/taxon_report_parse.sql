WITH fields AS (
    SELECT path, line_no, sample_id, db, string_split(line, chr(9)) AS raw,
           [regexp_replace(f, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') FOR f IN raw] AS field,
           [if(regexp_full_match(f, '[0-9]{1,15}'), try_cast(f AS BIGINT), NULL) FOR f IN field] AS number
    FROM ${inbox_lines} JOIN ${report_file_keys} USING (path)
    WHERE status != 'BAD_NAME'
)
SELECT path, line_no, sample_id, db,
       if(regexp_full_match(field[1], '[0-9]+(\.[0-9]+)?'), try_cast(field[1] AS DOUBLE), NULL) AS percentage,
       number[2] AS clade_fragment, number[3] AS taxon_fragment, number[4] AS taxon_minimizers,
       number[5] AS est_taxon_minimizers, raw[6] AS rank_code, number[7] AS tax_id, field[8] AS taxon
FROM fields
WHERE len(raw) = 8 AND number[2] IS NOT NULL AND number[3] IS NOT NULL
