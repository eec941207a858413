WITH files AS ${report_file_keys}, accepted AS ${taxon_report_parse}
SELECT path, 0 AS line_no, if(status = 'BAD_NAME', 'BAD_NAME', 'EMPTY_REPORT') AS reason, NULL::VARCHAR AS line_text
FROM files ANTI JOIN accepted USING (path)
UNION ALL
SELECT path, line_no, if(len(string_split(line, chr(9))) = 8, 'BAD_COUNT', 'FIELD_COUNT'), line
FROM ${inbox_lines} JOIN files USING (path) ANTI JOIN accepted USING (path, line_no)
WHERE status != 'BAD_NAME' AND line != ''
