WITH lines AS (
    SELECT path, line_no, regexp_replace(line, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS text
    FROM ${inbox_lines}
    WHERE suffix(path, '.refs.yaml') AND NOT prefix(text, '#')
), headings AS (
    SELECT path, line_no, regexp_replace(text[:length(text) - 1], '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS species,
           lead(line_no, 1, 2147483647) OVER (PARTITION BY path ORDER BY line_no) AS next_no
    FROM lines
    WHERE suffix(text, ':') AND NOT prefix(text, '- ')
    QUALIFY line_no = max(line_no) OVER (PARTITION BY path, species)
), sections AS (
    SELECT h.path, species, count(i.line_no)::INT AS item_count,
           list(regexp_replace(i.text[3:], '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') ORDER BY i.line_no) AS item
    FROM headings h
    LEFT JOIN lines i ON i.path = h.path AND i.line_no BETWEEN h.line_no AND h.next_no AND prefix(i.text, '- ')
    GROUP BY ALL
)
SELECT path, species, item[1] AS assembly, item[2] AS refseq_id, item[3] AS genbank_id, item_count FROM sections
