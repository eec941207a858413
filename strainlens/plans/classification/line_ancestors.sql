-- Each usable line with itself and each earlier line that is indented less than every line from there down to it.
WITH indented AS (SELECT *, length(regexp_extract(taxonomy, '^ *')) AS indent FROM ${usable_report_lines})
SELECT sample_id, db, path, own.line_no, up.line_no AS ancestor_no, up.taxon, up.rank_code, up.taxon_fragment
FROM indented own JOIN indented up USING (sample_id, db, path)
WHERE up.line_no <= own.line_no
QUALIFY up.line_no = own.line_no OR up.indent < min(up.indent) OVER (
    PARTITION BY path, own.line_no ORDER BY up.line_no DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
