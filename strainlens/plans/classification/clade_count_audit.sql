WITH linked AS (SELECT * FROM ${usable_report_lines} JOIN ${report_tree} USING (path, line_no, sample_id, db))
SELECT own.path, own.line_no, own.sample_id, own.db, own.taxon, own.clade_fragment,
       (own.taxon_fragment + coalesce(sum(child.clade_fragment), 0))::BIGINT AS expected,
       count(child.line_no) AS children, own.clade_fragment - expected AS difference
FROM linked own LEFT JOIN linked child ON child.path = own.path AND child.parent_line_no = own.line_no
GROUP BY own.path, own.line_no, own.sample_id, own.db, own.taxon, own.clade_fragment, own.taxon_fragment
HAVING difference != 0
