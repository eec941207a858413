SELECT path, line_no, sample_id, db, max(ancestor_no) FILTER (ancestor_no < line_no) AS parent_line_no,
       (count(*) - 1)::INT AS depth, string_agg(taxon, '|' ORDER BY ancestor_no) AS lineage
FROM ${line_ancestors}
GROUP BY ALL
