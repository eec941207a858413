SELECT sample_id, db, line_no, path, rank_code, tax_id, taxon, clade_fragment, taxon_fragment
FROM ${usable_report_lines} SEMI JOIN ${chosen_reports} USING (sample_id, db, path)
