SELECT r.*, o.* EXCLUDE (aln_id)
FROM ${sound_records} r JOIN ${mark_duplicates} USING (aln_id) JOIN ${cigar_operations} o USING (aln_id)
WHERE NOT is_duplicate AND flag & 2816 = 0 AND mapq >= 20
