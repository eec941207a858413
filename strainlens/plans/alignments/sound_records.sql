SELECT * FROM alignments ANTI JOIN ${alignment_validation} USING (aln_id) WHERE flag & 4 = 0
