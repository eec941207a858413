SELECT aln_id, sample_id,
       row_number() OVER (
           PARTITION BY sample_id ORDER BY contig NULLS LAST, pos NULLS LAST, flag & 16, read_name, flag, aln_id
       ) AS sort_no,
       contig, pos
FROM alignments
