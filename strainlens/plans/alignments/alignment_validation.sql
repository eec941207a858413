WITH cigars AS (
    SELECT aln_id, sum(on_read) AS read_span, sum(on_genome) AS genome_span,
           min(size) > 0 AND bool_or(op IN ('M', '=', 'X'))
               AND bool_and(op NOT IN ('S', 'H') OR is_leading_clip OR is_trailing_clip) AS sensible
    FROM ${cigar_operations}
    GROUP BY ALL
)
SELECT aln_id, sample_id,
       CASE WHEN g.contig IS NULL THEN 'UNKNOWN_CONTIG'
            WHEN (sensible AND regexp_full_match(cigar, '([0-9]{1,9}[MIDNSHP=X])+')) IS NOT TRUE THEN 'BAD_CIGAR'
            WHEN (length(a.bases) = read_span AND length(quals) = read_span) IS NOT TRUE THEN 'BAD_LENGTH'
            WHEN regexp_matches(quals, '[^!-~]') THEN 'BAD_QUALITY'
            WHEN pos IS NULL OR pos < 1 OR pos + genome_span - 1 > length(g.bases) THEN 'OFF_CONTIG' END AS reason
FROM alignments a LEFT JOIN genomes g ON g.contig = a.contig LEFT JOIN cigars USING (aln_id)
WHERE flag & 4 = 0 AND reason IS NOT NULL
