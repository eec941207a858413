WITH records AS (
    SELECT a.sample_id, count(*) FILTER (flag & 2304 = 0) AS reads, count(*) FILTER (flag & 2308 = 0) AS mapped_reads,
           count(*) FILTER (flag & 2304 = 0 AND is_duplicate) AS duplicate_reads,
           duplicate_reads / nullif(mapped_reads, 0) AS duplicate_rate,
           median(tlen) FILTER (flag & 2310 = 2 AND NOT is_duplicate AND tlen > 0) AS median_fragment
    FROM alignments a JOIN ${mark_duplicates} USING (aln_id)
    GROUP BY a.sample_id
)
SELECT records.*, count(pos) AS covered_positions, count(*) FILTER (depth >= 5) AS positions_5x,
       avg(depth) AS mean_depth
FROM records LEFT JOIN ${allele_pileup} USING (sample_id)
GROUP BY ALL
