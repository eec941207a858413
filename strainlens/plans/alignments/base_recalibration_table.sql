SELECT sample_id, quality AS reported_quality, cycle, count(*) AS observations,
       count(*) FILTER (base != ref_base) AS mismatches,
       -10 * log10((mismatches + 1) / (observations + 2)) AS empirical_quality
FROM ${paired_bases} ANTI JOIN ${clear_substitutions} USING (sample_id, contig, pos)
WHERE ref_base IN ('A', 'C', 'G', 'T')
GROUP BY sample_id, quality, cycle
