SELECT sample_id, contig, pos, alt
FROM (SELECT *, unnest(['A', 'C', 'G', 'T']) AS alt, unnest([n_a, n_c, n_g, n_t]) AS support FROM ${allele_pileup})
WHERE ref_base IN ('A', 'C', 'G', 'T') AND alt != ref_base AND depth >= 5 AND 100 * support >= 80 * depth
