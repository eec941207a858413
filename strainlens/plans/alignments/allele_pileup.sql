SELECT sample_id, contig, pos, ref_base, count(*) FILTER (base = 'A') AS n_a, count(*) FILTER (base = 'C') AS n_c,
       count(*) FILTER (base = 'G') AS n_g, count(*) FILTER (base = 'T') AS n_t, count(*) AS depth
FROM ${paired_bases}
WHERE quality >= 10
GROUP BY ALL
