WITH piled AS ${allele_pileup},
candidates AS (
    SELECT * FROM (
        SELECT sample_id, contig, pos, ref_base AS ref, unnest(['A', 'C', 'G', 'T']) AS alt,
               unnest([n_a, n_c, n_g, n_t]) AS support, depth
        FROM piled
    ) WHERE ref IN ('A', 'C', 'G', 'T') AND alt != ref
    UNION ALL
    SELECT sample_id, contig, pos, ref, alt, support, coalesce(depth, 0)
    FROM ${indel_evidence} LEFT JOIN piled USING (sample_id, contig, pos)
), weighed AS (
    SELECT *, (support - greatest(depth - support, 0)) * log10(99) - log10(999) AS log_odds FROM candidates
)
SELECT * EXCLUDE (log_odds), 10 * if(log_odds > 30, log_odds, log10(1 + pow(10, log_odds))) AS quality
FROM weighed
WHERE (depth >= 5 AND 100 * support >= 80 * depth) OR (support >= 2 AND 2 * support > depth AND quality >= 30)
