WITH RECURSIVE alleles AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY sample_id) AS substitutions FROM ${clear_substitutions}
), linked AS MATERIALIZED (
    SELECT a.sample_id, a.substitutions, b.sample_id AS other
    FROM alleles a JOIN alleles b USING (contig, pos, alt)
    GROUP BY a.sample_id, a.substitutions, b.sample_id, b.substitutions
    HAVING 2 * count(*) >= a.substitutions + b.substitutions - count(*)
), reached AS (
    SELECT sample_id, other FROM linked
    UNION
    SELECT r.sample_id, l.other FROM reached r JOIN linked l ON l.sample_id = r.other
)
SELECT * FROM (SELECT sample_id, substitutions, count(*) - 1 AS links FROM linked GROUP BY ALL)
JOIN (SELECT sample_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY ALL) USING (sample_id)
