WITH reference_lengths AS (
    SELECT sample_id, sum(length(bases))::BIGINT AS reference_length
    FROM ${sample_reference_job} JOIN genomes USING (assembly)
    GROUP BY ALL
), running AS (
    SELECT *, length(bases) AS size, sum(size) OVER longest_first AS reached, count(*) OVER longest_first AS taken,
           sum(size) OVER (PARTITION BY sample_id) AS whole
    FROM (SELECT DISTINCT sample_id, header, bases FROM contigs WHERE length(bases) >= 500)
    WINDOW longest_first AS (PARTITION BY sample_id ORDER BY size DESC ROWS UNBOUNDED PRECEDING)
)
SELECT sample_id, count(*) AS n_contigs, sum(size)::BIGINT AS total_length, max(size) AS largest_contig,
       max(size) FILTER (2 * reached >= whole) AS n50, min(taken) FILTER (2 * reached >= whole) AS l50,
       max(size) FILTER (10 * reached >= 9 * whole) AS n90, min(taken) FILTER (10 * reached >= 9 * whole) AS l90,
       sum(size * size) / total_length AS aun,
       100 * sum(length(regexp_replace(bases, '[^GCgc]', '', 'g')))
           / nullif(sum(length(regexp_replace(bases, '[^ACGTacgt]', '', 'g'))), 0) AS gc_pct,
       100000 * sum(length(regexp_replace(bases, '[^Nn]+', '', 'g'))) / total_length AS ns_per_100_kbp,
       reference_length, max(size) FILTER (2 * reached >= reference_length) AS ng50
FROM running LEFT JOIN reference_lengths USING (sample_id)
GROUP BY sample_id, reference_length
