SELECT sample_id, mate, valid_reads, invalid_reads, count(base) AS total_bases, avg(quality) AS mean_quality,
       100 * avg((base IN ('G', 'C'))::INT) AS gc_pct, 100 * avg((base = 'N')::INT) AS n_pct,
       100 * avg((quality >= 30)::INT) AS q30_pct
FROM (
    SELECT sample_id, mate, count(*) FILTER (valid) AS valid_reads, count(*) FILTER (NOT valid) AS invalid_reads
    FROM ${judged_mates}
    GROUP BY ALL
) LEFT JOIN ${read_bases} USING (sample_id, mate)
GROUP BY ALL
