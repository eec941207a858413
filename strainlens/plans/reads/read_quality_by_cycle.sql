SELECT sample_id, mate, cycle, count(*) AS reads, avg(quality) AS mean_quality,
       quantile_disc(quality, 0.25) AS q25, quantile_disc(quality, 0.5) AS q50, quantile_disc(quality, 0.75) AS q75,
       count(*) FILTER (base = 'A') AS n_a, count(*) FILTER (base = 'C') AS n_c, count(*) FILTER (base = 'G') AS n_g,
       count(*) FILTER (base = 'T') AS n_t, count(*) FILTER (base NOT IN ('A', 'C', 'G', 'T')) AS n_other
FROM ${read_bases}
GROUP BY ALL
