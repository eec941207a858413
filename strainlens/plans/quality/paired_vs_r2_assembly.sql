WITH numbers AS ${assembly_numbers}
SELECT metric, count(*) AS samples, avg(paired.number) AS mean_paired, avg(r2.number) AS mean_r2,
       count(*) FILTER (r2.number > paired.number) AS r2_higher,
       count(*) FILTER (r2.number = paired.number) AS r2_equal,
       count(*) FILTER (r2.number < paired.number) AS r2_lower
FROM numbers paired JOIN numbers r2 USING (sample_id, metric)
WHERE paired.kind = 'assembly' AND r2.kind = 'assembly_r2'
GROUP BY ALL
