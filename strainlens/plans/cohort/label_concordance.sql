WITH leaders AS (SELECT * FROM ${taxon_shares} WHERE rank_code = 'S' AND place = 1)
SELECT label, replace(target.taxon, ' ', '_') AS called, count(*) AS samples,
       count(*) / sum(count(*)) OVER (PARTITION BY label) AS label_share, label = called AS agrees,
       count(*) FILTER (marker.taxon = target.taxon) AS confirmed_16s
FROM leaders target
JOIN ${current_labels} USING (sample_id)
LEFT JOIN (FROM leaders WHERE db = '16S') marker USING (sample_id)
WHERE target.db = 'myco' AND label IS NOT NULL
GROUP BY label, called
