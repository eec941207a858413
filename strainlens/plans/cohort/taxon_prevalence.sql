SELECT db, rank_code, taxon, count(*) AS samples, count(*) FILTER (place = 1) AS main_in, sum(reads)::BIGINT AS reads,
       count(*) / max(cohort) AS prevalence, sum(ratio) / max(cohort) AS mean_ratio
FROM ${taxon_shares}
JOIN (SELECT db, rank_code, count(*) AS cohort FROM ${rank_totals} GROUP BY ALL) USING (db, rank_code)
GROUP BY ALL
