SELECT split_part(sample_id, '_', 1) AS run_id, count(*) AS samples, sum(total_reads)::BIGINT AS total_reads,
       count(*) FILTER (contamination_status != 'OK' OR myco_status != 'OK' OR s16_status != 'OK')
           AS reanalysis_samples,
       count(*) FILTER (isolate95_s) AS isolates95, count(*) FILTER (isolate90_s) AS isolates90,
       count(DISTINCT main_taxon_s) AS species_count,
       median(contamination_pct) AS median_contamination_pct, max(contamination_pct) AS max_contamination_pct
FROM ${sample_qc_wide}
GROUP BY ALL
