SELECT sample_id, load_no, total_reads, contamination_pct, main_taxon_s, main_pct_s,
       contamination_status, myco_status, s16_status
FROM (SELECT 1 AS load_no, * FROM ${first_half_year_qc} UNION ALL SELECT 2, * FROM ${classification_qc_job})
QUALIFY load_no = min(load_no) OVER (PARTITION BY sample_id)
