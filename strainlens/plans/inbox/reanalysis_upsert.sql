WITH early AS ${first_half_year_qc},
kept AS (SELECT * FROM early WHERE contamination_status = 'OK' AND myco_status = 'OK' AND s16_status = 'OK')
SELECT sample_id, outcome, total_reads, contamination_pct, main_taxon_s, main_pct_s,
       contamination_status, myco_status, s16_status
FROM (
    SELECT 'KEPT' AS outcome, * FROM kept
    UNION ALL
    SELECT if(sample_id IN (SELECT sample_id FROM early), 'REPLACED', 'INSERTED'), *
    FROM ${classification_qc_job} ANTI JOIN kept USING (sample_id)
)
