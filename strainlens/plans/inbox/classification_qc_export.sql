WITH decimals AS (
    SELECT sample_id, coalesce(regexp_replace(printf('%.4f', COLUMNS('.*_pct.*')), '0{1,3}$', ''), '') AS '\0',
           if(COLUMNS('^isolate.*'), 'True', 'False') AS '\0',
           if(myco_status = 'OK', coalesce(COLUMNS('^(?:main_taxon|list)_(?:g1|s|s1)$'), ''), 'REANALYSIS') AS '\0',
           if(s16_status = 'OK', coalesce(list_16s, ''), 'REANALYSIS') AS list_16s, contamination_status, total_reads
    FROM ${classification_qc_job}
)
SELECT sample_id,
       main_taxon_g1, main_pct_g1, isolate95_g1, isolate90_g1, list_g1,
       main_taxon_s, main_pct_s, isolate95_s, isolate90_s, list_s,
       main_taxon_s1, main_pct_s1, isolate95_s1, isolate90_s1, list_s1,
       list_16s, if(contamination_status = 'OK', contamination_pct, 'REANALYSIS') AS contamination_pct,
       total_reads::VARCHAR AS total_reads
FROM decimals
