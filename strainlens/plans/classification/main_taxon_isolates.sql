SELECT sample_id, rank_code, taxon AS main_taxon, pct AS main_pct,
       (ratio > 0.95e0) IS TRUE AS isolate95, (ratio >= 0.9e0) IS TRUE AS isolate90
FROM (SELECT sample_id, unnest(['G1', 'S', 'S1']) AS rank_code FROM ${sample_contamination})
LEFT JOIN (SELECT * FROM ${taxon_shares} WHERE db = 'myco' AND place = 1) USING (sample_id, rank_code)
