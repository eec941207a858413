SELECT sample_id, replace(main_taxon, ' ', '_') AS species, main_pct, assembly
FROM ${main_taxon_isolates} LEFT JOIN species_refs r ON r.species = replace(main_taxon, ' ', '_')
WHERE rank_code = 'S' AND isolate90
