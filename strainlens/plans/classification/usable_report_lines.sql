SELECT DISTINCT *, regexp_replace(taxonomy, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS taxon
FROM report_lines
WHERE clade_fragment >= 0 AND taxon_fragment >= 0 AND rank_code IS NOT NULL AND taxonomy IS NOT NULL
