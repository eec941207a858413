WITH screened AS ${screen_reports},
routes AS (
    SELECT own.sample_id, own.db, own.tax_id, list([-up.clade_fragment, up.tax_id] ORDER BY level) AS route
    FROM screened own
    JOIN (SELECT tax_id, unnest(ancestors) AS ancestor, generate_subscripts(ancestors, 1) AS level
          FROM ${taxon_lineages}) USING (tax_id)
    JOIN screened up ON up.sample_id = own.sample_id AND up.db = own.db AND up.tax_id = ancestor
    GROUP BY ALL
), lines AS (
    SELECT *, regexp_replace(name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS taxon,
           row_number() OVER (PARTITION BY sample_id, db ORDER BY route NULLS FIRST) AS line_no
    FROM screened LEFT JOIN routes USING (sample_id, db, tax_id)
), reports AS (SELECT DISTINCT sample_id, db FROM screened)
SELECT * FROM ${qc_of_reports}
