WITH working AS (SELECT path FROM ${listed_files} WHERE folder = '/ref/indexed/'),
present AS (SELECT path FROM working WHERE suffix(path, '.fna') OR suffix(path, '.fa')),
missing AS (
    SELECT assembly, last(species ORDER BY list_pos, species) AS species
    FROM species_refs ANTI JOIN present ON contains(path, assembly)
    GROUP BY ALL
)
SELECT 'INDEX' AS action, g.path AS item, NULL::VARCHAR AS species, []::VARCHAR[] AS source_paths
FROM present g ANTI JOIN (FROM working WHERE suffix(path, '.bwt')) i ON contains(i.path, g.path)
UNION ALL
SELECT if(count(path) > 0, 'COPY_AND_INDEX', 'NOT_FOUND'), assembly, species,
       coalesce(list(path ORDER BY path) FILTER (path IS NOT NULL), [])
FROM missing LEFT JOIN (FROM ${genome_files} WHERE folder = '/ref/store/') ON contains(stem, assembly)
GROUP BY assembly, species
