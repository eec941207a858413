WITH accessions AS (
    SELECT sample_id AS accession, last(species ORDER BY entry_no) AS species
    FROM sample_labels
    WHERE list_name = 'accessions'
    GROUP BY ALL
)
SELECT accession, species, count(path) > 0 AS found,
       coalesce(list(path ORDER BY path) FILTER (path IS NOT NULL), []) AS paths
FROM accessions LEFT JOIN (FROM ${genome_files} WHERE folder = '/ref/store/') ON contains(stem, accession)
GROUP BY ALL
