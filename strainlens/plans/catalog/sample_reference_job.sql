WITH resolved AS (
    SELECT r.species AS label, assembly, refseq_id, genbank_id,
           (SELECT last(o.species ORDER BY o.list_pos, o.species) FROM species_refs o WHERE o.assembly = r.assembly)
               AS reported_species,
           count(path) AS fasta_count, min(path) AS fasta_path
    FROM species_refs r
    LEFT JOIN (FROM ${genome_files} WHERE folder = '/ref/indexed/') ON contains(stem, assembly)
    GROUP BY r.species, assembly, refseq_id, genbank_id
)
SELECT sample_id, resolved.* FROM ${current_labels} JOIN resolved USING (label)
