SELECT search_name, path, file_name, size_bytes, modified_at
FROM ${listed_files}
JOIN (VALUES ('reads_flat', '/lab/fq/', '1\.(fastq|fq)\.gz$'), ('reads_tree', '/lab/fq/%', '1\.(fastq|fq)\.gz$'),
             ('assemblies', '/lab/fasta/', '\.fasta$'), ('genomes', '/ref/indexed/', '\.(fna|fa)$'),
             ('indexes', '/ref/indexed/', '\.bwt$')) searches(search_name, folders, ending)
    ON folder LIKE folders AND regexp_matches(path, ending)
