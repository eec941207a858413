"""Reports on assembled genomes: marker-gene completeness and assembly metrics."""
