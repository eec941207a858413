"""Operators for raw paired-end reads: quality control, complexity, taxonomic classification and mapping."""
