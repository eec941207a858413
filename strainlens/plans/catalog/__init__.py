"""Queries over labels, references, file listings, attributes and manually maintained sheets."""
