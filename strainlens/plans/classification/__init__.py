"""Queries that derive each sample's classification QC from loaded report lines."""
