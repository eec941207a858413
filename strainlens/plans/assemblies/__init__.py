"""Queries that build assemblies and compute assembly metrics."""
