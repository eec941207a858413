"""Queries over aligned reads."""
