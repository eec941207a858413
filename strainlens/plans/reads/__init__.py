"""Queries over raw reads."""
