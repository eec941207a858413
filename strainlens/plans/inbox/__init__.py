"""Queries over raw report files."""
