"""Queries over completeness and assembly reports."""
