"""Brute-force DuckDB reference SQL for some corpus queries. Tests compare the query results against it."""

from pathlib import Path


def get_statement(name: str) -> str:
    """Return the reference SQL for the named query."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")
