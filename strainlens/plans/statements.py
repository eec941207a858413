"""Independent DuckDB SQL reference implementations that the tests compare query results against."""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether a SQL statement with this name exists."""
    return name in _SQL_FILES


def render_statement(name: str) -> str:
    """Render a SQL statement, recursively replacing each ``${other}`` placeholder with that statement as a subquery."""
    return re.sub(
        r"\$\{(\w+)}",
        lambda match: f"(\n{render_statement(match[1])})",
        _SQL_FILES[name].read_text(encoding="utf-8"),
    )
