"""Merge manually maintained CSV sheets with different delimiters and columns into one wide table."""

import re
from collections import Counter
from collections.abc import Container, Sequence

from pyspark.sql import DataFrame

from strainlens.functions.text import literal, sql_literals
from strainlens.operators.relational import add_columns, first_per_key, summarise

KEY_HEADER = "id"
KEY_COLUMNS = (KEY_HEADER, "source_path")

_NUMBERED_SUFFIX_PATTERN = re.compile(r" \[\d+]\Z")


def _token_pattern(delimiter: str) -> str:
    """Build a regex for one RFC 4180 field and its terminator. Matches are contiguous and stop at malformed quoting."""
    quoted = r'"[^"]*+(?:""[^"]*+)*+"'
    unquoted = rf'(?:[^"{delimiter}\r\n]++|\r(?!\n))*+'
    return literal(rf"\G({quoted}|{unquoted})(?:{delimiter}|\r?\n|\z)")


def parse_sheet_cells(sheets: DataFrame) -> DataFrame:
    """Parse well-formed sheets into unquoted cells with ``record_no`` (0 is the header) and ``column_no``.

    Spark's CSV reader applies one header to all files, so sheets are tokenised with a regex instead.
    """
    pattern = f"if(startswith(content, '{KEY_HEADER};'), {_token_pattern(';')}, {_token_pattern(',')})"
    tokenised = add_columns(
        sheets,
        token=f"regexp_extract_all(content, {pattern}, 0)",
        raw=f"regexp_extract_all(content, {pattern}, 1)",
    )
    tokens = tokenised.filter("array_join(token, '') = content").selectExpr(
        "path", "modified_at", "posexplode(arrays_zip(token, raw)) AS (token_no, part)"
    )
    ends_record = r"endswith(part.token, '\n')"
    preceding_window = "OVER (PARTITION BY path ORDER BY token_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    unquoted = """replace(substr(part.raw, 2, length(part.raw) - 2), '""', '"')"""
    return tokens.selectExpr(
        "path",
        "modified_at",
        f"count_if({ends_record}) {preceding_window} AS record_no",
        f"token_no - coalesce(max(if({ends_record}, token_no, NULL)) {preceding_window}, -1) AS column_no",
        f"""if(startswith(part.raw, '"'), {unquoted}, part.raw) AS cell""",
    ).filter("cell != ''")


def extract_sheet_headers(cells: DataFrame) -> DataFrame:
    """Return the first column position of each header, for sheets that contain the key header."""
    headers = summarise(
        cells.filter("record_no = 0"),
        ["path", "cell AS header"],
        "min(column_no) AS column_no",
    )
    flagged_headers = add_columns(
        headers, has_key=f"bool_or(header = '{KEY_HEADER}') OVER (PARTITION BY path)"
    )
    return flagged_headers.filter("has_key").drop("has_key")


def get_earliest_records(cells: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the earliest record for each id, with a ``cells`` map from header to value."""
    records = summarise(
        cells.filter("record_no > 0").join(headers, ["path", "column_no"]),
        ["path", "modified_at", "record_no"],
        "map_from_entries(collect_list(struct(header, cell))) AS cells",
    )
    keyed_records = add_columns(records, id=f"cells['{KEY_HEADER}']").filter(
        "id IS NOT NULL"
    )
    earliest_records = first_per_key(
        keyed_records, ["id"], "modified_at", "path", "record_no"
    )
    return earliest_records.selectExpr("id", "path AS source_path", "cells")


def column_names(headers: Sequence[str]) -> list[str]:
    """Map headers to unique column names. Spark names are case-insensitive, so collisions get a numeric suffix."""
    name_counts = Counter(KEY_COLUMNS)
    names = []
    for header in headers:
        key = header.upper().casefold()
        name_counts[key] += 1
        names.append(
            f"{header} [{name_counts[key]}]"
            if name_counts[key] > 1 or _NUMBERED_SUFFIX_PATTERN.search(header)
            else header
        )
    return names


def get_original_headers(wide_df: DataFrame) -> list[str]:
    """Recover the original headers from the non-key column names of a wide table."""
    return [
        _NUMBERED_SUFFIX_PATTERN.sub("", name)
        for name in wide_df.columns[len(KEY_COLUMNS) :]
    ]


def pivot_records(
    records: DataFrame, all_headers: Sequence[str], selected_headers: Container[str]
) -> DataFrame:
    """Pivot records to one column per selected header, resolving name collisions across ``all_headers``."""
    name_header_pairs = zip(column_names(all_headers), all_headers, strict=True)
    columns = {
        name: header for name, header in name_header_pairs if header in selected_headers
    }
    cell_exprs = (
        f"cells[{literal(header)}] AS cell_{index}"
        for index, header in enumerate(columns.values())
    )
    return records.selectExpr(*KEY_COLUMNS, *cell_exprs).toDF(*KEY_COLUMNS, *columns)


def as_records(wide_df: DataFrame) -> DataFrame:
    """Invert ``pivot_records``. Each ``cells`` map contains every header of the table, with null for empty cells."""
    columns = {
        f"cell_{index}": header
        for index, header in enumerate(get_original_headers(wide_df))
    }
    map_expr = f"map_from_arrays(array({sql_literals(columns.values())}), array({', '.join(columns)}))"
    return wide_df.toDF(*KEY_COLUMNS, *columns).selectExpr(
        *KEY_COLUMNS, f"cast({map_expr} AS map<string, string>) AS cells"
    )
