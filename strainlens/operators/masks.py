"""Substring and file-mask (glob) joins, implemented as equi-joins."""

from pyspark.sql import DataFrame

from strainlens.functions.paths import file_name
from strainlens.functions.text import matches_glob


def match_ids_by_mask(
    ids: DataFrame,
    files: DataFrame,
    text_expr: str,
    prefix: str = "*",
    suffix: str = "*",
) -> DataFrame:
    """Pair each id with the ``path`` of every file whose ``text_expr`` matches the glob prefix + id + suffix.

    ``ids`` has one string column, matched literally. To avoid a cross join, each text is exploded into
    substrings with the length and first character of some id, and these are equi-joined to the ids.
    The sets of distinct lengths and first characters stay small regardless of the number of ids.
    """
    (id_col,) = ids.columns
    id_stats = ids.selectExpr(
        f"struct(collect_set(length({id_col})) AS widths, collect_set(left({id_col}, 1)) AS initials)"
    )
    substrings = (
        files.selectExpr("path", f"{text_expr} AS text")
        .withColumn("spelling", id_stats.scalar())
        .selectExpr(
            "path", "text", "spelling.initials", "explode(spelling.widths) AS width"
        )
        .filter("width <= length(text)")
        .selectExpr("*", "explode(sequence(0, length(text) - width)) AS skipped")
        .selectExpr("*", f"substr(text, skipped + 1, width) AS {id_col}")
        .filter(f"array_contains(initials, left({id_col}, 1))")
        .filter(matches_glob("left(text, skipped)", prefix))
        .filter(matches_glob("substr(text, skipped + width + 1)", suffix))
    )
    return substrings.select(id_col, "path").join(ids, id_col, "left_semi").distinct()


def match_files_by_mask(
    ids: DataFrame, files: DataFrame, prefix: str, suffix: str
) -> DataFrame:
    """Match ids to file names with shell glob semantics: hidden files only match patterns that start with a dot."""
    name_expr = file_name("path")
    candidate_files = (
        files
        if prefix.startswith(".")
        else files.filter(f"NOT startswith({name_expr}, '.')")
    )
    return match_ids_by_mask(ids, candidate_files, name_expr, prefix, suffix)
