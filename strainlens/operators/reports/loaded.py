"""Clean previously loaded report lines, which still contain duplicates, reruns and truncated lines."""

from pyspark.sql import DataFrame

from strainlens.conventions import DATABASES
from strainlens.functions.text import sql_literals, trim_whitespace
from strainlens.operators.relational import add_columns
from strainlens.operators.reports.files import select_chosen_reports

REPORT_KEY = ["sample_id", "db", "path"]
IS_USABLE = "clade_fragment >= 0 AND taxon_fragment >= 0 AND rank_code IS NOT NULL AND taxonomy IS NOT NULL"


def filter_known_databases(report_lines: DataFrame) -> DataFrame:
    """Filter to lines from reports against one of the laboratory's four databases."""
    return report_lines.filter(f"db IN ({sql_literals(DATABASES)})")


def deduplicate_lines(report_lines: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct values of the expressions in ``columns`` within each report.

    The expressions may reference ``taxon`` (the trimmed name) and ``usable``. Partial aggregation drops
    duplicates before the shuffle, which includes only the requested columns.
    """
    lines = add_columns(
        report_lines, taxon=trim_whitespace("taxonomy"), usable=f"({IS_USABLE}) IS TRUE"
    )
    return lines.selectExpr(*REPORT_KEY, *columns).distinct()


def get_usable_lines(report_lines: DataFrame, *columns: str) -> DataFrame:
    """Return distinct usable lines with their report key, ``line_no`` and ``columns`` as in ``deduplicate_lines``."""
    return deduplicate_lines(report_lines.filter(IS_USABLE), "line_no", *columns)


def filter_to_chosen_reports(lines: DataFrame, report_lines: DataFrame) -> DataFrame:
    """Filter ``lines`` to the report chosen from ``report_lines`` for each sample and database.

    The path is part of the join key to avoid skew from samples with many reports. After the join,
    each sample has lines from at most four files.
    """
    return lines.join(
        select_chosen_reports(filter_known_databases(report_lines)),
        REPORT_KEY,
        "left_semi",
    )


def get_chosen_lines(report_lines: DataFrame, *columns: str) -> DataFrame:
    """Return the result of ``get_usable_lines`` for the chosen reports only."""
    return filter_to_chosen_reports(
        get_usable_lines(report_lines, *columns), report_lines
    )
