"""Read and write spreadsheet-compatible CSV files."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from strainlens.sources.stored import StoredTable

logger = logging.getLogger(__name__)


def sheet_options(separator: str = ",") -> dict[str, str]:
    """Return RFC 4180 CSV options that preserve newlines, quotes and surrounding whitespace in values."""
    return {
        "sep": separator,
        "header": "true",
        "multiLine": "true",
        "lineSep": "\n",
        "escape": '"',
        "quoteAll": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }


def _build_string_schema(headers: Sequence[str]) -> StructType:
    return StructType([StructField(header, StringType()) for header in headers])


def read_sheet(
    spark: SparkSession, location: str, headers: Sequence[str], separator: str = ","
) -> DataFrame:
    """Read the columns named in ``headers`` from a CSV file, or a directory of CSV files with the same schema.

    The columns may appear in any order. Empty values are read as null.
    """
    options = {
        "sep": separator,
        "header": True,
        "multiLine": True,
        "escape": '"',
        "enforceSchema": False,
    }
    df = spark.read.csv(location, mode="FAILFAST", **options)
    if missing_headers := [header for header in headers if header not in df.columns]:
        raise ValueError(f"{location} lacks the header {', '.join(missing_headers)}")
    return df.select([df[df.columns.index(header)] for header in headers])


def export_sheet(
    df: DataFrame, headers: Sequence[str], location: str, separator: str = ","
) -> DataFrame:
    """Overwrite the CSV at ``location``, then read it back and return it with the original column names.

    ``df`` must have one string column per header. Nulls are written and returned as empty strings.
    A small export is a single file; a large one is split into part files, each with a header row.
    """
    schema = _build_string_schema(headers)
    table = StoredTable(
        df.sparkSession,
        location,
        schema,
        file_format="csv",
        options=sheet_options(separator),
    )
    output_dir = table.replace(df.toDF(*headers).hint("rebalance"))
    logger.info("The sheet is in %s", output_dir)
    return table.read().toDF(*df.columns).fillna("")
