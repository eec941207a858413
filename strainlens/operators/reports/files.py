"""Parse raw report file names and contents, select one report per sample and database, and quarantine bad input."""

from pyspark.sql import DataFrame

from strainlens.conventions import DATABASES, REPORT_SUFFIX
from strainlens.functions import paths
from strainlens.functions.numbers import parse_number
from strainlens.functions.text import (
    ends_with,
    regex_fullmatch,
    split_lines,
    trim_whitespace,
    strip_suffix,
)
from strainlens.operators.relational import (
    add_columns,
    add_columns_without_inlining,
    summarise,
)

_VALID_STEM_PATTERN = rf"(?s)[^_]+_[^_]+_(?:.*_)?(?:{'|'.join(DATABASES)})"
_FIELD_COUNT = 8


def parse_file_names(files: DataFrame) -> DataFrame:
    """Filter to report files and add ``run_id``, ``sample_id`` and ``db``, all null for an invalid name.

    A valid name is ``<run>_<specimen>[_...]_<db>.kreport``. Only the file name is parsed, never the
    directory, so a sample cannot match the files of another sample whose id contains its own.
    """
    reports = files.filter(ends_with("path", REPORT_SUFFIX))
    stem = strip_suffix(paths.file_name("path"), REPORT_SUFFIX)
    with_stem = add_columns(
        reports, stem=f"if({regex_fullmatch(stem, _VALID_STEM_PATTERN)}, {stem}, NULL)"
    )
    return add_columns(
        with_stem,
        run_id=paths.run_id("stem"),
        sample_id=paths.sample_id("stem"),
        db="substring_index(stem, '_', -1)",
    ).drop("stem")


def select_chosen_reports(reports: DataFrame) -> DataFrame:
    """Select the report with the smallest path for each sample and database."""
    return summarise(
        reports.filter("sample_id IS NOT NULL"),
        ["sample_id", "db"],
        "min(path) AS path",
    )


def get_file_statuses(files: DataFrame) -> DataFrame:
    """Return every report file with its keys and a status of CHOSEN, SUPERSEDED or BAD_NAME."""
    keyed_files = parse_file_names(files.select("path"))
    chosen = select_chosen_reports(keyed_files).selectExpr("path", "true AS chosen")
    status = "CASE WHEN chosen THEN 'CHOSEN' WHEN sample_id IS NULL THEN 'BAD_NAME' ELSE 'SUPERSEDED' END"
    return add_columns(keyed_files.join(chosen, "path", "left"), status=status).drop(
        "chosen"
    )


def _count(index: int) -> str:
    return parse_number(trim_whitespace(f"get(fields, {index})"), r"\d{1,15}", "bigint")


def parse_lines(files: DataFrame) -> DataFrame:
    """Split ``content`` into numbered, typed lines, with any validation error in ``fault``.

    A file without content yields one row with a null ``line_no``. No shuffle is needed, and quotes or a
    taxon named NA get no special treatment.
    """
    keys = [name for name in files.columns if name != "content"]
    lines = files.selectExpr(
        *keys, f"posexplode_outer({split_lines('content')}) AS (line_index, line_text)"
    )
    with_fields = add_columns_without_inlining(lines, fields=r"split(line_text, '\t')")
    with_counts = add_columns_without_inlining(
        with_fields, clade=_count(1), direct=_count(2)
    )
    return with_counts.selectExpr(
        *keys,
        "line_index + 1 AS line_no",
        f"{parse_number(trim_whitespace('get(fields, 0)'))} AS percentage",
        "clade AS clade_fragment",
        "direct AS taxon_fragment",
        f"{_count(3)} AS taxon_minimizers",
        f"{_count(4)} AS est_taxon_minimizers",
        "get(fields, 5) AS rank_code",
        f"{_count(6)} AS tax_id",
        f"{trim_whitespace('get(fields, 7)')} AS taxon",
        "line_text",
        f"""CASE WHEN NOT array_size(fields) <=> {_FIELD_COUNT} THEN 'FIELD_COUNT'
                 WHEN clade IS NULL OR direct IS NULL THEN 'BAD_COUNT' END AS fault""",
    )


def parse_valid_lines(files: DataFrame) -> DataFrame:
    """Parse report files and return only the valid lines."""
    return parse_lines(files).filter("fault IS NULL").drop("line_text", "fault")


def quarantine_invalid_names(keyed_files: DataFrame) -> DataFrame:
    """Return quarantine rows for files whose name cannot be parsed into a sample and database."""
    invalid_files = keyed_files.filter("sample_id IS NULL")
    return invalid_files.selectExpr(
        "path", "0 AS line_no", "'BAD_NAME' AS reason", "string(NULL) AS line_text"
    )


def quarantine_invalid_content(files: DataFrame) -> DataFrame:
    """Return quarantine rows for each invalid non-empty line and, as line 0, each file with no valid lines.

    Every line also emits a file-level row as line 0, so one pass and one pre-aggregated shuffle cover both checks.
    """
    lines = parse_lines(files.select("path", "content"))
    candidates = lines.selectExpr(
        "path",
        "fault IS NULL AS usable",
        """stack(2, 0, 'EMPTY_REPORT', string(NULL),
                    line_no, if(line_text != '', fault, NULL), line_text) AS (line_no, reason, line_text)""",
    ).filter("reason IS NOT NULL")
    aggregated = summarise(
        candidates,
        ["path", "line_no", "reason", "line_text"],
        "bool_or(usable) AS usable",
    )
    return aggregated.filter("NOT usable").drop("usable")
