"""Load raw completeness and assembly reports into stored tables with one row per sample."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from strainlens import schemas
from strainlens.functions import paths
from strainlens.functions.text import literal, sql_literals
from strainlens.operators.quality import assembly, completeness
from strainlens.operators.relational import (
    add_columns,
    first_per_key,
    summarise,
    union_all,
)
from strainlens.sources.sheets import export_sheet, read_sheet
from strainlens.sources.storage import Storage
from strainlens.sources.stored import StoredTable
from strainlens.workspace import checkpointed, run_concurrently

# Default report file names used by the QC tools. These do not identify a sample.
_DEFAULT_REPORT_NAMES = ("report", "transposed_report", "short_summary")

# SQL cast templates by target type. Spreadsheets add a decimal point to integers if their column has an empty cell.
_CELL_CAST_TEMPLATES = {
    "string": "{}",
    "double": "try_cast({} AS double)",
    "bigint": r"try_cast(regexp_replace({}, r'\.0*$', '') AS bigint)",
}


def read_report_folder(storage: Storage, folder: str, kind: str) -> DataFrame:
    """Read the reports of the given kind under ``folder`` as ``QUALITY_REPORTS`` rows.

    The sample ID comes from the file name, or from the subfolder name if the file has a default report name.
    It is null, so the report will be quarantined, if a file with a default name is not in a sample subfolder,
    or if the file name recurs in the folders of several other samples.
    """
    files = storage.find(
        folder, [".json" if kind == completeness.KIND else ".tsv"], recursive=True
    )
    is_nested = f"NOT {paths.is_in_folder('path', storage.spelling(folder))}"
    candidates = add_columns(
        files,
        by_name=paths.sample_id_from_file_name(paths.file_name("path")),
        by_folder=f"""if({is_nested}, {paths.sample_id_from_file_name("split_part(path, '/', -2)")}, NULL)""",
        other_sample="if(contains(by_folder, '_'), nullif(by_folder, by_name), NULL)",
    )
    name_flags = summarise(
        candidates, ["by_name"], "min(other_sample) < max(other_sample) AS recurs"
    )
    id_expr = f"""CASE WHEN by_name IN ({sql_literals(_DEFAULT_REPORT_NAMES)}) THEN by_folder
                      WHEN other_sample IS NULL OR NOT recurs THEN by_name END"""
    return _read_report_files(
        storage,
        add_columns(candidates.join(name_flags, "by_name"), sample_id=id_expr),
        kind,
    )


def read_listed_reports(storage: Storage, manifest: DataFrame, kind: str) -> DataFrame:
    """Read the reports listed in ``manifest`` by ``sample_id`` and ``path``, regardless of their file names."""
    return _read_report_files(
        storage, add_columns(manifest, modified_at="timestamp_micros(0)"), kind
    )


def _read_report_files(storage: Storage, files: DataFrame, kind: str) -> DataFrame:
    reports = storage.with_content(files).selectExpr(
        "xxhash64(path, modified_at) AS report_id",
        "sample_id",
        f"{literal(kind)} AS kind",
        "modified_at AS written_at",
        "content",
    )
    return checkpointed(reports)


def get_sheet_headers(kind: str) -> dict[str, str]:
    """Return the mapping from table columns to sheet headers for a report kind."""
    if kind == completeness.KIND:
        return {"sample_id": "id", **completeness.JSON_FIELDS}
    if kind in assembly.KINDS:
        return {"sample_id": "id", "species": "Species", **assembly.HEADERS}
    raise ValueError(f"Unknown kind of sheet {kind!r}")


def import_quality_sheet(
    spark: SparkSession,
    sheet_path: str,
    kind: str,
    table_location: str,
    separator: str = ",",
) -> DataFrame:
    """Import new samples from an existing sheet so that later loads skip them, and return the full table.

    Keeps the first row per sample ID. Rows without an ID go to the table ``<table_location>_unnamed_rows``.
    """
    headers = get_sheet_headers(kind)
    table = (
        _open_completeness_table if kind == completeness.KIND else _open_assembly_table
    )(spark, table_location)
    sheet = read_sheet(spark, sheet_path, list(headers.values()), separator).toDF(
        *headers
    )
    missing_id_table = StoredTable(
        spark, f"{table_location}_unnamed_rows", sheet.schema
    )
    sheet = checkpointed(
        add_columns(
            sheet, row_no="struct(input_file_name(), monotonically_increasing_id())"
        )
    )
    deduplicated = first_per_key(
        _filter_new_rows(sheet, table), ["sample_id"], "row_no"
    )
    typed_rows = deduplicated.selectExpr(
        *(
            f"{_CELL_CAST_TEMPLATES[dtype].format(name)} AS {name}"
            for name, dtype in table.read().dtypes
        )
    )
    missing_id_table.append(
        sheet.filter("sample_id IS NULL")
        .drop("row_no")
        .exceptAll(missing_id_table.read())
    )
    table.append(typed_rows)
    return table.read()


def _filter_new_rows(
    df: DataFrame, table: StoredTable, key: str = "sample_id"
) -> DataFrame:
    return df.filter(f"{key} IS NOT NULL").join(
        table.read().select(key), key, "left_anti"
    )


def _quarantine_reports(invalid_reports: DataFrame, location: str) -> None:
    quarantine = StoredTable(
        invalid_reports.sparkSession, location, schemas.QUALITY_REPORTS
    )
    quarantine.append(
        _filter_new_rows(invalid_reports.distinct(), quarantine, "report_id")
    )


def _open_completeness_table(spark: SparkSession, location: str) -> StoredTable:
    return StoredTable(
        spark, location, f"sample_id string, {completeness.METRICS_SCHEMA}"
    )


def load_completeness(
    reports: DataFrame, table_location: str, quarantine_location: str
) -> DataFrame:
    """Append the earliest valid completeness report for each new sample and return the full table."""
    table = _open_completeness_table(reports.sparkSession, table_location)
    invalid = reports.filter(
        f"kind = '{completeness.KIND}' AND (sample_id IS NULL OR NOT {completeness.IS_VALID})"
    )
    run_concurrently(
        reports.sparkSession,
        partial(_quarantine_reports, invalid, quarantine_location),
        partial(
            table.append, completeness.first_reports(_filter_new_rows(reports, table))
        ),
    )
    return table.read()


def export_completeness_sheet(
    spark: SparkSession, table_location: str, sheet_location: str, separator: str = ","
) -> DataFrame:
    """Overwrite the 11-column sheet for the completeness table, then read it back and return it."""
    metrics = _open_completeness_table(spark, table_location).read()
    sheet = metrics.selectExpr(
        *(f"string({column}) AS {column}" for column in metrics.columns)
    )
    return export_sheet(
        sheet,
        list(get_sheet_headers(completeness.KIND).values()),
        sheet_location,
        separator,
    )


def _open_assembly_table(spark: SparkSession, location: str) -> StoredTable:
    return StoredTable(
        spark, location, f"sample_id string, species string, {assembly.METRICS_SCHEMA}"
    )


def load_assembly_metrics(
    reports: DataFrame,
    sample_species: DataFrame,
    table_locations: Mapping[str, str],
    quarantine_location: str,
) -> DataFrame:
    """Append each new sample's earliest valid assembly report and species to the table for that report kind.

    ``table_locations`` maps each kind to load to its table location. Returns the union of those tables.
    """
    tables = {
        kind: _open_assembly_table(reports.sparkSession, location)
        for kind, location in table_locations.items()
    }

    def read_all_tables() -> DataFrame:
        return union_all(
            table.read().selectExpr(
                "sample_id", f"{literal(kind)} AS kind", "* EXCEPT (sample_id)"
            )
            for kind, table in tables.items()
        )

    new_reports = reports.filter("sample_id IS NOT NULL").join(
        read_all_tables(), ["sample_id", "kind"], "left_anti"
    )
    new_rows = checkpointed(
        sample_species.join(
            assembly.get_first_valid_reports(new_reports, tables), "sample_id", "right"
        )
    )
    invalid = reports.filter(
        f"kind IN ({sql_literals(tables)}) AND (sample_id IS NULL OR NOT {assembly.IS_VALID})"
    )
    run_concurrently(
        reports.sparkSession,
        partial(_quarantine_reports, invalid, quarantine_location),
        *(
            partial(
                tables[kind].append,
                new_rows.filter(f"kind = {literal(kind)}").drop("kind"),
            )
            for kind in tables
        ),
    )
    return read_all_tables()


def export_assembly_sheet(
    spark: SparkSession, table_location: str, sheet_location: str, separator: str = ","
) -> DataFrame:
    """Overwrite the 42-column sheet for one assembly table, then read it back and return it."""
    headers = list(get_sheet_headers(assembly.PAIRED).values())
    return export_sheet(
        _open_assembly_table(spark, table_location).read(),
        headers,
        sheet_location,
        separator,
    )


def update_assembly_qc(
    reports: DataFrame,
    sample_species: DataFrame,
    output_folder: str,
    kinds: Sequence[str] = assembly.KINDS,
) -> DataFrame:
    """Load the table ``<kind>`` and export ``<kind>_sheet`` for each kind, using a shared ``quarantine`` table."""
    spark = reports.sparkSession
    locations = {kind: f"{output_folder}/{kind}" for kind in kinds}
    metrics = load_assembly_metrics(
        reports, sample_species, locations, f"{output_folder}/quarantine"
    )
    run_concurrently(
        spark,
        *(
            partial(export_assembly_sheet, spark, path, f"{path}_sheet")
            for path in locations.values()
        ),
    )
    return metrics
