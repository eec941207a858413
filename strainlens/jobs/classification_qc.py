"""Jobs that load a folder tree of taxon reports into the classification QC table and export its sheet."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from strainlens.conventions import REPORT_SUFFIX
from strainlens.functions.paths import run_id
from strainlens.functions.text import sql_literals
from strainlens.operators.relational import add_columns, first_per_key
from strainlens.operators.reports import files, profiles, qc_table
from strainlens.sources.partitioned import BucketedTable
from strainlens.sources.sheets import export_sheet, read_sheet
from strainlens.sources.storage import Storage
from strainlens.sources.stored import StoredTable, store
from strainlens.workspace import checkpointed, run_concurrently

QUARANTINE_SCHEMA = "path string, line_no int, reason string, line_text string"

# Audit columns: the load that wrote the row and the load that first inserted its sample.
LOAD_COLUMNS = ("load_no", "first_load_no")


class QcTable:
    """The stored QC table: one row per sample, written once unless the sample is reopened.

    A load contains only a few sequencing runs, so the table is bucketed by run and only the affected buckets are
    rewritten. The ``_loads`` subfolder records each load's completion time.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        schema = f"{qc_table.QC_SCHEMA}, load_no int, first_load_no int"
        self._table = BucketedTable.at(spark, location, schema, run_id("sample_id"))
        self._loads = StoredTable(
            spark, f"{location}/_loads", "load_no int, ended_at timestamp"
        )

    def read(self) -> DataFrame:
        """Return one row per sample, or an empty DataFrame if nothing has been loaded."""
        return self._table.read()

    def of_run(self, run: str) -> DataFrame:
        """Return the rows for the samples in one sequencing run."""
        return self._table.look_up(run)

    def due(self, candidates: DataFrame, reopen: Sequence[str] = ()) -> DataFrame:
        """Return the candidates whose sample is not yet stored, or is stored with a status in ``reopen``."""
        processed = self.read()
        if reopen:
            status_cols = ", ".join(qc_table.STATUS_COLUMNS)
            processed = processed.filter(
                f"NOT arrays_overlap(array({status_cols}), array({sql_literals(reopen)}))"
            )
        return candidates.join(processed.select("sample_id"), "sample_id", "left_anti")

    def load(self, qc_rows: DataFrame) -> None:
        """Upsert ``qc_rows`` as the next load. An interrupted load reuses its load number when retried."""
        load_no = len(self._loads.folders()) + 1

        def upsert_rows(existing: DataFrame, incoming: DataFrame) -> DataFrame:
            joined = incoming.join(
                existing.select("sample_id", "first_load_no"), "sample_id", "left"
            )
            upserts = add_columns(
                joined,
                load_no=str(load_no),
                first_load_no=f"coalesce(first_load_no, {load_no})",
            )
            return existing.join(incoming, "sample_id", "left_anti").unionByName(
                upserts
            )

        self._table.merge(qc_rows, upsert_rows)
        self._loads.append(
            self._loads.spark.sql(f"SELECT {load_no} AS load_no, now() AS ended_at")
        )

    def outcomes(self) -> DataFrame:
        """Return the table with each row's ``outcome`` in the latest load: INSERTED, REPLACED or KEPT."""
        latest_load_no = len(self._loads.folders())
        outcome_expr = f"CASE {latest_load_no} WHEN first_load_no THEN 'INSERTED' WHEN load_no THEN 'REPLACED' ELSE 'KEPT' END"
        return add_columns(self.read(), outcome=outcome_expr)


def _find_reports(storage: Storage, report_folder: str, allow_empty: bool) -> DataFrame:
    report_files = storage.find(
        report_folder, [REPORT_SUFFIX], recursive=True, allow_empty=allow_empty
    )
    return files.parse_file_names(report_files.drop("size_bytes", "modified_at"))


def load_reports(
    storage: Storage,
    report_folder: str,
    table_location: str,
    quarantine_location: str,
    *,
    reopen: Sequence[str] = (),
    allow_empty: bool = False,
) -> DataFrame:
    """Insert a QC row for each new sample that has reports under ``report_folder``.

    The file listing is anti-joined against the table first, so files for existing samples are never read. Samples
    stored with a status in ``reopen`` are recomputed and replaced. Invalid file names, and invalid content in
    the files that are read, are quarantined. Returns the full table.
    """
    table = QcTable(storage.spark, table_location)
    quarantine = StoredTable(storage.spark, quarantine_location, QUARANTINE_SCHEMA)
    report_files = _find_reports(storage, report_folder, allow_empty)
    reports = checkpointed(
        storage.with_content(
            table.due(files.select_chosen_reports(report_files), reopen)
        )
    )
    invalid_rows = files.quarantine_invalid_names(report_files).unionByName(
        files.quarantine_invalid_content(reports)
    )
    qc_rows, _ = run_concurrently(
        storage.spark,
        partial(
            checkpointed, qc_table.build_qc_rows(profiles.build_from_files(reports))
        ),
        partial(
            quarantine.append,
            invalid_rows.join(
                quarantine.read(), ["path", "line_no", "reason"], "left_anti"
            ),
        ),
    )
    table.load(qc_rows)
    return table.read()


def export_qc_sheet(
    spark: SparkSession, table_location: str, sheet_location: str, separator: str = ","
) -> DataFrame:
    """Overwrite the 19-column sheet with the current QC table and return its cells as read back."""
    cells = qc_table.to_sheet_cells(QcTable(spark, table_location).read())
    return export_sheet(
        cells, list(qc_table.SHEET_HEADERS.values()), sheet_location, separator
    )


def import_qc_sheet(
    spark: SparkSession, sheet_path: str, table_location: str, separator: str = ","
) -> DataFrame:
    """Import samples from an existing 19-column sheet so that later loads skip them, and return the table."""
    table = QcTable(spark, table_location)
    cells = read_sheet(
        spark, sheet_path, list(qc_table.SHEET_HEADERS.values()), separator
    )
    qc_rows = qc_table.from_sheet_cells(cells.toDF(*qc_table.SHEET_HEADERS)).filter(
        "sample_id IS NOT NULL"
    )
    deduplicated = first_per_key(
        add_columns(qc_rows, row_no="monotonically_increasing_id()"),
        ["sample_id"],
        "row_no",
    )
    table.load(table.due(deduplicated.drop("row_no")))
    return table.read()


def read_reports(
    storage: Storage, report_folder: str, *, allow_empty: bool = False
) -> DataFrame:
    """Read the valid lines of every validly named report under ``report_folder``, even if not selected for QC."""
    valid_files = (
        _find_reports(storage, report_folder, allow_empty)
        .filter("sample_id IS NOT NULL")
        .drop("run_id")
    )
    return files.parse_valid_lines(storage.with_content(valid_files))


def audit_reports(
    storage: Storage,
    report_folder: str,
    quarantine_location: str,
    *,
    allow_empty: bool = False,
) -> DataFrame:
    """Overwrite a quarantine table with all invalid file names and content under ``report_folder``."""
    report_files = _find_reports(storage, report_folder, allow_empty)
    reports = storage.with_content(report_files.filter("sample_id IS NOT NULL"))
    return store(
        files.quarantine_invalid_names(report_files).unionByName(
            files.quarantine_invalid_content(reports)
        ),
        quarantine_location,
    )
