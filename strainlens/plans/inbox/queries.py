"""Queries that ingest the reports in ``inbox_files``, from file name parsing to the stored QC table."""

from pyspark.sql import DataFrame, SparkSession

from strainlens.conventions import HALF_YEAR_CUTOFF
from strainlens.jobs import classification_qc as job
from strainlens.operators.catalog.selection import apply_run_lists
from strainlens.operators.reports import files
from strainlens.operators.reports.qc_table import FAULT_STATUSES, HEADLINE_COLUMNS
from strainlens.sources.storage import ROOT_FOLDER, TableStorage
from strainlens.sources.tables import load_repartitioned, load_table
from strainlens.workspace import new_scratch_folder


def _load(
    inbox: DataFrame, output_dir: str, reprocess_statuses: tuple[str, ...] = ()
) -> DataFrame:
    return job.load_reports(
        TableStorage(inbox),
        ROOT_FOLDER,
        f"{output_dir}/table",
        f"{output_dir}/quarantine",
        reopen=reprocess_statuses,
        allow_empty=True,
    )


def _run_incremental_loads(
    spark: SparkSession, tables_dir: str, reprocess_statuses: tuple[str, ...] = ()
) -> job.QcTable:
    """Load the files modified before the half-year cutoff, then run an incremental load over all files."""
    inbox = load_table(spark, tables_dir, "inbox_files")
    output_dir = new_scratch_folder(spark, "classification-qc")
    _load(inbox.filter(f"modified_at < TIMESTAMP '{HALF_YEAR_CUTOFF}'"), output_dir)
    _load(inbox, output_dir, reprocess_statuses)
    return job.QcTable(spark, f"{output_dir}/table")


def report_file_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the run, sample and database from each report's file name and flag which files are selected."""
    return files.get_file_statuses(load_table(spark, tables_dir, "inbox_files"))


def taxon_report_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the valid lines of all correctly named reports into one typed table."""
    storage = TableStorage(load_repartitioned(spark, tables_dir, "inbox_files"))
    lines = job.read_reports(storage, ROOT_FOLDER, allow_empty=True)
    return lines.selectExpr("path", "line_no", "* EXCEPT (path, line_no)")


def taxon_report_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each quarantined report file and line with its rejection reason."""
    storage = TableStorage(load_repartitioned(spark, tables_dir, "inbox_files"))
    return job.audit_reports(
        storage, ROOT_FOLDER, new_scratch_folder(spark, "quarantine"), allow_empty=True
    )


def sample_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag whether each sample with a report is selected by its run's include and exclude lists."""
    inbox = load_table(spark, tables_dir, "inbox_files")
    samples = (
        files.parse_file_names(inbox)
        .filter("sample_id IS NOT NULL")
        .select("sample_id", "run_id")
        .distinct()
    )
    return apply_run_lists(samples, inbox)


def classification_qc_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the QC table after a single full load of the report files."""
    inbox = load_table(spark, tables_dir, "inbox_files")
    return _load(inbox, new_scratch_folder(spark, "classification-qc")).drop(
        *job.LOAD_COLUMNS
    )


def classification_qc_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the QC table after an initial load and an incremental load that leaves existing samples unchanged."""
    return (
        _run_incremental_loads(spark, tables_dir)
        .read()
        .select("sample_id", "load_no", *HEADLINE_COLUMNS)
    )


def reanalysis_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the QC table after an initial load and an upsert that also recomputes samples with a fault status."""
    return (
        _run_incremental_loads(spark, tables_dir, FAULT_STATUSES)
        .outcomes()
        .select("sample_id", "outcome", *HEADLINE_COLUMNS)
    )


def classification_qc_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the laboratory's QC sheet to CSV and return the cells read back from it."""
    output_dir = new_scratch_folder(spark, "classification-qc")
    _load(load_table(spark, tables_dir, "inbox_files"), output_dir)
    return job.export_qc_sheet(spark, f"{output_dir}/table", f"{output_dir}/sheet")
