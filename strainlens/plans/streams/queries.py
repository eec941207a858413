"""Queries for each streaming job's final state after replaying a full table, with a restart after each batch."""

from pyspark.sql import DataFrame, SparkSession

from strainlens.operators.reports.qc_table import HEADLINE_COLUMNS
from strainlens.sources.tables import load_table
from strainlens.streaming.attributes import AttributeStream
from strainlens.streaming.base import StreamJob
from strainlens.streaming.classification_qc import ClassificationQcStream
from strainlens.streaming.mate_pairing import MatePairingStream
from strainlens.streaming.quality_tables import QualityTablesStream
from strainlens.streaming.report_arrivals import ReportArrivalsStream
from strainlens.workspace import new_scratch_folder


def _replay(
    job_cls: type[StreamJob], spark: SparkSession, tables_dir: str, table_name: str
) -> DataFrame:
    scratch_dir = new_scratch_folder(spark, "stream")
    return job_cls(spark, f"{scratch_dir}/arrivals", scratch_dir).replay(
        load_table(spark, tables_dir, table_name)
    )


def stream_classification_qc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the QC row stored for each sample once all its reports arrived or the wait timed out."""
    result = _replay(ClassificationQcStream, spark, tables_dir, "inbox_files")
    return result.select("sample_id", "gate", "released_at", *HEADLINE_COLUMNS)


def stream_quality_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return valid and invalid report counts and the selected report's main metric, per sample and report kind."""
    result = _replay(QualityTablesStream, spark, tables_dir, "quality_reports")
    return result.select(
        "sample_id",
        "kind",
        "valid_reports",
        "invalid_reports",
        "report_id",
        "complete_pct",
        "n50",
    )


def stream_attribute_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the attribute document for each key after upserting all updates."""
    return _replay(AttributeStream, spark, tables_dir, "attr_updates")


def stream_mate_pairing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the paired read files and those that timed out waiting for their mate."""
    return _replay(MatePairingStream, spark, tables_dir, "file_listing")


def stream_report_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return classification throughput and the unclassified share per day and database."""
    return _replay(ReportArrivalsStream, spark, tables_dir, "report_lines")
