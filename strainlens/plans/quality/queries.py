"""Queries for the completeness and assembly QC tables and their cross-sample summaries."""

from pyspark.sql import DataFrame, SparkSession

from strainlens.jobs import quality_tables as job
from strainlens.operators.quality import summaries
from strainlens.operators.reports.qc_table import build_qc_rows
from strainlens.plans import inputs
from strainlens.sources.tables import load_repartitioned
from strainlens.workspace import new_scratch_folder


def _load_quality_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_repartitioned(spark, tables_dir, "quality_reports")


def completeness_qc_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the completeness table, with marker-gene metrics from each sample's first valid report."""
    output_dir = new_scratch_folder(spark, "completeness-qc")
    return job.load_completeness(
        _load_quality_reports(spark, tables_dir),
        f"{output_dir}/table",
        f"{output_dir}/quarantine",
    )


def assembly_qc_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return both assembly QC tables (40 metrics and the species per sample), and export their sheets."""
    species = inputs.load_sample_species(spark, tables_dir)
    return job.update_assembly_qc(
        _load_quality_reports(spark, tables_dir),
        species,
        new_scratch_folder(spark, "assembly-qc"),
    )


def sample_dossier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join each sample's label, classification, completeness and assembly metrics into one summary."""
    qc_df = build_qc_rows(inputs.load_profiles(spark, tables_dir))
    return summaries.build_sample_summaries(
        qc_df,
        _load_quality_reports(spark, tables_dir),
        inputs.labels(spark, tables_dir),
    )


def species_assembly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise assembly quality per species, per genus and overall."""
    return summaries.summarise_by_species(
        _load_quality_reports(spark, tables_dir),
        inputs.load_sample_species(spark, tables_dir),
    )


def paired_vs_r2_assembly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each metric between paired-end and R2-only assemblies."""
    return summaries.compare_paired_with_r2(_load_quality_reports(spark, tables_dir))


def assembly_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find assemblies whose size, GC content or contig count is an outlier for their species."""
    return summaries.find_outliers(
        _load_quality_reports(spark, tables_dir),
        inputs.load_sample_species(spark, tables_dir),
    )
