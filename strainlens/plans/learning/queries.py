"""Machine learning queries that use features from each sample's primary read screen."""

from pyspark.sql import DataFrame, SparkSession

from strainlens.jobs import models
from strainlens.operators.learning import examples
from strainlens.operators.learning.clusters import cluster_samples
from strainlens.operators.learning.neighbours import find_nearest_samples
from strainlens.operators.learning.vectors import build_marker_vectors
from strainlens.operators.quality import completeness
from strainlens.operators.reports.qc_table import build_qc_rows
from strainlens.plans import inputs
from strainlens.sources.tables import load_repartitioned
from strainlens.workspace import new_scratch_folder


def similar_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find each sample's five nearest neighbours by marker-gene profile, to trace sample swaps and duplicates."""
    return find_nearest_samples(
        build_marker_vectors(inputs.load_marker_profiles(spark, tables_dir))
    )


def profile_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group marker-gene profiles into eight clusters and compute each sample's distance to its centroid."""
    return cluster_samples(
        build_marker_vectors(inputs.load_marker_profiles(spark, tables_dir))
    )


def species_label_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a model on marker-gene profiles and return each sample's predicted species."""
    examples_df = examples.build_species_examples(
        inputs.load_marker_profiles(spark, tables_dir),
        inputs.sample_assemblies(spark, tables_dir),
    )
    return models.train_species_model(
        examples_df, new_scratch_folder(spark, "species-model")
    )


def assembly_completeness_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a model on pre-assembly QC metrics and return each sample's predicted genome completeness."""
    completeness_reports = completeness.first_reports(
        load_repartitioned(spark, tables_dir, "quality_reports")
    )
    examples_df = examples.build_completeness_examples(
        build_qc_rows(inputs.load_profiles(spark, tables_dir)), completeness_reports
    )
    return models.train_completeness_model(
        examples_df, new_scratch_folder(spark, "completeness-model")
    )
