"""Loaders for derived inputs shared across query packages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from strainlens.conventions import MARKER_DATABASE
from strainlens.operators.catalog import references
from strainlens.operators.catalog.labels import current_labels
from strainlens.operators.relational import add_columns, union_all
from strainlens.operators.reports.profiles import (
    ALL_LISTS,
    MARKER_SPECIES,
    TaxonList,
    build_from_loaded_lines,
)
from strainlens.sources.tables import load_repartitioned, load_table


def load_profiles(
    spark: SparkSession, tables_dir: str, lists: Sequence[TaxonList] = ALL_LISTS
) -> DataFrame:
    """Load the sample profiles with the given taxon lists."""
    return build_from_loaded_lines(load_table(spark, tables_dir, "report_lines"), lists)


def load_marker_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load profiles from marker-gene reports only, for read count analyses that need no contamination data."""
    lines = load_table(spark, tables_dir, "report_lines").filter(
        f"db = '{MARKER_DATABASE}'"
    )
    return build_from_loaded_lines(lines, [MARKER_SPECIES])


def labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the current label of each sample."""
    return current_labels(load_table(spark, tables_dir, "sample_labels"))


def sample_assemblies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the reference assembly of each sample that has one."""
    return references.sample_assemblies(
        labels(spark, tables_dir), load_table(spark, tables_dir, "species_refs")
    )


def load_sample_species(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the species name used in reports for each sample that has a reference."""
    return references.sample_species(
        labels(spark, tables_dir), load_table(spark, tables_dir, "species_refs")
    )


def load_all_read_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Union the screening reads and high-depth isolate reads. The lowest bit of ``pair_id`` encodes the source."""
    indexed_tables = enumerate(
        load_repartitioned(spark, tables_dir, name)
        for name in ("read_pairs", "isolate_reads")
    )
    return union_all(
        add_columns(pairs, pair_id=f"shiftleft(pair_id, 1) | {source_bit}")
        for source_bit, pairs in indexed_tables
    )
