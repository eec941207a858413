"""Queries for each stage from ``report_lines`` to the wide QC table, and for the reports' taxonomy trees."""

from pyspark.sql import DataFrame, SparkSession

from strainlens.operators.reports import loaded, qc_table, tree
from strainlens.operators.reports.profiles import TARGET_LISTS
from strainlens.plans import inputs
from strainlens.sources.tables import load_table


def chosen_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the valid lines of the report selected for each sample and database."""
    columns = ("rank_code", "tax_id", "taxon", "clade_fragment", "taxon_fragment")
    lines = loaded.get_chosen_lines(
        load_table(spark, tables_dir, "report_lines"), *columns
    )
    return lines.select("sample_id", "db", "line_no", "path", *columns)


def sample_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each sample's read count, human and fungal contamination, and taxon share correction factor."""
    return qc_table.contamination(inputs.load_profiles(spark, tables_dir, lists=()))


def rank_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the reads and taxa identified per sample at each listed rank."""
    return qc_table.get_ranked_lists(inputs.load_profiles(spark, tables_dir)).drop(
        "taxa"
    )


def taxon_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank each sample's taxa by contamination-corrected share."""
    return qc_table.get_taxon_shares(inputs.load_profiles(spark, tables_dir))


def main_taxon_isolates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each sample's dominant complex, species and subspecies, and whether it is a pure culture of each."""
    return qc_table.get_main_taxa(inputs.load_profiles(spark, tables_dir, TARGET_LISTS))


def taxon_list_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Format each sample's ranked taxa as text for the QC sheet."""
    return qc_table.format_taxon_lists(inputs.load_profiles(spark, tables_dir))


def sample_qc_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the full classification QC table, with one row per sample."""
    return qc_table.build_qc_rows(inputs.load_profiles(spark, tables_dir))


def report_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derive the parent, depth and lineage of each report line."""
    return tree.build_report_trees(load_table(spark, tables_dir, "report_lines"))


def clade_count_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find report lines with inconsistent clade counts, which indicate truncated or corrupted files."""
    return tree.find_inconsistent_clades(load_table(spark, tables_dir, "report_lines"))


def species_read_redistribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate species abundance by redistributing reads classified at higher ranks."""
    return tree.redistribute_to_species(load_table(spark, tables_dir, "report_lines"))
