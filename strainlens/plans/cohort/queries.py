"""Queries for findings and monitoring metrics from the taxon reports of all samples."""

from pyspark.sql import DataFrame, SparkSession

from strainlens.conventions import READS_FOLDER
from strainlens.jobs.bookkeeping import write_label_list
from strainlens.operators.catalog.manifests import read_manifest
from strainlens.operators.reports import background, findings, monitoring, qc_table
from strainlens.operators.reports.cooccurrence import find_cooccurring_taxa
from strainlens.operators.reports.profiles import MARKER_SPECIES, SPECIES
from strainlens.plans import inputs
from strainlens.sources.storage import TableStorage
from strainlens.sources.tables import load_table
from strainlens.workspace import checkpointed, new_scratch_folder


def reanalysis_worklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the classifications to rerun per sample, with the reason and input read file."""
    read_files = TableStorage(load_table(spark, tables_dir, "file_listing")).listing(
        READS_FOLDER, recursive=True
    )
    return monitoring.reanalysis_worklist(
        load_table(spark, tables_dir, "report_lines"), read_manifest(read_files)
    )


def run_qc_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise yield, contamination, purity and reanalysis needs per sequencing run."""
    return monitoring.summarise_runs(
        qc_table.build_qc_rows(inputs.load_profiles(spark, tables_dir))
    )


def run_top_taxa(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the five most abundant species per run and database."""
    return monitoring.top_species_per_run(load_table(spark, tables_dir, "report_lines"))


def contamination_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute mean contamination per day and over a trailing four-week window."""
    profiles = inputs.load_profiles(spark, tables_dir, lists=())
    return monitoring.contamination_by_day(
        profiles, load_table(spark, tables_dir, "report_lines")
    )


def repeated_report_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure drift between consecutive reruns, and between consecutive sequencing runs of the control."""
    return monitoring.compute_report_drift(
        load_table(spark, tables_dir, "report_lines")
    )


def labels_from_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return species labels for pure samples, and write those with a reference to a label list."""
    profiles = inputs.load_profiles(spark, tables_dir, [SPECIES])
    labels = checkpointed(
        findings.build_isolate_labels(
            profiles, load_table(spark, tables_dir, "species_refs")
        )
    )
    write_label_list(
        labels.filter("assembly IS NOT NULL"), new_scratch_folder(spark, "label-list")
    )
    return labels


def label_concordance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare manual labels with the dominant classified species to detect mislabelled samples."""
    profiles = inputs.load_profiles(spark, tables_dir, [SPECIES, MARKER_SPECIES])
    return findings.label_concordance(profiles, inputs.labels(spark, tables_dir))


def mixed_cultures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find cultures with more than one target species and quantify how mixed they are."""
    return findings.mixed_cultures(inputs.load_profiles(spark, tables_dir, [SPECIES]))


def run_carryover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect low-abundance species that are likely carryover from another sample in the same run."""
    return findings.detect_carryover(inputs.load_profiles(spark, tables_dir, [SPECIES]))


def taxon_prevalence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute how often each taxon is detected and how often it ranks first."""
    return background.compute_prevalence(
        qc_table.get_ranked_lists(inputs.load_profiles(spark, tables_dir))
    )


def taxon_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find co-occurring marker-gene species, a pattern typical of reagent contaminants."""
    return find_cooccurring_taxa(inputs.load_marker_profiles(spark, tables_dir))


def weak_minimizer_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find species that are frequently reported with too few distinct minimizers."""
    return background.weak_hits(load_table(spark, tables_dir, "report_lines"))


def approx_taxon_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the number of distinct samples and runs in which each taxon was reported."""
    return background.reach(
        load_table(spark, tables_dir, "report_lines"),
        load_table(spark, tables_dir, "taxa"),
    )


def approx_taxon_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute approximate central and upper quantiles of each taxon's share."""
    return background.compute_share_quantiles(
        qc_table.get_taxon_shares(inputs.load_profiles(spark, tables_dir))
    )
