"""Queries for labels, references, manifests and other catalog metadata."""

from pyspark.sql import DataFrame, SparkSession

from strainlens import conventions
from strainlens.conventions import (
    ASSEMBLY_FOLDER,
    GENOME_ARCHIVE,
    GENOME_FOLDER,
    READS_FOLDER,
    VARIANTS_FOLDER,
)
from strainlens.functions.text import ends_with
from strainlens.jobs import bookkeeping, manifests, references
from strainlens.operators.catalog import labels, progress, sheets
from strainlens.operators.catalog.manifests import read_manifest
from strainlens.operators.catalog.references import parse_reference_lists
from strainlens.operators.catalog.selection import FileSearch, search_files
from strainlens.operators.quality import assembly
from strainlens.operators.reports.files import parse_file_names
from strainlens.operators.reports.loaded import filter_known_databases
from strainlens.plans import inputs
from strainlens.sources.storage import TableStorage
from strainlens.sources.tables import load_table
from strainlens.workspace import new_scratch_folder

STEP_INPUTS = {
    "reads_flat": FileSearch(READS_FOLDER, conventions.FIRST_MATE_SUFFIXES),
    "reads_tree": FileSearch(
        READS_FOLDER, conventions.FIRST_MATE_SUFFIXES, recursive=True
    ),
    "assemblies": FileSearch(ASSEMBLY_FOLDER, [conventions.ASSEMBLY_SUFFIX]),
    "genomes": FileSearch(GENOME_FOLDER, conventions.GENOME_SUFFIXES),
    "indexes": FileSearch(GENOME_FOLDER, [conventions.INDEX_SUFFIX]),
}


def _load_storage(spark: SparkSession, tables_dir: str) -> TableStorage:
    return TableStorage(load_table(spark, tables_dir, "file_listing"))


def _load_inbox_files(spark: SparkSession, tables_dir: str, suffix: str) -> DataFrame:
    return load_table(spark, tables_dir, "inbox_files").filter(
        ends_with("path", suffix)
    )


def files_by_suffix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the input files for each processing step."""
    return search_files(load_table(spark, tables_dir, "file_listing"), STEP_INPUTS)


def sample_reference_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve the reference assembly and genome file for each labelled sample."""
    return references.resolve_references(
        inputs.labels(spark, tables_dir),
        load_table(spark, tables_dir, "species_refs"),
        _load_storage(spark, tables_dir),
        GENOME_FOLDER,
        new_scratch_folder(spark, "references"),
    )


def unresolved_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the samples excluded from reference-based steps because their label has no reference."""
    return labels.unresolved_labels(
        inputs.labels(spark, tables_dir), load_table(spark, tables_dir, "species_refs")
    )


def reference_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the genomes that need indexing, need fetching from the archive or cannot be found."""
    return references.check_genome_folder(
        _load_storage(spark, tables_dir),
        GENOME_FOLDER,
        GENOME_ARCHIVE,
        load_table(spark, tables_dir, "species_refs"),
        new_scratch_folder(spark, "index-worklist"),
        allow_empty=True,
    )


def genome_mask_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Look up the archive files for each listed accession."""
    entries = load_table(spark, tables_dir, "sample_labels").filter(
        "list_name = 'accessions'"
    )
    accessions = labels.current_labels(entries).selectExpr(
        "sample_id AS accession", "species"
    )
    return references.look_up_accessions(
        accessions,
        _load_storage(spark, tables_dir),
        GENOME_ARCHIVE,
        new_scratch_folder(spark, "not-found"),
    )


def read_manifest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the manifest for screening and assembly."""
    return manifests.write_read_manifest(
        _load_storage(spark, tables_dir),
        READS_FOLDER,
        new_scratch_folder(spark, "read-manifest"),
        allow_empty=True,
    )


def assembly_manifest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the manifest for assembly QC."""
    return manifests.write_assembly_manifest(
        _load_storage(spark, tables_dir),
        ASSEMBLY_FOLDER,
        READS_FOLDER,
        GENOME_FOLDER,
        new_scratch_folder(spark, "assembly-manifest"),
        labels=inputs.labels(spark, tables_dir),
        species_refs=load_table(spark, tables_dir, "species_refs"),
        allow_empty=True,
    )


def variant_manifest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the manifest for variant calling."""
    return manifests.write_variant_manifest(
        _load_storage(spark, tables_dir),
        READS_FOLDER,
        GENOME_FOLDER,
        new_scratch_folder(spark, "variant-manifest"),
        labels=inputs.labels(spark, tables_dir),
        species_refs=load_table(spark, tables_dir, "species_refs"),
        allow_empty=True,
    )


def sample_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each sequenced sample's pipeline progress and the step to resume from."""
    storage = _load_storage(spark, tables_dir)
    loaded_reports = filter_known_databases(
        load_table(spark, tables_dir, "report_lines")
    ).select("sample_id", "db")
    inbox_reports = parse_file_names(
        load_table(spark, tables_dir, "inbox_files")
    ).select("sample_id", "db")
    return progress.sample_progress(
        read_manifest(storage.listing(READS_FOLDER, recursive=True)),
        loaded_reports.unionByName(inbox_reports),
        storage.listing(ASSEMBLY_FOLDER),
        assembly.valid_reports(load_table(spark, tables_dir, "quality_reports")),
        storage.listing(VARIANTS_FOLDER),
    )


def label_list_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all label lists in the inbox into the stored labels and return the result."""
    entries = labels.parse_label_entries(
        _load_inbox_files(spark, tables_dir, conventions.LABEL_LIST_SUFFIX)
    )
    return bookkeeping.merge_label_entries(
        entries, new_scratch_folder(spark, "labels"), inputs.labels(spark, tables_dir)
    )


def reference_list_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the proposed assembly and accessions per species from each reference list in the inbox."""
    sections = parse_reference_lists(
        _load_inbox_files(spark, tables_dir, conventions.REFERENCE_LIST_SUFFIX)
    )
    return sections.drop("list_pos")


def qc_sheet_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the manually maintained QC sheets to one wide table and return one row per cell."""
    sheet_files = _load_inbox_files(spark, tables_dir, conventions.QC_SHEET_SUFFIX)
    records = sheets.as_records(
        bookkeeping.append_sheets(sheet_files, new_scratch_folder(spark, "sheets"))
    )
    return records.selectExpr(
        "id AS sample_id", "explode(cells) AS (column_name, cell)", "source_path"
    )


def attribute_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert attribute updates in two batches, split at the half-year cutoff, and return the attribute store."""
    updates = load_table(spark, tables_dir, "attr_updates")
    table_path = new_scratch_folder(spark, "attributes")
    is_before_cutoff = f"updated_at < TIMESTAMP '{conventions.HALF_YEAR_CUTOFF}'"
    bookkeeping.merge_attribute_updates(updates.filter(is_before_cutoff), table_path)
    merged = bookkeeping.merge_attribute_updates(
        updates.filter(f"NOT {is_before_cutoff}"), table_path
    )
    return merged.select("doc_key", "name", "value", "update_id")
