"""Check that every labelled sample has a reference genome that is present and indexed."""

import logging

from pyspark.sql import DataFrame

from strainlens import schemas
from strainlens.functions.paths import file_name
from strainlens.operators.catalog import references
from strainlens.operators.catalog.labels import unresolved_labels
from strainlens.operators.catalog.references import GENOME_PREFIX, GENOME_SUFFIX
from strainlens.operators.masks import match_files_by_mask
from strainlens.operators.relational import add_columns, first_per_key, summarise
from strainlens.sources.fasta import parse_fasta_records
from strainlens.sources.storage import Storage
from strainlens.sources.stored import StoredTable, publish, store
from strainlens.workspace import checkpointed

logger = logging.getLogger(__name__)


def resolve_references(
    labels: DataFrame,
    species_refs: DataFrame,
    storage: Storage,
    genome_folder: str,
    output_folder: str,
) -> DataFrame:
    """Resolve each sample's reference genome, then write and return ``sample_references``.

    Also writes ``unresolved_labels`` for samples without a reference, and ``genome_problems`` for samples
    whose reference does not match exactly one genome file.
    """
    resolved = checkpointed(
        references.sample_references(
            labels, species_refs, storage.listing(genome_folder)
        )
    )
    return publish(
        output_folder,
        unresolved_labels=unresolved_labels(labels, species_refs),
        genome_problems=resolved.filter("fasta_count != 1"),
        sample_references=resolved,
    )["sample_references"]


def load_reference_genomes(
    storage: Storage, genome_folder: str, species_refs: DataFrame, table_location: str
) -> DataFrame:
    """Incrementally load the assemblies in ``species_refs`` from their ``.fna`` files into the genomes table.

    An assembly is marked ``usable`` and stored if exactly one file matches it; the others are listed in the table
    ``<table_location>_rejects``. Returns the records of all matching files. Downstream steps identify sequences by
    name, so a contig whose name is already used by another assembly is stored as ``<assembly>|<contig>``.
    """
    table = StoredTable(storage.spark, table_location, schemas.GENOMES)
    pending = checkpointed(
        species_refs.select("assembly")
        .distinct()
        .join(table.read(), "assembly", "left_anti")
    )
    matches = match_files_by_mask(
        pending, storage.listing(genome_folder), GENOME_PREFIX, GENOME_SUFFIX
    )
    matches = checkpointed(
        add_columns(matches, fasta_count="count(*) OVER (PARTITION BY assembly)")
    )
    records = first_per_key(
        parse_fasta_records(storage.with_content(matches)),
        ["assembly", "path", "contig"],
        "record_no",
    )
    enriched = add_columns(
        records,
        file_name=file_name("path"),
        length="bigint(length(bases))",
        usable="fasta_count = 1",
    )
    contigs = checkpointed(
        enriched.select(
            "assembly",
            "file_name",
            "contig",
            "length",
            "bases",
            "fasta_count",
            "usable",
        )
    )

    usable = contigs.filter("usable").join(
        table.read().selectExpr("contig", "true AS is_taken"), "contig", "left"
    )
    keeps_name = (
        "is_taken IS NULL AND assembly = min(assembly) OVER (PARTITION BY contig)"
    )
    genomes = usable.selectExpr(
        f"if({keeps_name}, contig, assembly || '|' || contig) AS contig",
        "assembly",
        "bases",
    )
    file_counts = summarise(
        pending.join(matches, "assembly", "left"),
        ["assembly"],
        "count(path) AS fasta_count",
    )
    store(file_counts.filter("fasta_count != 1"), f"{table_location}_rejects")
    table.append(genomes)
    return contigs


def check_genome_folder(
    storage: Storage,
    working_folder: str,
    archive_folder: str,
    species_refs: DataFrame,
    worklist_location: str,
    *,
    allow_empty: bool = False,
) -> DataFrame:
    """Write and return the worklist of genomes to index or fetch. Rerun afterwards as a final check.

    Raises an error if a folder is missing or the reference list is empty, unless ``allow_empty`` is set.
    """
    if not allow_empty:
        for folder in (working_folder, archive_folder):
            if not storage.has_folder(folder):
                raise FileNotFoundError(f"No folder {folder}")
        if species_refs.isEmpty():
            raise ValueError("The reference list requires no assembly")
    worklist = references.index_worklist(
        storage.listing(working_folder), storage.listing(archive_folder), species_refs
    )
    worklist = store(worklist, worklist_location)
    if logger.isEnabledFor(logging.INFO) and worklist.isEmpty():
        logger.info(
            "Nothing is left to do: every required genome is in %s and indexed",
            working_folder,
        )
    return worklist


def look_up_accessions(
    accessions: DataFrame,
    storage: Storage,
    archive_folder: str,
    not_found_location: str,
    prefix: str = GENOME_PREFIX,
    suffix: str = GENOME_SUFFIX,
) -> DataFrame:
    """Match each ``accession`` to archive files by name pattern, and write unmatched ones with their ``species``."""
    matches = references.with_archive_paths(
        accessions, "accession", storage.listing(archive_folder), prefix, suffix
    )
    matches = checkpointed(
        matches.selectExpr("accession", "species", "size(paths) > 0 AS found", "paths")
    )
    store(
        matches.filter("NOT found").select("accession", "species"), not_found_location
    )
    return matches
