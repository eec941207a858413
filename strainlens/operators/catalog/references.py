"""Resolve species to reference assemblies, and assemblies to genome files."""

from pyspark.sql import DataFrame

from strainlens.conventions import GENOME_SUFFIXES, INDEX_SUFFIX
from strainlens.functions.paths import file_name
from strainlens.functions.text import (
    ends_with,
    split_lines,
    trim_whitespace,
    strip_suffix,
)
from strainlens.operators.masks import match_files_by_mask, match_ids_by_mask
from strainlens.operators.relational import add_columns, last_per_key, summarise

# Glob patterns for the text before and after the assembly name or accession in a genome file name.
GENOME_PREFIX, GENOME_SUFFIX = "*", "*.fna"

# An assembly shared by several species is reported under the species listed last.
_LAST_LISTED_SPECIES = "max_by(species, struct(list_pos, species))"


def parse_reference_lists(list_files: DataFrame) -> DataFrame:
    """Parse ``species:`` headings and their ``- item`` lines into one row per file and species.

    The items are the assembly and its two accessions. For duplicate headings, the last occurrence is kept.
    ``list_pos`` is the heading's line number.
    """
    lines = list_files.selectExpr(
        "path", f"posexplode({split_lines('content')}) AS (line_index, line)"
    )
    lines = add_columns(lines, line=trim_whitespace("line")).filter(
        "NOT startswith(line, '#')"
    )
    parsed_lines = add_columns(
        lines,
        item=f"if(startswith(line, '- '), {trim_whitespace('substr(line, 3)')}, NULL)",
        heading=f"if(NOT startswith(line, '- ') AND endswith(line, ':'), {trim_whitespace(strip_suffix('line', ':'))}, NULL)",
    )
    section_lines = add_columns(
        parsed_lines,
        list_pos="max(if(heading IS NULL, NULL, line_index + 1)) OVER (PARTITION BY path ORDER BY line_index)",
    )
    numbered_lines = add_columns(
        section_lines.filter("list_pos IS NOT NULL"),
        item_no="count(item) OVER (PARTITION BY path, list_pos ORDER BY line_index)",
    )
    sections = summarise(
        numbered_lines,
        ["path", "list_pos"],
        "max(heading) AS species",
        "max(item) FILTER (WHERE item_no = 1) AS assembly",
        "max(item) FILTER (WHERE item_no = 2) AS refseq_id",
        "max(item) FILTER (WHERE item_no = 3) AS genbank_id",
        "int(count(item)) AS item_count",
    )
    return last_per_key(sections, ["path", "species"], "list_pos")


def sample_assemblies(labels: DataFrame, species_refs: DataFrame) -> DataFrame:
    """Return the reference assembly and reported species for each sample whose label is a listed species."""
    references = add_columns(
        species_refs,
        reported_species=f"{_LAST_LISTED_SPECIES} OVER (PARTITION BY assembly)",
    )
    return labels.join(references, "species").selectExpr(
        "sample_id",
        "species AS label",
        "assembly",
        "refseq_id",
        "genbank_id",
        "reported_species",
    )


def sample_species(labels: DataFrame, species_refs: DataFrame) -> DataFrame:
    """Return the species under which each sample's reference-based results are reported."""
    return sample_assemblies(labels, species_refs).selectExpr(
        "sample_id", "reported_species AS species"
    )


def sample_references(
    labels: DataFrame, species_refs: DataFrame, genome_files: DataFrame
) -> DataFrame:
    """Extend ``sample_assemblies`` with the number of matching genome files and the first matching path.

    Files are matched once per assembly, not once per sample.
    """
    matches = match_files_by_mask(
        species_refs.select("assembly"), genome_files, GENOME_PREFIX, GENOME_SUFFIX
    )
    genomes = summarise(
        matches, ["assembly"], "count(*) AS fasta_count", "min(path) AS fasta_path"
    )
    samples = sample_assemblies(labels, species_refs)
    return samples.join(genomes, "assembly", "left").selectExpr(
        *samples.columns, "coalesce(fasta_count, 0) AS fasta_count", "fasta_path"
    )


def with_archive_paths(
    df: DataFrame,
    id_col: str,
    archive: DataFrame,
    prefix: str = GENOME_PREFIX,
    suffix: str = GENOME_SUFFIX,
) -> DataFrame:
    """Add ``paths``, a sorted array of the archive files matching each id's glob pattern (empty if none match)."""
    matches = match_files_by_mask(df.select(id_col), archive, prefix, suffix)
    paths_by_id = summarise(
        matches, [id_col], "sort_array(collect_list(path)) AS paths"
    )
    return add_columns(
        df.join(paths_by_id, id_col, "left"), paths="coalesce(paths, array())"
    )


def index_worklist(
    working_files: DataFrame, archive: DataFrame, species_refs: DataFrame
) -> DataFrame:
    """List the references not yet ready for alignment, each with an action: INDEX, COPY_AND_INDEX or NOT_FOUND."""
    name_expr = file_name("path")
    genomes = working_files.filter(ends_with("path", *GENOME_SUFFIXES)).selectExpr(
        "path", f"{name_expr} AS genome"
    )
    indexes = working_files.filter(ends_with("path", INDEX_SUFFIX))
    indexed = match_ids_by_mask(genomes.select("genome"), indexes, name_expr, prefix="")
    to_index = genomes.join(indexed.select("genome"), "genome", "left_anti").selectExpr(
        "'INDEX' AS action",
        "path AS item",
        "string(NULL) AS species",
        "array() AS source_paths",
    )
    present = match_ids_by_mask(species_refs.select("assembly"), genomes, "path")
    required = with_archive_paths(
        summarise(species_refs, ["assembly"], f"{_LAST_LISTED_SPECIES} AS species"),
        "assembly",
        archive,
    )
    to_fetch = required.join(present, "assembly", "left_anti").selectExpr(
        "if(size(paths) > 0, 'COPY_AND_INDEX', 'NOT_FOUND') AS action",
        "assembly AS item",
        "species",
        "paths AS source_paths",
    )
    return to_fetch.unionByName(to_index)
