"""Extraction of marker gene proteins from assemblies."""

from pyspark.sql import DataFrame

from strainlens.jobs.batches import IncrementalBatch
from strainlens.operators.assemblies.contiguity import deduplicate_contigs
from strainlens.operators.assemblies.profiles import (
    PROFILES_SCHEMA,
    build_profiles,
    search_profiles,
)
from strainlens.sources.fasta import wrap_sequence_expr
from strainlens.sources.named_files import write_named_files
from strainlens.sources.stored import StoredTable


def find_marker_proteins(
    contigs: DataFrame, markers: DataFrame, output_folder: str
) -> DataFrame:
    """Search unprocessed assemblies with the marker profiles, append to ``protein_hits`` and return the full table.

    The first batch stores the ``profiles`` and later batches reuse them, so scores are comparable across batches. The
    ``proteins`` folder contains one FASTA per marker with its proteins from all assemblies so far, ready for alignment.
    """
    profiles = StoredTable(
        contigs.sparkSession, f"{output_folder}/profiles", PROFILES_SCHEMA
    )
    if not profiles.folders():
        profiles.replace(build_profiles(markers))
    batch = IncrementalBatch(
        contigs.filter("bases != ''"), output_folder, "protein_search"
    )
    batch.add(
        "protein_hits",
        search_profiles(deduplicate_contigs(batch.inputs), profiles.read()),
    )
    locus_expr = "concat(contig_id, ':', contig_start, '-', contig_end, if(is_reverse, '(-)', '(+)'))"
    fasta_records = batch.table("protein_hits").selectExpr(
        "marker || '.faa' AS file_name",
        rf"concat('>', sample_id, '|', {locus_expr}, '\n', {wrap_sequence_expr('protein')}) AS text",
    )
    write_named_files(fasta_records, f"{output_folder}/proteins", "text")
    return batch.finish("protein_hits")
