"""Polish contigs with their sample's reads and assign contig names."""

from pyspark.sql import DataFrame

from strainlens.functions.text import is_ascii
from strainlens.operators.alignments.genome import Genome
from strainlens.operators.alignments.records import (
    filter_usable_records,
    deduplicate_records,
    with_validation_faults,
)
from strainlens.operators.alignments.variants import (
    call_variants,
    call_variants_with_spanning_depth,
)
from strainlens.operators.reads.mapping import align_pairs
from strainlens.operators.relational import (
    add_columns,
    add_columns_without_inlining,
    prepare_lookup,
    summarise,
)
from strainlens.workspace import checkpointed


def find_corrections(drafts: DataFrame, read_pairs: DataFrame) -> DataFrame:
    """Align each sample's reads to its own contigs and return the called variants as corrections.

    Each correction replaces ``old`` with ``new`` at ``pos`` in contig ``contig_id``; either may be empty.
    If corrections overlap, only the first is kept.
    """
    samples = prepare_lookup(
        read_pairs.select("sample_id").distinct().join(drafts, "sample_id", "left_semi")
    )
    sequences, pairs = (
        add_columns(df.join(samples, "sample_id"), target="sample_id")
        for df in (drafts, read_pairs)
    )
    sequences = add_columns(sequences, contig="string(contig_id)")
    genome = Genome(sequences)
    alignments = deduplicate_records(
        filter_usable_records(
            with_validation_faults(align_pairs(pairs, sequences), genome)
        )
    )
    anchor_length = "int(length(ref) != length(alt))"
    corrections = call_variants(
        call_variants_with_spanning_depth(alignments, genome)
    ).selectExpr(
        "sample_id",
        "bigint(contig) AS contig_id",
        f"pos + {anchor_length} AS pos",
        f"substr(ref, 1 + {anchor_length}) AS old",
        f"substr(alt, 1 + {anchor_length}) AS new",
    )
    max_previous_end = """max(pos + length(old)) OVER (PARTITION BY contig_id ORDER BY pos, old, new
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    return (
        add_columns(corrections, overlaps=f"pos < {max_previous_end}")
        .filter("overlaps IS NOT TRUE")
        .drop("overlaps")
    )


def apply_corrections(drafts: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply corrections to the contigs and add a ``corrections`` count. Unchanged segments are copied only once."""
    edits = summarise(
        corrections,
        ["contig_id"],
        "sort_array(collect_list(struct(pos, old, new))) AS edits",
    )
    drafts_with_edits = add_columns(
        drafts.join(edits, "contig_id", "left"), edits="coalesce(edits, array())"
    )
    segment_start = "coalesce(get(edits, n - 1).pos + length(get(edits, n - 1).old), 1)"

    def build_corrected_expr(column: str) -> str:
        unchanged_segment = f"string(substr({column}, {segment_start}, coalesce(get(edits, n).pos - {segment_start}, octet_length(raw))))"
        return f"array_join(transform(sequence(0, size(edits)), n -> concat_ws('', {unchanged_segment}, get(edits, n).new)), '')"

    # Slice ASCII sequences as binary, since slicing a string has to count characters from the start.
    corrected_bases = f"if({is_ascii('bases')}, {build_corrected_expr('raw')}, {build_corrected_expr('bases')})"
    polished = add_columns(
        add_columns_without_inlining(drafts_with_edits, raw="binary(bases)"),
        bases=corrected_bases,
        corrections="size(edits)",
    )
    return polished.select(*drafts.columns, "corrections")


def polish(contigs: DataFrame, read_pairs: DataFrame) -> DataFrame:
    """Find and apply corrections for contigs that have no IDs yet."""
    drafts = checkpointed(
        add_columns(contigs, contig_id="monotonically_increasing_id()")
    )
    return apply_corrections(drafts, find_corrections(drafts, read_pairs)).drop(
        "contig_id"
    )


def name_contigs(contigs: DataFrame) -> DataFrame:
    """Number the contigs of each sample (a single genome) by descending length and add a FASTA header."""
    numbered = add_columns(
        contigs,
        contig_no="row_number() OVER (PARTITION BY sample_id ORDER BY length(bases) DESC, bases)",
    )
    return numbered.selectExpr(
        "sample_id",
        "contig_no",
        "concat('contig_', contig_no, '_length_', length(bases)) AS header",
        "length(bases) AS length",
        "* EXCEPT (sample_id, contig_no)",
    )
