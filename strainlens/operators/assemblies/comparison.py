"""Evaluate assembly quality against reference genomes and each sample's reads."""

from pyspark.sql import DataFrame

from strainlens.functions.dna import mask_non_ascii, reverse_complement
from strainlens.functions.numbers import percent
from strainlens.functions.text import ascii_upper
from strainlens.operators.assemblies.contiguity import contig_stats, contiguity_metrics
from strainlens.operators.quality.assembly import HEADERS, MATE_KINDS_EXPR
from strainlens.operators.relational import add_columns, prepare_lookup, summarise
from strainlens.operators.sequences import SubsequenceLookup
from strainlens.workspace import checkpointed

# Adjacent blocks of a contig whose reference offsets differ by more than this count as a misassembly.
MAX_LOCAL_JUMP = 1000

# Distinct reads needed to confirm a breakpoint as a structural variation, and the bases they must span on each side.
FEWEST_WITNESSES, JUNCTION_FLANK = 3, 20

_TILE_SIZE = 1024
_CONTIG_WINDOW = "OVER (PARTITION BY contig_id ORDER BY contig_start)"


def compare_with_references(
    contigs: DataFrame, blocks: DataFrame, references: DataFrame
) -> DataFrame:
    """Compute read-independent assembly metrics for samples with qualifying contigs and ``reference_sizes``."""
    stats = checkpointed(
        contig_stats(contigs, references).join(
            references.drop("reference_length"), "sample_id"
        )
    )
    metrics = (
        stats.join(_alignment_metrics(blocks, stats), "sample_id", "left")
        .join(_covered_bases(blocks), "sample_id", "left")
        .fillna(0, ["total_aligned_length", "covered"])
        .fillna(
            0,
            [
                "n_misassemblies",
                "n_misassembled_contigs",
                "misassembled_contigs_length",
            ],
        )
    )
    metrics = add_columns(
        metrics,
        unaligned_length="total_length - total_aligned_length",
        duplication_ratio="try_divide(total_aligned_length, covered)",
        genome_fraction_pct=percent("covered", "reference_length"),
        n_ns_per_100_kbp="ns_per_100_kbp",
        n_mismatches_per_100_kbp="try_divide(100000D * mismatches, total_aligned_length)",
        n_indels_per_100_kbp="try_divide(100000D * indels, total_aligned_length)",
    )
    return metrics.selectExpr(
        "sample_id",
        "assembly",
        *(metric for metric in HEADERS if metric in metrics.columns),
    )


def count_structural_variations(
    contigs: DataFrame, blocks: DataFrame, reads: DataFrame
) -> DataFrame:
    """Count the misassemblies that ``reads`` confirm as structural variations, per sample and ``kind`` of check.

    With k set to the flank length, a junction has at least 2k bases, so a read containing it has one of its leading
    k-mers at an offset divisible by k. Only the k-mers at those offsets are looked up.
    """
    breakpoints = (
        _with_misjoins(blocks)
        .filter("misjoined")
        .selectExpr(
            "sample_id",
            "contig_id",
            f"earlier_end - {JUNCTION_FLANK} AS start",
            f"contig_start - 1 - earlier_end + {2 * JUNCTION_FLANK} AS size",
        )
    )
    junctions = SubsequenceLookup(breakpoints, "size")
    upper_bases = ascii_upper(mask_non_ascii("bases"))
    junctions.fetch(
        "forward",
        add_columns(contigs, bases=upper_bases),
        ["contig_id"],
        "start",
        "size",
    )
    strands = add_columns(
        junctions.rows,
        junction=f"explode(array(forward, {reverse_complement('forward')}))",
    )
    junction_kmers = add_columns(
        strands, at=f"explode(sequence(1, {JUNCTION_FLANK}))"
    ).selectExpr(
        "contig_id",
        "start",
        "junction",
        f"xxhash64(sample_id, substr(junction, at, {JUNCTION_FLANK})) AS word",
    )
    candidate_reads = reads.selectExpr(
        "sample_id", "mate", f"{upper_bases} AS bases"
    ).join(junctions.rows, "sample_id", "left_semi")
    read_kmers = add_columns(
        candidate_reads, at=f"explode(sequence(1, length(bases), {JUNCTION_FLANK}))"
    )
    read_kmers = add_columns(
        read_kmers, word=f"xxhash64(sample_id, substr(bases, at, {JUNCTION_FLANK}))"
    )
    supporting_reads = read_kmers.join(prepare_lookup(junction_kmers), "word").filter(
        "contains(bases, junction)"
    )
    junction_support = summarise(
        add_columns(supporting_reads, kind=f"explode({MATE_KINDS_EXPR})"),
        ["sample_id", "kind", "contig_id", "start"],
        f"count(DISTINCT least(bases, {reverse_complement('bases')})) >= {FEWEST_WITNESSES} AS is_real",
    )
    return summarise(
        junction_support,
        ["sample_id", "kind"],
        "count_if(is_real) AS n_structural_variations",
    )


def _with_misjoins(blocks: DataFrame) -> DataFrame:
    """Flag blocks that are discontinuous with the previous block, whose contig end is added as ``earlier_end``."""
    start_diagonal = "if(is_reverse, -ref_end, ref_start) - contig_start"
    end_diagonal = "if(is_reverse, -ref_start, ref_end) - contig_end"
    misjoined = f"""coalesce(
        ref_contig != lag(ref_contig) {_CONTIG_WINDOW} OR is_reverse != lag(is_reverse) {_CONTIG_WINDOW}
        OR abs({start_diagonal} - lag({end_diagonal}) {_CONTIG_WINDOW}) > {MAX_LOCAL_JUMP}, false)"""
    return add_columns(
        blocks, misjoined=misjoined, earlier_end=f"lag(contig_end) {_CONTIG_WINDOW}"
    )


def _alignment_metrics(blocks: DataFrame, stats: DataFrame) -> DataFrame:
    """Split contigs at misassemblies and compute metrics over the resulting aligned segments."""
    error_sums = ["sum(mismatches) AS mismatches", "sum(indels) AS indels"]
    segments = summarise(
        add_columns(
            _with_misjoins(blocks), part=f"count_if(misjoined) {_CONTIG_WINDOW}"
        ),
        ["sample_id", "contig_id", "size", "part"],
        "sum(contig_end - contig_start + 1) AS length",
        *error_sums,
    )
    length_histogram = summarise(
        segments,
        ["sample_id", "length"],
        "count(*) AS copies",
        "count_if(part > 0) AS misassemblies",
        "count_if(part = 1) AS misassembled",
        "sum(if(part = 1, size, 0)) AS misassembled_length",
        *error_sums,
    )
    return contiguity_metrics(
        length_histogram.join(
            stats.select("sample_id", "total_length", "reference_length"), "sample_id"
        ),
        {"a": "total_length", "ga": "reference_length"},
        "max(piece_sum) AS total_aligned_length",
        "max(length) AS largest_alignment",
        "sum(misassemblies) AS n_misassemblies",
        "sum(misassembled) AS n_misassembled_contigs",
        "sum(misassembled_length) AS misassembled_contigs_length",
        *error_sums,
    )


def _covered_bases(blocks: DataFrame) -> DataFrame:
    """Count the reference positions each sample covers at least once, merging overlapping intervals per tile."""
    intervals = blocks.selectExpr(
        "sample_id", "ref_contig", "ref_start - 1L AS start", "ref_end AS stop"
    )
    tiled = intervals.selectExpr(
        "*",
        f"explode(sequence(start DIV {_TILE_SIZE}, (stop - 1) DIV {_TILE_SIZE})) AS tile",
    )
    tiled = add_columns(
        tiled,
        start=f"greatest(start, tile * {_TILE_SIZE})",
        stop=f"least(stop, (tile + 1) * {_TILE_SIZE})",
    )
    prev_max_stop = """max(stop) OVER (PARTITION BY sample_id, ref_contig, tile ORDER BY start, stop
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    new_coverage = add_columns(
        tiled, fresh=f"greatest(stop - greatest(start, {prev_max_stop}), 0)"
    )
    return summarise(new_coverage, ["sample_id"], "sum(fresh) AS covered")
