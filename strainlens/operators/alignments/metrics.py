"""Per-sample mapping, duplication, fragment length and coverage metrics."""

from pyspark.sql import DataFrame

from strainlens.functions import sam
from strainlens.functions.sam import SamFlag
from strainlens.operators.alignments.genome import Genome
from strainlens.operators.alignments.pileup import pileup
from strainlens.operators.alignments.records import filter_usable_records
from strainlens.operators.medians import compute_medians
from strainlens.operators.quality.assembly import MATE_KINDS_EXPR, PAIRED
from strainlens.operators.reads.mapping import IS_LONG_ENOUGH
from strainlens.operators.relational import add_columns, summarise


def duplicate_metrics(marked_records: DataFrame) -> DataFrame:
    """Count each sample's total, mapped and duplicate primary records, and compute its duplicate rate."""
    counts = summarise(
        marked_records,
        ["sample_id"],
        f"count_if({sam.IS_PRIMARY}) AS reads",
        f"count_if({sam.IS_PRIMARY} AND {sam.IS_MAPPED}) AS mapped_reads",
        f"count_if({sam.IS_PRIMARY} AND {sam.has_flag(SamFlag.DUPLICATE)}) AS duplicate_reads",
    )
    return add_columns(
        counts, duplicate_rate="try_divide(duplicate_reads, mapped_reads)"
    )


def mapping_rates(aligned_pairs: DataFrame) -> DataFrame:
    """Count length-filtered ``reads`` per sample and check ``kind``, with percentages mapped and properly paired."""

    def percentage_expr(condition: str) -> str:
        return f"100 * avg(int({condition})) FILTER (WHERE {IS_LONG_ENOUGH})"

    return summarise(
        add_columns(aligned_pairs, kind=f"explode({MATE_KINDS_EXPR})"),
        ["sample_id", "kind"],
        f"count_if({IS_LONG_ENOUGH}) AS reads",
        f"{percentage_expr(sam.IS_MAPPED)} AS reference_mapped_pct",
        f"if(kind = '{PAIRED}', {percentage_expr(sam.has_flag(SamFlag.PROPER_PAIR))}, NULL) AS reference_properly_paired_pct",
    )


def sample_metrics(marked_records: DataFrame, genome: Genome) -> DataFrame:
    """Return ``duplicate_metrics`` joined with the median length of properly paired fragments and coverage metrics."""
    proper_pairs = marked_records.filter(
        f"{sam.IS_PRIMARY} AND {sam.lacks(SamFlag.UNMAPPED | SamFlag.DUPLICATE)} AND {sam.has_flag(SamFlag.PROPER_PAIR)} AND tlen > 0"
    )
    coverage = summarise(
        pileup(filter_usable_records(marked_records), genome),
        ["sample_id"],
        "count(*) AS covered_positions",
        "count_if(depth >= 5) AS positions_5x",
        "avg(depth) AS mean_depth",
    )
    return (
        duplicate_metrics(marked_records)
        .join(
            compute_medians(proper_pairs, ["sample_id"], "tlen", "median_fragment"),
            "sample_id",
            "left",
        )
        .join(coverage, "sample_id", "left")
        .fillna(0, ["covered_positions", "positions_5x"])
    )
