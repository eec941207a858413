"""Order and orient contigs along a reference genome."""

from pyspark.sql import DataFrame

from strainlens.operators.relational import add_columns, first_per_key

# Minimum number of Ns between contigs, even if they abut or overlap on the reference.
MIN_GAP_LENGTH = 20


def lay_out_contigs(contigs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Position each contig on the reference using the longest of its alignment ``blocks``.

    ``place`` is the contig's rank within its sample and ``reference`` sequence, ``reference_pos`` is the projected
    start of the oriented contig, and ``gap_after`` is the distance to the next contig. Unaligned contigs are
    kept, with nulls in these columns.
    """
    longest_blocks = first_per_key(
        blocks, ["sample_id", "contig_id"], "contig_start - contig_end", "contig_start"
    ).selectExpr(
        "sample_id",
        "contig_id",
        "size",
        "ref_contig AS reference",
        "is_reverse",
        "bigint(ref_start) - if(is_reverse, size - contig_end, contig_start - 1) AS reference_pos",
    )
    reference_window = (
        "OVER (PARTITION BY sample_id, reference ORDER BY reference_pos, contig_id)"
    )
    layout = add_columns(
        longest_blocks,
        place=f"row_number() {reference_window}",
        distance=f"lead(reference_pos) {reference_window} - reference_pos - size",
    )
    return contigs.join(layout, ["sample_id", "contig_id"], "left").selectExpr(
        "sample_id",
        "contig_id",
        "header",
        "length(bases) AS length",
        "reference",
        "place",
        "is_reverse",
        "reference_pos",
        f"if(distance < {MIN_GAP_LENGTH}, {MIN_GAP_LENGTH}, distance) AS gap_after",
        "bases",
    )
