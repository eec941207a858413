"""Align contigs to their sample's reference genome.

1. Join on k-mers to anchor each contig at every matching reference position, including repeats.
2. Select the best route through each contig's anchors.
3. Fetch only the short segments between and beyond these anchors, and align them at base level.
4. Split the aligned chains into blocks.

Positions within this module are 0-based. On the reverse strand, reference positions count backwards from 0,
so ``contig position + diagonal`` gives the reference position on both strands.
"""

from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from strainlens.functions import banded, chaining
from strainlens.functions.banded import UNANCHORED
from strainlens.functions.chaining import REACH, Anchor, AlignedSegment
from strainlens.functions.dna import normalise_bases, reverse_complement
from strainlens.operators.relational import add_columns, prepare_lookup, summarise
from strainlens.operators.sequences import SubsequenceLookup, extract_positioned_kmers
from strainlens.workspace import repartition_by_keys

ANCHOR_LENGTH = 21

# Sampling contig k-mers at this stride finds every exact match of at least ANCHOR_LENGTH + _STRIDE - 1 bases.
_STRIDE = 4

# Band padding, in diagonals per side, for alignments between two anchors and beyond an outer anchor.
_INNER_SLACK, _OUTER_SLACK = 16, 32

_CONTIG_COLUMNS = ["contig_id", "sample_id", "assembly", "size"]
_ANCHOR_TYPE = "struct<start: int, stop: int, reference: string, is_reverse: boolean, diagonal: bigint, chain: int>"
_BLOCK_TYPE = (
    "struct<reference: string, is_reverse: boolean, start: int, stop: int, reference_start: bigint, "
    "reference_stop: bigint, cigar: string, mismatches: int, indels: int>"
)


def align_contigs(contigs: DataFrame, genomes: DataFrame) -> DataFrame:
    """Align contigs to their reference ``assembly`` and return the blocks with at least 95% identity.

    Bases ``contig_start`` to ``contig_end`` of a contig of length ``size``, reverse-complemented if ``is_reverse``,
    align to ``ref_start`` to ``ref_end`` of ``ref_contig`` as given by ``cigar``. Coordinates are 1-based. A sample's
    contigs that match several copies of a repeat equally well are assigned to them round-robin.
    """
    bases_expr = f"{normalise_bases('bases')} AS bases"
    contigs = contigs.selectExpr(
        "sample_id", "assembly", "contig_id", "length(bases) AS size", bases_expr
    )
    references = genomes.where("assembly IS NOT NULL").selectExpr(
        "assembly", "contig AS reference", bases_expr
    )
    pieces = _align_pieces(
        _build_unaligned_pieces(_chain_anchors(contigs, references)),
        contigs,
        references,
    )
    fields = "chain, reference, is_reverse, start + clipped, start + diagonal + skipped, path, anchor_size"
    sorted_pieces_expr = f"sort_array(collect_list(struct(turn, struct({fields}) AS piece))).piece AS pieces"
    chains = summarise(
        repartition_by_keys(pieces, "contig_id"), _CONTIG_COLUMNS, sorted_pieces_expr
    )
    blocks = chains.select(
        *_CONTIG_COLUMNS,
        F.inline(
            _apply_per_contig(_select_best_blocks, "pieces", f"array<{_BLOCK_TYPE}>")
        ),
    )
    return blocks.selectExpr(
        "contig_id",
        "start + 1 AS contig_start",
        "stop AS contig_end",
        "sample_id",
        "reference AS ref_contig",
        "int(if(is_reverse, -reference_stop, reference_start) + 1) AS ref_start",
        "is_reverse",
        "cigar",
        "int(if(is_reverse, -reference_start, reference_stop)) AS ref_end",
        "size",
        "mismatches",
        "indels",
    )


def _apply_per_contig(
    selector: Callable[[list[tuple]], list], column: str, result_type: str
) -> Column:
    """Apply ``selector`` to each contig's array in ``column``. The array's length is bounded by genome size."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @F.arrow_udf(result_type)
    def apply_selector(lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                selector([tuple(item.values()) for item in items.as_py()])
                for items in lists
            ],
            arrow_type,
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it in the filter it inserts before a generator.
    return apply_selector.asNondeterministic()(column)


def _chain_anchors(contigs: DataFrame, references: DataFrame) -> DataFrame:
    """Chain each contig's anchors into a ``route``. Hits are packed into 64-bit masks before the shuffle."""
    kmer_index = prepare_lookup(
        extract_positioned_kmers(references, ANCHOR_LENGTH).withColumnsRenamed(
            {"start": "at", "flipped": "at_flipped"}
        )
    )
    hits = add_columns(
        extract_positioned_kmers(contigs, ANCHOR_LENGTH, _STRIDE).join(
            kmer_index, ["kmer", "assembly"]
        ),
        is_reverse="flipped != at_flipped",
        diagonal=f"if(flipped != at_flipped, -at - {ANCHOR_LENGTH}, at) - start",
    )
    diagonal_key = ["reference", "is_reverse", "diagonal"]
    bitmasks = summarise(
        hits,
        [*_CONTIG_COLUMNS, *diagonal_key, f"start DIV {64 * _STRIDE} AS word"],
        f"bit_or(shiftleft(1L, int(start DIV {_STRIDE} % 64))) AS bits",
    )
    sorted_hits_expr = f"sort_array(collect_list(struct({', '.join(diagonal_key)}, word, bits))) AS hits"
    routes = summarise(
        repartition_by_keys(bitmasks, "contig_id"), _CONTIG_COLUMNS, sorted_hits_expr
    ).select(
        *_CONTIG_COLUMNS,
        _apply_per_contig(
            _select_best_routes, "hits", f"array<array<{_ANCHOR_TYPE}>>"
        ).alias("routes"),
    )
    partition_by = "sample_id, size(routes), if(size(routes) = 1, contig_id, 0)"
    order_by = (
        "last.reference, abs(last.start + last.stop + 2 * last.diagonal), contig_id"
    )
    ranked = add_columns(
        add_columns(routes, last="element_at(routes[0], -1)"),
        turn=f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) - 1",
    )
    return ranked.selectExpr(*_CONTIG_COLUMNS, "routes[turn % size(routes)] AS route")


def _select_best_routes(hits: list[tuple]) -> list[list[Anchor]]:
    anchors: list[Anchor] = []
    for anchor in _decode_anchor_runs(hits):
        if (
            anchors
            and anchors[-1][2:] == anchor[2:]
            and anchor.start <= anchors[-1].stop
        ):
            anchor = anchor._replace(start=anchors.pop().start)
        anchors.append(anchor)
    return chaining.find_best_routes(anchors)


def _decode_anchor_runs(hits: list[tuple]) -> Iterator[Anchor]:
    for *diagonal_key, word_index, bits in hits:
        offset = 64 * word_index
        for run in f"{bits % (1 << 64):b}"[::-1].split("0"):
            if run:
                yield Anchor(
                    offset * _STRIDE,
                    (offset + len(run) - 1) * _STRIDE + ANCHOR_LENGTH,
                    *diagonal_key,
                )
            offset += len(run) + 1


def _select_best_blocks(pieces: list[tuple]) -> list[tuple]:
    return chaining.select_best_blocks([AlignedSegment(*piece) for piece in pieces])


def _build_unaligned_pieces(routes: DataFrame) -> DataFrame:
    """Return the segments before each anchor and after each chain, with the diagonals that constrain their ends."""
    neighbours = (
        "struct(n AS n, get(route, n - 1) AS last, a AS a, get(route, n + 1) AS next)"
    )
    anchors = routes.selectExpr(
        *_CONTIG_COLUMNS, f"inline(transform(route, (a, n) -> {neighbours}))"
    )
    before = f"""2 * n, greatest(last.stop, a.start - {REACH}, 0), a.start,
                 if(last.chain = a.chain, last.diagonal, NULL), a.diagonal, a.stop - a.start"""
    after = f"""if(next.chain = a.chain, NULL, 2 * n + 1), a.stop, least(next.start, a.stop + {REACH}, size),
                a.diagonal, bigint(NULL), 0"""
    pieces = anchors.selectExpr(
        *_CONTIG_COLUMNS,
        "a.chain",
        "a.reference",
        "a.is_reverse",
        f"stack(2, {before}, {after}) AS (turn, start, stop, coming, going, anchor_size)",
    ).where("turn IS NOT NULL")
    band_padding = f"if(coming + going IS NULL, {_OUTER_SLACK}, {_INNER_SLACK})"
    banded_pieces = add_columns(
        pieces, diagonal=f"least(coming, going) - {band_padding}"
    )
    return add_columns(
        banded_pieces,
        window_size=f"int(stop - start + greatest(coming, going) + {band_padding} - diagonal)",
        entry=f"coalesce(coming - diagonal, {UNANCHORED})",
        exit=f"coalesce(going - diagonal, {UNANCHORED})",
    ).drop("coming", "going")


def _align_pieces(
    pieces: DataFrame, contigs: DataFrame, references: DataFrame
) -> DataFrame:
    lookup = SubsequenceLookup(
        repartition_by_keys(pieces, "contig_id", "turn"), "window_size"
    )
    window_start = "if(is_reverse, -(start + diagonal + window_size), start + diagonal)"
    lookup.fetch("query", contigs, ["contig_id"], "start", "stop - start")
    lookup.fetch(
        "window", references, ["assembly", "reference"], window_start, "window_size"
    )
    sequence_pairs = add_columns(
        lookup.rows, window=f"if(is_reverse, {reverse_complement('window')}, window)"
    )
    schema = f"{sequence_pairs.drop('query', 'window', 'entry', 'exit').schema.toNullable().toDDL()}, {banded.ALIGNMENT_SCHEMA}"
    return sequence_pairs.mapInArrow(
        partial(banded.align_batches, scoring=chaining.CONTIG_SCORING), schema
    )
