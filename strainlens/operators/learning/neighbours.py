"""Approximate nearest neighbours using a weighted MinHash LSH forest, grown until it passes an accuracy audit.

Each sort order ranks samples by a signature of taxa sampled from their whole profile, with probability equal to
relative abundance (Moulton and Jiang 2018). Similar samples get similar signatures and sort close together. Each
order is split into equal-sized blocks, each searched with one matrix product, so a taxon that dominates many samples
fills more blocks instead of causing skew. After each pass, a fixed set of samples is checked against exact neighbours.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strainlens.functions.batches import rows_as_binary, append_columns
from strainlens.functions.packing import hash64
from strainlens.operators.relational import add_columns, summarise
from strainlens.workspace import (
    checkpointed,
    checkpoint_with_aggregates,
    run_concurrently,
    repartition_by_keys,
)

# A sample passes the audit if its neighbours' total similarity reaches this fraction of the exact result's total.
MIN_SIMILARITY_RATIO = 0.95

_NUM_MINHASHES = 12
_INITIAL_SORT_ORDERS = 8
_NEIGHBOURS_SCHEMA = "sample_id string, neighbour_id string, similarity double"


def find_nearest_samples(
    vectors: DataFrame,
    k: int = 5,
    block_size: int = 512,
    audit_size: int = 512,
    min_pass_rate: float = 0.97,
) -> DataFrame:
    """Return up to ``k`` approximate nearest neighbours per sample, ranked by ``place``, with exact similarities.

    The number of sort orders doubles until an audit of ``audit_size`` random samples reaches ``min_pass_rate``.
    Falls back to exhaustive search when further sort orders would cost more than comparing all blocks.
    """
    points = vectors.selectExpr(
        "sample_id",
        "transform(entries.taxon, t -> xxhash64(t)) AS taxa",
        "entries.weight",
    )
    points, (num_points,) = checkpoint_with_aggregates(points, "count(*)")
    audit_samples = points.orderBy(F.xxhash64("sample_id")).limit(audit_size)

    def checkpoint_top_k(candidates: DataFrame) -> DataFrame:
        return checkpointed(_best(candidates, k))

    def find_exact_neighbours(queries: DataFrame, num_queries: int) -> DataFrame:
        block_counts = (
            max(ceil(size / block_size), 1) for size in (num_queries, num_points)
        )
        return checkpoint_top_k(_search_exhaustively(queries, points, *block_counts, k))

    orders = range(_INITIAL_SORT_ORDERS)
    ground_truth, neighbours = run_concurrently(
        vectors.sparkSession,
        partial(find_exact_neighbours, audit_samples, audit_size),
        lambda: checkpoint_top_k(_search_sorted_blocks(points, orders, block_size, k)),
    )
    while _compute_audit_pass_rate(neighbours, ground_truth) < min_pass_rate:
        orders = range(orders.stop, 2 * orders.stop)
        if len(orders) * block_size >= num_points:
            return find_exact_neighbours(points, num_points)
        neighbours = checkpoint_top_k(
            neighbours.drop("place").union(
                _search_sorted_blocks(points, orders, block_size, k)
            )
        )
    return neighbours


def _best(candidates: DataFrame, k: int) -> DataFrame:
    pairs = summarise(
        candidates, ["sample_id", "neighbour_id"], "max(similarity) AS similarity"
    )
    rank_expr = "row_number() OVER (PARTITION BY sample_id ORDER BY similarity DESC, neighbour_id)"
    ranked = pairs.selectExpr(
        "sample_id", f"{rank_expr} AS place", "neighbour_id", "similarity"
    )
    return ranked.filter(f"place <= {k}")


def _compute_audit_pass_rate(neighbours: DataFrame, ground_truth: DataFrame) -> float:
    approx_sums, exact_sums = (
        summarise(df, ["sample_id"], "sum(similarity)")
        for df in (neighbours, ground_truth)
    )
    joined = exact_sums.toDF("sample_id", "possible").join(
        approx_sums.toDF("sample_id", "reached"), "sample_id", "left"
    )
    return joined.selectExpr(
        f"coalesce(avg(int(coalesce(reached, 0) >= {MIN_SIMILARITY_RATIO} * possible)), 1)"
    ).first()[0]


def _search_sorted_blocks(
    points: DataFrame, orders: range, block_size: int, k: int
) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            remaining = pa.concat_batches([*pending, batch])
            while len(remaining) >= 2 * block_size:
                yield _find_top_k_neighbours(
                    remaining[:block_size], remaining[:block_size], k
                )
                remaining = remaining[block_size:]
            pending = [remaining]
        yield from (
            _find_top_k_neighbours(remaining, remaining, k) for remaining in pending
        )

    hashed = points.mapInArrow(
        partial(_add_weighted_minhashes, orders=orders),
        f"{points.schema.toDDL()}, tree int, draws binary",
    )
    sort_keys = ["tree", "draws", F.xxhash64("tree", "sample_id")]
    return (
        checkpointed(hashed)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(search_partition, _NEIGHBOURS_SCHEMA)
    )


def _add_weighted_minhashes(
    batches: Iterator[pa.RecordBatch], orders: range
) -> Iterator[pa.RecordBatch]:
    """Add a MinHash signature per sort order from abundance-weighted exponential draws, with seeds shared by all samples."""
    for batch in filter(len, batches):
        taxa = batch["taxa"].flatten().to_numpy().view(np.uint64)
        abundances = batch["weight"].flatten().to_numpy() ** 2
        sizes = pc.list_value_length(batch["taxa"]).to_numpy()
        offsets = np.cumsum(sizes) - sizes
        for order in orders:
            signatures = np.empty((len(batch), _NUM_MINHASHES), np.uint16)
            for hash_index, seed in enumerate(
                hash64(
                    np.arange(_NUM_MINHASHES, dtype=np.uint64) + order * _NUM_MINHASHES
                )
            ):
                hashes = hash64(taxa ^ seed)
                exp_draws = -np.log((hashes + 1.0) / 2.0**64) / abundances
                is_min = exp_draws == np.repeat(
                    np.minimum.reduceat(exp_draws, offsets), sizes
                )
                signatures[:, hash_index] = np.maximum.reduceat(
                    hashes * is_min, offsets
                )
            yield append_columns(
                batch,
                tree=np.full(len(batch), order, np.int32),
                draws=rows_as_binary(signatures),
            )


def _search_exhaustively(
    queries: DataFrame,
    points: DataFrame,
    num_query_blocks: int,
    num_point_blocks: int,
    k: int,
) -> DataFrame:
    """Run a brute-force search, comparing every block of ``queries`` with every block of ``points``."""
    query_blocks = add_columns(
        queries,
        row=f"int(pmod(xxhash64(sample_id), {num_query_blocks}))",
        col=f"explode(sequence(0, {num_point_blocks - 1}))",
    )
    point_blocks = add_columns(
        points,
        row=f"explode(sequence(0, {num_query_blocks - 1}))",
        col=f"int(pmod(xxhash64(sample_id), {num_point_blocks}))",
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        (batch,) = tile.combine_chunks().to_batches()
        is_query = batch["asks"]
        return pa.table(
            _find_top_k_neighbours(
                batch.filter(is_query), batch.filter(pc.invert(is_query)), k
            )
        )

    tiles = add_columns(query_blocks, asks="true").union(
        add_columns(point_blocks, asks="false")
    )
    return (
        repartition_by_keys(tiles, "row", "col")
        .groupBy("row", "col")
        .applyInArrow(search_tile, _NEIGHBOURS_SCHEMA)
    )


def _find_top_k_neighbours(
    queries: pa.RecordBatch, candidates: pa.RecordBatch, k: int
) -> pa.RecordBatch:
    """Return up to ``k`` of the most similar ``candidates`` for each query, excluding self-matches."""
    candidates = candidates.take(
        pc.index_in(candidates["sample_id"].unique(), candidates["sample_id"])
    )
    shared_taxa = np.intersect1d(
        *(batch["taxa"].flatten().to_numpy() for batch in (queries, candidates))
    )
    similarity = (
        _build_weight_matrix(queries, shared_taxa)
        @ _build_weight_matrix(candidates, shared_taxa).T
    )
    self_indices = (
        pc.index_in(queries["sample_id"], candidates["sample_id"])
        .fill_null(-1)
        .to_numpy()
    )
    similarity[self_indices >= 0, self_indices[self_indices >= 0]] = 0
    top_k_indices = np.argsort(-similarity, axis=1)[:, :k]
    rows, ranks = np.nonzero(np.take_along_axis(similarity, top_k_indices, axis=1))
    columns = top_k_indices[rows, ranks]
    return pa.record_batch(
        {
            "sample_id": queries["sample_id"].take(rows),
            "neighbour_id": candidates["sample_id"].take(columns),
            "similarity": similarity[rows, columns],
        }
    )


def _build_weight_matrix(points: pa.RecordBatch, taxa: np.ndarray) -> np.ndarray:
    """Build a dense weight matrix with one row per point and one column per taxon. ``taxa`` must be sorted."""
    point_taxa, weights = (
        points[name].flatten().to_numpy() for name in ("taxa", "weight")
    )
    rows = np.repeat(np.arange(len(points)), pc.list_value_length(points["taxa"]))
    mask = np.isin(point_taxa, taxa)
    matrix = np.zeros((len(points), len(taxa)))
    matrix[rows[mask], np.searchsorted(taxa, point_taxa[mask])] = weights[mask]
    return matrix
