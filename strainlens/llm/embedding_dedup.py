"""Near-duplicate vector detection using p-stable locality-sensitive hashing (LSH) and exact cosine similarity.

For unit vectors, high cosine similarity means a small Euclidean distance, so similar pairs tend to collide in at
least one of many hash tables. Candidates are generated from sketches of a few machine words. Only vectors with a
candidate are fetched for exact verification, and each pair is counted in the first table where it collides. Pairs
are never materialised as rows: each task emits per-vector link counts and enough edges to preserve connectivity.

Dense clusters of nearly identical vectors skip pairwise comparison. Vectors within half the threshold angle of the
same pivot are all linked to each other, so the links in such a clique are derived from its size.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise
from math import sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from strainlens.functions.batches import append_columns
from strainlens.llm.arrays import rebatch_by_group
from strainlens.llm.components import find_connected_components, label_local_components
from strainlens.llm.frames import stage_lookup_table
from strainlens.llm.hot_keys import GROUP_ROWS, skew_join_summaries
from strainlens.llm.stable_hashing import REGION_SIZE, StableHashing
from strainlens.operators.relational import add_columns, summarise, union_all
from strainlens.workspace import repartition_by_keys, staged

_TILE_KEYS = ["tile", "family"]
_FAMILIES_PER_SHUFFLE = 64
_FAMILIES_FOR_CLIQUES = 8

# Dense clusters are detected in a sample of this many vectors per block. It affects the plan, not the search results.
_SAMPLED_PER_BLOCK = 128
_SMALLEST_SAMPLED_CROWD = 3


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    miss_rate: float = 1e-3,
    block_size: int = 1024,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` (the smallest id in the connected component) and ``kept`` per ``vec_id``.

    Two ``embedding`` values are linked if their double-precision cosine similarity is at least ``min_cosine``. For
    any input size, a pair exactly at the threshold is missed with probability ``miss_rate``, and closer pairs far
    less often. Identical vectors are searched once, and buckets larger than ``block_size`` are split, never truncated.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links. Vectors of different
    dimensions are never linked. Rows with a null id are dropped, and the maximum vector is used for duplicate ids.
    Other columns are ignored. ``vectors`` is scanned several times rather than materialised.
    """
    rows, num_vectors = _deduplicate_by_id(vectors)
    hashing = StableHashing.sized_for(num_vectors, min_cosine, miss_rate)
    sketches = staged(_compute_sketches(rows, hashing))
    dedup_keys = ["digest", "dimensions", *_sketch_column_names(hashing)]
    valid_sketches = sketches.filter("dimensions > 0")
    embeddings = rows.toDF("original", "embedding")
    representatives = staged(
        summarise(
            valid_sketches, dedup_keys, "min(vec_id) AS original", "count(*) AS copies"
        )
    )
    sample_step = max(block_size // _SAMPLED_PER_BLOCK, 1)
    hashed = representatives.join(
        _find_clique_members(
            representatives, embeddings, hashing, min_cosine, sample_step
        ),
        "original",
        "left",
    )

    def find_links(families: range) -> DataFrame:
        candidates = stage_lookup_table(
            _with_candidates(
                _assign_tiles(hashed, hashing, families, block_size, sample_step),
                hashing,
            )
        )
        return staged(
            _compare(embeddings.join(candidates, "original"), hashing, min_cosine)
        )

    all_families = range(hashing.families)
    links = union_all(
        find_links(all_families[start:][:_FAMILIES_PER_SHUFFLE])
        for start in all_families[::_FAMILIES_PER_SHUFFLE]
    )
    labelled = _assign_components(
        add_columns(hashed, clique="coalesce(pivot, original)"), links
    )
    result_cols = ["n_links", "component_id"]
    unique = labelled.filter("copies = 1").selectExpr(
        "original AS vec_id", *result_cols
    )
    duplicate_groups = labelled.filter("copies > 1").selectExpr(
        *dedup_keys, "copies AS group_rows", *result_cols
    )
    duplicates = skew_join_summaries(
        valid_sketches, duplicate_groups, dedup_keys, "vec_id"
    ).select("vec_id", *result_cols)
    invalid = sketches.filter("dimensions = 0").selectExpr("vec_id", "0L", "vec_id")
    return add_columns(
        unique.union(duplicates).union(invalid), kept="vec_id = component_id"
    )


def _deduplicate_by_id(vectors: DataFrame) -> tuple[DataFrame, int]:
    """Return one non-null ``embedding`` per ``vec_id``, and the id count. Vectors are shuffled only if ids repeat."""
    element_type = (
        "float" if dict(vectors.dtypes)["embedding"] == "array<float>" else "double"
    )
    rows = vectors.filter("vec_id IS NOT NULL").selectExpr(
        "bigint(vec_id) AS vec_id",
        f"coalesce(CAST(embedding AS array<{element_type}>), array()) AS embedding",
    )
    num_rows, num_ids = rows.selectExpr("count(*)", "count(DISTINCT vec_id)").first()
    return (
        rows
        if num_rows == num_ids
        else staged(summarise(rows, ["vec_id"], "max(embedding) AS embedding"))
    ), num_ids


def _sketch_column_names(hashing: StableHashing) -> list[str]:
    return [f"word_{i}" for i in range(hashing.words)]


def _to_matrix(embeddings: pa.Array) -> np.ndarray:
    """Convert one or more equal-length vectors to a matrix. Null elements become NaN."""
    values = embeddings.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(embeddings), len(values) // len(embeddings))


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    """L2-normalise each row, rescaling first so that the squared values do not overflow."""
    rows = np.ldexp(rows, -np.frexp(np.abs(rows).max(1, keepdims=True, initial=0))[1])
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _split_by_dimension(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = pc.list_value_length(batch["embedding"]).to_numpy()
        yield from (batch.filter(lengths == length) for length in np.unique(lengths))


def _compute_sketches(rows: DataFrame, hashing: StableHashing) -> DataFrame:
    """Compute each vector's sketch, a ``digest`` to resolve sketch collisions, and ``dimensions`` (0 if invalid)."""
    sketch_cols = _sketch_column_names(hashing)

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_by_dimension(batches):
            matrix = _to_matrix(batch["embedding"])
            words = np.zeros((len(sketch_cols), len(batch)), np.int64)
            is_valid = np.isfinite(matrix).all(1) & matrix.any(1)
            words[:, is_valid] = (
                hashing.sketches(_normalise_rows(matrix[is_valid])).view(np.int64).T
            )
            columns = dict(zip(sketch_cols, words, strict=True))
            yield append_columns(
                batch.drop_columns("embedding"),
                dimensions=is_valid * matrix.shape[1],
                **columns,
            )

    schema = ", ".join(
        f"{name} bigint" for name in ("vec_id", "digest", "dimensions", *sketch_cols)
    )
    return add_columns(rows, digest="xxhash64(embedding)").mapInArrow(
        sketch_batches, schema
    )


def _assign_buckets(
    representatives: DataFrame,
    hashing: StableHashing,
    families: range,
    sample_step: int = 1,
) -> DataFrame:
    """Emit a row per ``family`` with the ``region`` and first-table ``bucket``, for one in ``sample_step`` vectors."""

    def to_array_literal(mask: np.ndarray) -> str:
        return f"array({', '.join(f'{word}L' for word in mask.view(np.int64))})"

    def masked_sketch_expr(mask_col: str) -> str:
        return ", ".join(
            f"{word} & {mask_col}[{i}]"
            for i, word in enumerate(_sketch_column_names(hashing))
        )

    region_masks = hashing.shared_masks
    bucket_masks = hashing.own_masks[:, 0]
    mask_structs = (
        f"struct({family}, {to_array_literal(region_masks[family])}, {to_array_literal(bucket_masks[family])})"
        for family in families
    )
    sampled = representatives.filter(f"pmod(xxhash64(original), {sample_step}) = 0")
    entries = sampled.selectExpr(
        "*", f"inline(array({', '.join(mask_structs)})) AS (family, shared, own)"
    )
    entries = add_columns(
        entries, region=f"xxhash64(family, dimensions, {masked_sketch_expr('shared')})"
    )
    return add_columns(
        entries, bucket=f"xxhash64(region, {masked_sketch_expr('own')})"
    ).drop("shared", "own")


def _find_clique_members(
    representatives: DataFrame,
    embeddings: DataFrame,
    hashing: StableHashing,
    min_cosine: float,
    sample_step: int,
) -> DataFrame:
    """Return each ``original`` within half the threshold angle of the ``pivot`` of one of its dense buckets.

    Pivots are chosen by the minimum hash of the vector id, so a cluster's buckets usually select the same pivot.
    """
    half_angle_cosine = sqrt((1 + min_cosine) / 2) + 1e-12
    sketch_cols = _sketch_column_names(hashing)

    def filter_near_pivot(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _split_by_dimension(batches):
            unit_vectors, pivot_vectors = (
                _normalise_rows(_to_matrix(batch[name]))
                for name in ("embedding", "centre")
            )
            yield batch.select(["original", "pivot"]).filter(
                (unit_vectors * pivot_vectors).sum(1) >= half_angle_cosine
            )

    families = range(hashing.families)[:_FAMILIES_FOR_CLIQUES]
    dense_buckets = summarise(
        _assign_buckets(representatives, hashing, families, sample_step),
        ["bucket"],
        f"count(*) * {sample_step} AS group_rows",
        *(
            f"min_by({name}, xxhash64(original)) AS drawn_{name}"
            for name in ("original", *sketch_cols)
        ),
    ).filter(f"group_rows >= {_SMALLEST_SAMPLED_CROWD * sample_step}")
    hamming_expr = " + ".join(
        f"bit_count({name} ^ drawn_{name})" for name in sketch_cols
    )
    pivot_candidates = skew_join_summaries(
        _assign_buckets(representatives, hashing, families),
        dense_buckets,
        ["bucket"],
        "original",
    )
    pivot_candidates = pivot_candidates.filter(
        f"2 * ({hamming_expr}) <= {hashing.most_differences}"
    )
    pivots = stage_lookup_table(
        summarise(
            pivot_candidates,
            ["original"],
            "min_by(drawn_original, xxhash64(drawn_original)) AS pivot",
        )
    )
    pivot_counts = stage_lookup_table(summarise(pivots, ["pivot"], GROUP_ROWS))
    pivot_embeddings = embeddings.toDF("pivot", "centre").join(pivot_counts, "pivot")
    pairs = skew_join_summaries(
        embeddings.join(pivots, "original"), pivot_embeddings, ["pivot"], "original"
    )
    return stage_lookup_table(
        pairs.mapInArrow(filter_near_pivot, "original bigint, pivot bigint")
    )


def _plan_region_splits(
    sampled: DataFrame, block_size: int, sample_step: int
) -> DataFrame:
    """Return block counts for the regions that need splitting because of their size or their buckets' pair counts.

    A region's ``crowd`` is its largest clique exceeding half a block. It gets dedicated blocks that are never
    compared with each other.
    """
    bucket_stats = add_columns(
        summarise(
            sampled, ["region", "bucket", "pivot"], f"count(*) * {sample_step} AS size"
        ).repartition("region"),
        partners=f"sum(size) OVER (PARTITION BY region, bucket) - if(pivot IS NULL, {sample_step}, size)",
        in_clique="if(pivot IS NULL, 0, sum(size) OVER (PARTITION BY region, pivot))",
    )
    large_clique_rows = f"if(2 * in_clique > {block_size}, in_clique, 0)"
    pairs_in_large_buckets = (
        f"sum(if(8 * partners > {block_size}, double(size) * partners, 0))"
    )
    regions = summarise(
        bucket_stats,
        ["region"],
        f"max_by(pivot, nullif({large_clique_rows}, 0)) AS crowd",
        f"max({large_clique_rows}) AS crowd_rows",
        f"greatest(ceil(sqrt({pairs_in_large_buckets}) / {block_size}), 1) AS cuts",
        "sum(size) AS group_rows",
    )
    remaining_rows = "(group_rows - crowd_rows)"
    clique_blocks = f"greatest(ceil(crowd_rows / greatest({remaining_rows} / open_blocks, {block_size})), cuts)"
    regions = add_columns(
        regions,
        open_blocks=f"int(greatest(ceil({remaining_rows} / {4 * REGION_SIZE}), cuts))",
    )
    regions = add_columns(
        regions, crowd_blocks=f"int(if(crowd_rows > 0, {clique_blocks}, 0))"
    )
    return regions.filter("open_blocks > 1 OR crowd_blocks > 0").drop(
        "crowd_rows", "cuts"
    )


def _assign_tiles(
    hashed: DataFrame,
    hashing: StableHashing,
    families: range,
    block_size: int,
    sample_step: int,
) -> DataFrame:
    """Emit a row for each sketch, family and ``tile`` it belongs to. A tile is a pair of blocks within a region.

    Regions that consist entirely of one large clique are skipped.
    """
    entries = _assign_buckets(hashed, hashing, families)
    split_plan = _plan_region_splits(
        _assign_buckets(hashed, hashing, families, sample_step), block_size, sample_step
    )
    with_block_counts = skew_join_summaries(
        entries, split_plan, ["region"], "original", "left"
    )
    with_block_counts = with_block_counts.fillna({"open_blocks": 1, "crowd_blocks": 0})
    clique_regions = summarise(
        with_block_counts.filter("crowd_blocks > 0"),
        ["region"],
        GROUP_ROWS,
        "every(pivot <=> crowd) AS is_alone",
    )
    entries_to_compare = skew_join_summaries(
        with_block_counts, clique_regions, ["region"], "original", "left"
    ).filter("is_alone IS NOT TRUE")
    salt_expr = "xxhash64(original, family)"
    block_pairs = add_columns(
        entries_to_compare,
        block=f"int(if(pivot = crowd, open_blocks + pmod({salt_expr}, crowd_blocks), pmod({salt_expr}, open_blocks)))",
        partner="explode(sequence(0, open_blocks + if(pivot = crowd, 0, crowd_blocks) - 1))",
    )
    return block_pairs.selectExpr(
        "xxhash64(region, least(block, partner), greatest(block, partner)) AS tile",
        "family",
        "tinyint(sign(block - partner)) AS side",
        "pivot",
        "copies",
        "original",
        *_sketch_column_names(hashing),
    )


def _map_tiles(
    tiles: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in rebatch_by_group(batches, _TILE_KEYS):
            if results := [
                func(batch[start:end])
                for start, end in pairwise(offsets.tolist())
                if end - start > 1
            ]:
                yield pa.concat_batches(results)

    return (
        repartition_by_keys(tiles, *_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS)
        .mapInArrow(apply, schema)
    )


def _iter_candidate_pairs(
    tile: pa.RecordBatch, hashing: StableHashing
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    sketches = np.column_stack(
        [tile[name].to_numpy() for name in _sketch_column_names(hashing)]
    ).view(np.uint64)
    cliques = pc.coalesce(tile["pivot"], tile["original"]).to_numpy()
    return hashing.candidates(
        sketches, cliques, tile["side"].to_numpy(), tile["family"][0].as_py()
    )


def _with_candidates(tiles: DataFrame, hashing: StableHashing) -> DataFrame:
    """Keep only the rows that belong to a candidate pair in their tile."""

    def filter_candidates(tile: pa.RecordBatch) -> pa.RecordBatch:
        has_candidate = np.zeros(len(tile), bool)
        for left, right in _iter_candidate_pairs(tile, hashing):
            has_candidate[left] = has_candidate[right] = True
        return tile.filter(has_candidate)

    return _map_tiles(tiles, filter_candidates, tiles.schema.toDDL())


def _compare(tiles: DataFrame, hashing: StableHashing, min_cosine: float) -> DataFrame:
    """Return the number of new ``links`` and the local component ``root`` for each linked ``node`` in each tile."""

    def verify_pairs(tile: pa.RecordBatch) -> pa.RecordBatch:
        unit_vectors = _normalise_rows(_to_matrix(tile["embedding"]))
        ids = tile["original"]
        copy_counts = tile["copies"].to_numpy()
        link_counts = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        for left, right in _iter_candidate_pairs(tile, hashing):
            is_link = (
                np.einsum("ij,ij->i", unit_vectors[left], unit_vectors[right])
                >= min_cosine
            )
            left, right = left[is_link], right[is_link]
            np.add.at(
                link_counts, np.append(left, right), copy_counts[np.append(right, left)]
            )
            roots = label_local_components(len(tile), roots[left], roots[right])[roots]
        return pa.record_batch(
            {"node": ids, "root": ids.take(roots), "links": link_counts}
        ).filter(link_counts > 0)

    return _map_tiles(tiles, verify_pairs, "node bigint, root bigint, links bigint")


def _assign_components(hashed: DataFrame, found: DataFrame) -> DataFrame:
    """Add ``n_links`` and ``component_id`` from the verified links in ``found`` and those within each ``clique``."""
    degrees = summarise(found, ["node AS original"], "sum(links) AS links")
    clique_members = hashed.filter("pivot IS NOT NULL OR copies > 1")
    clique_sizes = summarise(
        clique_members, ["clique"], "sum(copies) - 1 AS fellows", GROUP_ROWS
    ).filter("fellows > 0")
    roots = find_connected_components(
        found.select("node", "root").union(clique_members.select("original", "clique"))
    )
    with_degrees = skew_join_summaries(
        hashed, clique_sizes, ["clique"], "original", "left"
    ).join(degrees, "original", "left")
    return add_columns(
        with_degrees.join(roots.toDF("original", "root"), "original", "left"),
        n_links="coalesce(links, 0) + coalesce(fellows, 0)",
        component_id="coalesce(root, original)",
    )
