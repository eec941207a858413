"""Shard documents along a Hilbert curve over metadata columns, so a filter on any of them can prune files.

Each column is quantised by its exact quantiles, which keeps a skewed column from concentrating in a few cells.
Ties on the curve are broken by ``doc_id``, so even a cell holding most of the corpus is split evenly.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strainlens.llm.frames import quoted, stage_lookup_table, with_running_total
from strainlens.operators.relational import add_columns, summarise
from strainlens.workspace import (
    checkpoint_with_aggregates,
    run_concurrently,
    staged,
    get_partition_count,
)

DOCUMENT_BYTES = "coalesce(octet_length(text), 0) + 16L"

_BALANCE_WEIGHTS = {"rows": "1L", "bytes": "bytes"}
_SORT_KEY = ("curve", "doc_id")
_ADDED_COLUMNS = ("curve", "shard", "slot")


def write_shards(
    docs: DataFrame,
    path: str,
    dimensions: Sequence[str],
    num_shards: int,
    balance: str = "rows",
    bits: int = 8,
) -> None:
    """Write ``docs`` as Parquet in Hilbert order, with a manifest of per-file min/max values for each dimension.

    ``balance`` is "rows" (row counts differ by at most one) or "bytes" (sizes differ by at most the two largest
    documents). Documents are shuffled once, into partitions of equal byte size, because long documents cluster
    on the curve.

    Nulls sort first in each dimension. All rows are kept, including those with a null id. Rows with the same id
    and cell go to the same shard, which can unbalance it by that many rows. Input columns named curve, shard or
    slot are prefixed with ``input_``.
    """
    if not 0 < len(dimensions) * bits < 64:
        raise ValueError("A curve position must have between 1 and 63 bits")
    spark = docs.sparkSession
    axes = [f"axis_{i}" for i in range(len(dimensions))]
    output_names = {
        name: _unique_column_name(name, docs.columns) for name in docs.columns
    }
    axis_exprs = [
        f"{quoted(name)} AS {axis}" for name, axis in zip(dimensions, axes, strict=True)
    ]
    rows = docs.selectExpr(
        "struct(*) AS document", "doc_id", f"{DOCUMENT_BYTES} AS bytes", *axis_exprs
    )
    metadata, (row_count,) = checkpoint_with_aggregates(
        rows.drop("document"), "count(*)", save=staged
    )
    axis_boundaries = run_concurrently(
        spark,
        *(
            partial(_compute_range_boundaries, metadata, [axis], "1L", 1 << bits)
            for axis in axes
        ),
    )

    @F.arrow_udf("bigint")
    def hilbert_index_udf(*columns: pa.Array) -> pa.Array:
        cells = [
            _assign_range_partitions([column], boundaries)
            for column, boundaries in zip(columns, axis_boundaries, strict=True)
        ]
        return pa.array(hilbert_index(np.stack(cells), bits))

    positions = staged(
        metadata.select(hilbert_index_udf(*axes).alias("curve"), "doc_id", "bytes")
    )
    num_partitions = get_partition_count(spark)
    shard_id, partition_id = run_concurrently(
        spark,
        partial(_weighted_bucket_id, positions, _BALANCE_WEIGHTS[balance], num_shards),
        partial(_weighted_bucket_id, positions, "bytes", num_partitions),
    )
    indexed = rows.select(
        "document", "doc_id", hilbert_index_udf(*axes).alias("curve")
    ).withColumn("task", partition_id)
    sharded = (
        indexed.repartitionById(num_partitions, "task")
        .withColumn("shard", shard_id)
        .sortWithinPartitions("shard", *_SORT_KEY)
    )
    output_exprs = [
        f"document.{quoted(name)} AS {quoted(output_name)}"
        for name, output_name in output_names.items()
    ]
    output = sharded.selectExpr(*output_exprs, "curve", "shard")
    if row_count:
        output.write.partitionBy("shard").parquet(f"{path}/documents")
    else:
        output.drop("shard").write.parquet(f"{path}/documents/shard=0")
    _build_manifest(
        spark, path, [output_names[name] for name in dimensions]
    ).write.parquet(f"{path}/manifest")


def find_matching_files(
    spark: SparkSession, path: str, ranges: Mapping[str, tuple[Any, Any]]
) -> DataFrame:
    """Return the manifest rows of files whose min/max values overlap the inclusive per-dimension ``ranges``."""
    files = spark.read.parquet(f"{path}/manifest")
    for name, (low, high) in ranges.items():
        files = files.filter(
            (files["highest"][name] >= low) & (files["lowest"][name] <= high)
        )
    return files


def read_shards(
    spark: SparkSession, path: str, ranges: Mapping[str, tuple[Any, Any]] | None = None
) -> DataFrame:
    """Read the documents within ``ranges``, with ``curve``, ``shard`` and ``slot`` (0-based position in the shard)."""
    files = find_matching_files(spark, path, ranges or {})
    base_path = f"{path}/documents"
    docs = spark.read.parquet(base_path)
    if ranges:
        file_paths = [
            f"{base_path}/shard={row.shard}/{row.file}"
            for row in files.select("shard", "file").collect()
        ]
        docs = (
            spark.read.option("basePath", base_path).parquet(*file_paths)
            if file_paths
            else docs.filter("false")
        )
        for name, (low, high) in ranges.items():
            docs = docs.filter(F.col(quoted(name)).between(low, high))
    rows = docs.selectExpr(
        "struct(*) AS document",
        "shard",
        "_metadata.file_name AS file",
        "_metadata.row_index",
    )
    with_offsets = rows.join(
        stage_lookup_table(files.select("shard", "file", "first_slot")),
        ["shard", "file"],
    )
    return with_offsets.selectExpr("document.*", "first_slot + row_index AS slot")


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute each cell's Hilbert index. ``cells`` has one row of ``bits``-bit coordinates per axis.

    Uses the transform from Skilling, "Programming the Hilbert curve" (2004): from the top bit down, each axis
    either inverts the first axis's low bits or swaps its own with them. The interleaved bits form a Gray code.
    """
    axes = cells.astype(np.int64)
    position = np.zeros(cells.shape[1], np.int64)
    for level in reversed(range(bits)):
        low_mask = (1 << level) - 1
        for axis in axes:
            bit = axis >> level & 1
            swap_mask = np.where(bit, 0, (axes[0] ^ axis) & low_mask)
            axis ^= swap_mask
            axes[0] ^= swap_mask | bit * low_mask
            position = position << 1 | (position & 1) ^ bit
    return position


def _weighted_bucket_id(positions: DataFrame, weight: str, runs: int) -> Column:
    """Return a column that assigns each document to one of ``runs`` equal-weight ranges of the curve."""
    boundaries = _compute_range_boundaries(positions, _SORT_KEY, weight, runs)

    @F.arrow_udf("int")
    def bucket_id_udf(curve: pa.Array, doc_id: pa.Array) -> pa.Array:
        return pa.array(
            _assign_range_partitions([curve, doc_id], boundaries), pa.int32()
        )

    return bucket_id_udf(*_SORT_KEY)


def _compute_range_boundaries(
    df: DataFrame, key: Sequence[str], weight: str, parts: int
) -> pa.Table:
    """Split ``key`` into ``parts`` equal-weight ranges and return the minimum key of each non-empty ``part``."""
    cumulative = with_running_total(
        summarise(df, key, f"sum({weight}) AS weight"), key, "weight"
    )
    part_expr = (
        f"(2 * before + weight) * CAST({parts} AS decimal(10)) DIV (2 * total) AS part"
    )
    return (
        summarise(cumulative, [part_expr], f"min(struct({', '.join(key)})) AS first")
        .select("first.*", "part")
        .toArrow()
    )


def _assign_range_partitions(
    key: Sequence[pa.Array], boundaries: pa.Table
) -> np.ndarray:
    """Find each key's range partition by sorting the keys together with the partition boundaries."""
    lower_bounds = boundaries.drop_columns("part")
    combined = pa.concat_tables(
        [lower_bounds, pa.table(list(key), lower_bounds.column_names)],
        promote_options="permissive",
    )
    order = pc.sort_indices(
        combined,
        [(name, "ascending") for name in combined.column_names],
        null_placement="at_start",
    )
    is_boundary = order.to_numpy() < len(boundaries)
    partition_ids = np.empty(len(combined), np.int64)
    partition_ids[order] = np.append(
        0, boundaries["part"].take(order.filter(is_boundary))
    )[np.cumsum(is_boundary)]
    return partition_ids[len(boundaries) :]


def _build_manifest(
    spark: SparkSession, path: str, dimensions: Sequence[str]
) -> DataFrame:
    docs = spark.read.parquet(f"{path}/documents").selectExpr(
        "struct(*) AS document", "_metadata.file_name"
    )

    def dimension_aggs_sql(agg_func: str) -> str:
        return ", ".join(
            f"{agg_func}(document.{name}) AS {name}" for name in map(quoted, dimensions)
        )

    file_stats = summarise(
        docs,
        ["document.shard AS shard", "file_name AS file"],
        "count(*) AS documents",
        "min(struct(document.curve, document.doc_id)) AS first",
        f"struct({dimension_aggs_sql('min')}) AS lowest",
        f"struct({dimension_aggs_sql('max')}) AS highest",
    )
    offset_expr = (
        "sum(documents) OVER (PARTITION BY shard ORDER BY first, file) - documents"
    )
    return add_columns(file_stats, first_slot=offset_expr).drop("first")


def _unique_column_name(name: str, columns: Sequence[str]) -> str:
    if name.lower() not in _ADDED_COLUMNS:
        return name
    while name.lower() in map(str.lower, columns):
        name = f"input_{name}"
    return name
