"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame

from strainlens.operators.ordering import sort_with_slots
from strainlens.operators.relational import (
    add_columns,
    broadcast_if_small,
    summarise,
    total_bytes_expr,
)
from strainlens.workspace import checkpoint_with_aggregates, staged

VALID_TEXT = "make_valid_utf8(coalesce(string(text), ''))"

_MIN_CHUNK_BYTES = 1 << 20


def select_texts_with_id(docs: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select ``doc_id``, a non-null ``text`` and ``extra_exprs`` from the rows with a non-null id."""
    return docs.filter("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id", f"{VALID_TEXT} AS text", *extra_exprs
    )


def quoted(name: str) -> str:
    """Quote and escape a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def assign_chunks(
    texts: DataFrame, chunk_bytes: int, min_chunks: int = 16
) -> tuple[DataFrame, int]:
    """Hash each document id to a ``chunk`` of about ``chunk_bytes``; return the DataFrame and the chunk count.

    A small corpus is split into up to ``min_chunks`` smaller chunks so that it is still processed in parallel.
    """
    total_bytes = texts.selectExpr(
        "coalesce(sum(octet_length(text) + 16L), 1)"
    ).first()[0]
    num_chunks = max(
        ceil(total_bytes / chunk_bytes),
        min(min_chunks, ceil(total_bytes / _MIN_CHUNK_BYTES)),
    )
    return (
        add_columns(texts, chunk=f"int(pmod(xxhash64(doc_id), {num_chunks}))"),
        num_chunks,
    )


def stage_lookup_table(df: DataFrame) -> DataFrame:
    """Materialise ``df`` and measure its size, so that joins broadcast it if it is small and shuffle it otherwise."""
    staged_df, (total_bytes,) = checkpoint_with_aggregates(
        df, total_bytes_expr(df), save=staged
    )
    return broadcast_if_small(staged_df, total_bytes)


def with_running_total(
    df: DataFrame, order_by: Sequence[str], weight: str
) -> DataFrame:
    """Add ``before``, the sum of ``weight`` over preceding rows in ``order_by``, and ``total``, the sum over all rows.

    Running sums are computed within range partitions, so the global window sees only one subtotal per partition.
    """
    sorted_df = staged(
        add_columns(sort_with_slots(df, order_by), stretch="spark_partition_id()")
    )
    partition_offsets = summarise(
        sorted_df, ["stretch"], f"sum({weight}) AS weight"
    ).selectExpr(
        "stretch",
        "sum(weight) OVER (ORDER BY stretch) - weight AS base",
        "sum(weight) OVER () AS total",
    )
    local_sum_expr = (
        f"sum({weight}) OVER (PARTITION BY stretch ORDER BY slot) - {weight}"
    )
    return sorted_df.join(partition_offsets, "stretch").selectExpr(
        *df.columns, f"base + {local_sum_expr} AS before", "total"
    )
