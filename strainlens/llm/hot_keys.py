"""Skew-aware joins of rows to per-key summaries, where a hot key may account for a large share of the rows.

If the measured size of the summaries is small enough, they are broadcast to avoid shuffling the rows. Otherwise
both sides are shuffled: keys with more than one partition's share of the rows are salted, and their summaries are
replicated once per salt value.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strainlens.operators.relational import (
    add_columns,
    fits_broadcast,
    disable_broadcast,
    summarise,
    total_bytes_expr,
)
from strainlens.workspace import checkpoint_with_aggregates, staged, get_partition_count

# The aggregate that every summary must include.
GROUP_ROWS = "count(*) AS group_rows"


def skew_join_summaries(
    df: DataFrame,
    summaries: DataFrame,
    join_keys: Sequence[str],
    salt: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``summaries``, which has one row per join key with that key's row count in ``group_rows``.

    ``salt`` is a column that varies within a group, such as an id. ``group_rows`` is only used to plan the join
    and is dropped. Keys without a summary are assumed to be rare, except for null keys.
    """
    staged_summaries, stats = checkpoint_with_aggregates(
        summaries,
        total_bytes_expr(summaries),
        "coalesce(sum(group_rows), 0)",
        save=staged,
    )
    return skew_join_with_stats(df, staged_summaries, join_keys, salt, how, *stats)


def skew_join(
    df: DataFrame, other: DataFrame, join_keys: Sequence[str], salt: str
) -> DataFrame:
    """Inner join to ``other``, which has no row counts and may have duplicate keys. Salting is based on output size."""
    df = staged(df)
    with_counts = other.join(
        disable_broadcast(summarise(df, join_keys, GROUP_ROWS)), list(join_keys)
    )
    return skew_join_summaries(df, with_counts, join_keys, salt)


def skew_join_with_stats(
    df: DataFrame,
    summaries: DataFrame,
    join_keys: Sequence[str],
    salt: str,
    how: str,
    summary_bytes: int,
    total_rows: int,
) -> DataFrame:
    """Like ``skew_join_summaries``, for materialised summaries whose size and total ``group_rows`` are known."""
    if fits_broadcast(df.sparkSession, summary_bytes):
        return df.join(F.broadcast(summaries.drop("group_rows")), list(join_keys), how)
    rows_per_partition = max(ceil(total_rows / get_partition_count(df.sparkSession)), 1)
    key_hash = f"xxhash64({', '.join(join_keys)})"
    # Safe to broadcast: there are fewer hot keys than partitions, and each needs only a hash and a salt count.
    skewed_groups = summaries.filter(f"group_rows > {rows_per_partition}")
    hot_keys = summarise(
        skewed_groups,
        [f"{key_hash} AS key_hash"],
        f"ceil(sum(group_rows) / {rows_per_partition}) AS lanes",
    )

    def add_salt(side: DataFrame, salt_expr: str) -> DataFrame:
        with_salt_counts = (
            add_columns(side, key_hash=key_hash)
            .join(F.broadcast(hot_keys), "key_hash", "left")
            .fillna({"lanes": 1})
        )
        return add_columns(with_salt_counts, lane=salt_expr).drop(
            "key_hash", "lanes", "group_rows"
        )

    has_null_key = " OR ".join(f"{key} IS NULL" for key in join_keys)
    salted = add_salt(
        df, f"if({has_null_key}, xxhash64({salt}), pmod(xxhash64({salt}), lanes))"
    )
    replicated = add_salt(summaries, "explode(sequence(0L, lanes - 1))")
    return salted.join(disable_broadcast(replicated), [*join_keys, "lane"], how).drop(
        "lane"
    )
