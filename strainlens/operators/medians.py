"""Exact medians for arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from strainlens.operators.relational import add_columns, summarise, drop_null_keys

# Log-scale buckets are about 0.1% wide, so values up to 10^15 fall into at most 36,000 buckets.
_LOG_BUCKET_EXPR = "signum(double(value)) * floor(log1p(abs(double(value))) * 1024)"


def compute_middle_values(
    df: DataFrame, keys: Sequence[str], value_expr: str
) -> DataFrame:
    """Return each group's non-null count (``size``) and its two middle values (``low`` and ``high``).

    Spark's ``median`` holds a group's distinct values in the memory of one task. This instead counts each
    distinct value, locates the median with a fine-grained histogram, and sorts only the one or two buckets
    that contain it. Values keep their type, so decimals stay exact. Keys must not be null.
    """
    partition_cols = ", ".join(keys)
    values = add_columns(
        df.selectExpr(*keys, f"{value_expr} AS value"), band=_LOG_BUCKET_EXPR
    )
    group_cols = [*keys, "band", "value"]
    value_counts = summarise(
        drop_null_keys(values, group_cols), group_cols, "count(*) AS copies"
    )
    histogram = summarise(
        value_counts, [*keys, "band"], "sum(copies) AS in_band"
    ).selectExpr(
        "*",
        f"sum(in_band) OVER (PARTITION BY {partition_cols} ORDER BY band) - in_band AS below",
        f"sum(in_band) OVER (PARTITION BY {partition_cols}) AS size",
    )
    median_buckets = histogram.filter(
        "2 * below <= size AND 2 * (below + in_band) >= size"
    )
    cumulative_counts = add_columns(
        value_counts.join(median_buckets, [*keys, "band"]),
        reached=f"below + sum(copies) OVER (PARTITION BY {partition_cols}, band ORDER BY value)",
    )
    return summarise(
        cumulative_counts,
        keys,
        "max(size) AS size",
        "min(value) FILTER (WHERE 2 * reached >= size) AS low",
        "min(value) FILTER (WHERE 2 * reached > size) AS high",
    )


def compute_medians(
    df: DataFrame, keys: Sequence[str], value_expr: str, output_col: str
) -> DataFrame:
    """Return the median of ``value_expr`` as a double in ``output_col``, for each group with a non-null value."""
    return compute_middle_values(df, keys, value_expr).selectExpr(
        *keys, f"(double(low) + double(high)) / 2 AS {output_col}"
    )
