"""DataFrame helpers for common relational operations."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from strainlens.functions.numbers import array_sum
from strainlens.workspace import checkpoint_with_aggregates

# Config key and default value for the broadcast threshold, in measured bytes.
BROADCAST_SETTING = "spark.strainlens.broadcastBytes"
_BROADCAST_BYTES = 64 << 20

_WORD_BYTES = 8


def summarise(df: DataFrame, keys: Sequence[str], *aggregates: str) -> DataFrame:
    """Group by ``keys`` and compute ``aggregates``, all given as SQL expressions."""
    return df.groupBy(*map(F.expr, keys)).agg(*map(F.expr, aggregates))


def add_columns(df: DataFrame, **columns: str) -> DataFrame:
    """Add or replace columns given as SQL expressions."""
    return df.withColumns(
        {name: F.expr(expression) for name, expression in columns.items()}
    )


def add_columns_without_inlining(df: DataFrame, **columns: str) -> DataFrame:
    """Add expensive columns through a generator so that downstream filters cannot inline and recompute them."""
    fields = ", ".join(
        f"{expression} AS {name}" for name, expression in columns.items()
    )
    return df.selectExpr("*", f"inline(array(struct({fields})))")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null key before a shuffle shared by two branches of a query plan.

    A downstream join would add this filter to only one branch, and Spark only reuses identical exchanges.
    """
    return df.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))


def first_per_key(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return the first row per key when sorted ascending by ``order_by``.

    Uses an aggregation rather than a window, so each task reduces a hot key to one row before the shuffle.
    """
    return _pick_row_per_key(df, keys, "min_by", order_by)


def last_per_key(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return the last row per key when sorted ascending by ``order_by``; see ``first_per_key``."""
    return _pick_row_per_key(df, keys, "max_by", order_by)


def _pick_row_per_key(
    df: DataFrame, keys: Sequence[str], agg_func: str, order_by: Sequence[str]
) -> DataFrame:
    value_columns = ", ".join(f"`{name}`" for name in df.columns if name not in keys)
    selected = summarise(
        df,
        keys,
        f"{agg_func}(struct({value_columns}), struct({', '.join(order_by)})) AS picked",
    )
    return selected.selectExpr(
        *(name if name in keys else f"picked.`{name}`" for name in df.columns)
    )


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join regardless of size estimates. It can spill, and Spark can split its skewed partitions."""
    return df.hint("merge")


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether ``size_bytes`` is within the broadcast threshold."""
    return size_bytes <= int(spark.conf.get(BROADCAST_SETTING, str(_BROADCAST_BYTES)))


def broadcast_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Hint a broadcast join if ``df`` is within the broadcast threshold, and a sort-merge join otherwise."""
    return (
        F.broadcast(df)
        if fits_broadcast(df.sparkSession, size_bytes)
        else disable_broadcast(df)
    )


def total_bytes_expr(df: DataFrame) -> str:
    """Return an aggregate expression for the in-memory size of ``df`` in bytes, including strings and arrays."""
    field_bytes = " + ".join(
        _value_bytes_expr(f"`{field.name}`", field.dataType) for field in df.schema
    )
    return f"coalesce(sum({_WORD_BYTES}L + {field_bytes}), 0)"


def _value_bytes_expr(value: str, data_type: DataType) -> str:
    match data_type:
        case StringType() | BinaryType():
            size_expr = f"octet_length({value})"
        case StructType():
            size_expr = " + ".join(
                _value_bytes_expr(f"{value}.`{field.name}`", field.dataType)
                for field in data_type
            )
        case ArrayType():
            size_expr = array_sum(
                value, _value_bytes_expr("item", data_type.elementType)
            )
        case _:
            return str(_WORD_BYTES)
    return f"{_WORD_BYTES} + coalesce({size_expr}, 0)"


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Prepare a derived DataFrame for a join with a much larger one, broadcasting it if it is small enough.

    Spark's size estimates are unreliable after an explode or aggregation, so ``df`` is checkpointed and measured.
    """
    checkpointed_df, (size_bytes,) = checkpoint_with_aggregates(
        df, total_bytes_expr(df)
    )
    return broadcast_if_small(checkpointed_df, size_bytes)
