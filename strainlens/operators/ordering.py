"""Row numbering for arbitrarily large groups.

``row_number()`` sorts a whole group in one task. Here rows are range-partitioned on the full sort
key, so a large group spans many tasks, and only one count per task and group goes through a window.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from strainlens.operators.relational import add_columns, summarise
from strainlens.workspace import checkpointed

# monotonically_increasing_id stores the row offset in the lower 33 bits and the partition id in the upper bits.
_PARTITION_OFFSET_BITS = 33


def sort_with_slots(df: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    """Sort by ``order_by``, which must have no ties, and add an increasing but non-consecutive ``slot`` id.

    Range boundaries are resampled on each action, so materialise the result before reusing it.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return sorted_df.selectExpr("*", "monotonically_increasing_id() AS slot")


def slots_to_row_numbers(
    df: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Convert the ``slot`` ids of a materialised DataFrame to 1-based row numbers within ``keys``, in ``output_col``."""
    with_partition_id = add_columns(
        df, stretch=f"shiftright(slot, {_PARTITION_OFFSET_BITS})"
    )
    partition_stats = summarise(
        with_partition_id,
        [*keys, "stretch"],
        "min(slot) AS first_slot",
        "count(*) AS size",
    )
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    offsets = partition_stats.selectExpr(
        *keys,
        "stretch",
        f"sum(size) OVER ({partition_clause} ORDER BY stretch) - size + 1 - first_slot AS shift",
    )
    columns = [column for column in df.columns if column != "slot"]
    return with_partition_id.join(offsets, [*keys, "stretch"], "left").selectExpr(
        *columns, f"slot + shift AS {output_col}"
    )


def add_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    output_col: str,
) -> DataFrame:
    """Add 1-based row numbers within each group, sorted by ``order_by``, which must have no ties."""
    return slots_to_row_numbers(
        checkpointed(sort_with_slots(df, [*keys, *order_by])), keys, output_col
    )
