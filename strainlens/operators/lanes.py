"""Process each group's rows against its lookup table, such as a sample's reads against its genome or k-mers.

A join would produce one row per lookup. Instead, rows are hashed into buckets (lanes) and the table is replicated
to each. The target lane size is at least the table size, so replication overhead never exceeds the size of the rows.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from strainlens.functions.batches import split_runs
from strainlens.operators.relational import (
    prepare_lookup,
    summarise,
    total_bytes_expr,
    union_all,
)
from strainlens.workspace import repartition_by_keys

# Spark config key and default value for the target bytes of input rows per lane.
LANE_SETTING = "spark.strainlens.laneBytes"
_LANE_BYTES = 4 << 20

BatchTransform = Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]]


def get_lane_bytes(df: DataFrame) -> int:
    """Return the value of ``LANE_SETTING`` in the Spark session of ``df``."""
    return int(df.sparkSession.conf.get(LANE_SETTING, str(_LANE_BYTES)))


def map_with_lookup_tables(
    rows: DataFrame,
    lookups: DataFrame,
    key: str,
    start: Callable[[pa.RecordBatch], BatchTransform],
    schema: str,
) -> DataFrame:
    """Process ``rows`` in batches with the transform that ``start`` builds from the ``lookups`` with the same ``key``.

    A task holds one lookup table, which may be empty, and one batch. Both inputs are read twice, first for their size.
    """
    sizes = union_all(
        summarise(df, [key], f"{total_bytes_expr(df)} AS {name}_bytes")
        for name, df in (("row", rows), ("table", lookups))
    )
    lane_count_expr = f"ceil(max(row_bytes) / greatest(max(table_bytes), {get_lane_bytes(rows)})) AS lanes"
    lane_counts = prepare_lookup(
        summarise(sizes, [key], lane_count_expr).filter("lanes > 0")
    )
    row_expr, entry_expr = (
        f"struct({', '.join(df.columns)})" for df in (rows, lookups)
    )
    bucketed = rows.join(lane_counts, key).selectExpr(
        key, f"pmod(xxhash64({row_expr}), lanes) AS lane", f"{row_expr} AS row"
    )
    replicated = lookups.join(lane_counts, key).selectExpr(
        key, "explode(sequence(0, lanes - 1)) AS lane", f"{entry_expr} AS entry"
    )
    combined = union_all([bucketed, replicated]).selectExpr(
        "*", "row IS NOT NULL AS is_row"
    )
    sorted_df = repartition_by_keys(combined, key, "lane").sortWithinPartitions(
        key, "lane", "is_row"
    )
    return sorted_df.mapInArrow(partial(_process_key_groups, key, start), schema)


def _process_key_groups(
    key: str,
    start: Callable[[pa.RecordBatch], BatchTransform],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    chunks = split_runs(batches, [key, "lane", "is_row"])
    for _, lane_chunks in groupby(
        chunks, lambda chunk: (chunk[key][0], chunk["lane"][0])
    ):
        lookup_entries, transform = [], None
        for chunk in lane_chunks:
            if not chunk["is_row"][0].as_py():
                lookup_entries.append(chunk["entry"])
                continue
            transform = transform or start(
                _structs_to_batch(
                    pa.concat_arrays([*lookup_entries, chunk["entry"][:0]])
                )
            )
            yield from transform(_structs_to_batch(chunk["row"]))


def _structs_to_batch(structs: pa.StructArray) -> pa.RecordBatch:
    return pa.record_batch(structs.flatten(), [field.name for field in structs.type])
