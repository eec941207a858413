"""Per-group membership checksums for groups too large to collect in memory."""

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from strainlens.operators.relational import summarise

_RANGE_BITS = 14
_ROWS_PER_BATCH = 10_000


def compute_member_digests(df: DataFrame, key_col: str, member_col: str) -> DataFrame:
    """Return the hex ``sha256`` of each group's distinct members, sorted ascending and joined by commas.

    ``key_col`` is a string column and ``member_col`` an integer column. Large groups are sorted and serialised in
    parallel by id range. SHA-256 is sequential, so a group's serialised ranges then stream through a single task,
    which holds only the current batch in memory.
    """

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, str]]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for group_key, chunks in groupby(rows, itemgetter(0)):
            digest = hashlib.sha256()
            for i, (_, text) in enumerate(chunks):
                digest.update(b"," + text if i else text)
            yield {key_col: group_key, "sha256": digest.hexdigest()}

    def iter_digest_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(
            pa.RecordBatch.from_pylist,
            map(list, batched(iter_digests(batches), _ROWS_PER_BATCH)),
        )

    serialise_expr = (
        f"binary(array_join(sort_array(collect_set({member_col})), ',')) AS text"
    )
    ranges = summarise(
        df,
        [key_col, f"shiftright({member_col}, {_RANGE_BITS}) AS id_range"],
        serialise_expr,
    )
    sorted_ranges = (
        ranges.repartition(key_col)
        .sortWithinPartitions(key_col, "id_range")
        .select(key_col, "text")
    )
    return sorted_ranges.mapInArrow(
        iter_digest_batches, f"{key_col} string, sha256 string"
    )
