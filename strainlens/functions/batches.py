"""Grouping and counting within one Arrow batch."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def flag_run_starts(batch: pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in ``columns``, which must be non-null."""
    is_start = np.arange(len(batch)) == 0
    for name in columns:
        is_start[1:] |= pc.not_equal(batch[name][1:], batch[name][:-1]).to_numpy(
            zero_copy_only=False
        )
    return is_start


def runs(
    batch: pa.RecordBatch, columns: Sequence[str]
) -> tuple[np.ndarray, pa.RecordBatch]:
    """Group consecutive rows with equal ``columns`` into runs. Return each row's run index and each run's key."""
    is_start = flag_run_starts(batch, columns)
    return np.cumsum(is_start) - 1, batch.select(columns).filter(is_start)


def split_runs(
    batches: Iterable[pa.RecordBatch], columns: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Split batches wherever a value changes in ``columns``, which must be non-null."""
    for batch in batches:
        for start, stop in pairwise(
            [*np.flatnonzero(flag_run_starts(batch, columns)), len(batch)]
        ):
            yield batch.slice(start, stop - start)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def append_columns(
    batch: pa.RecordBatch, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Return ``batch`` with the given columns appended."""
    return pa.record_batch(
        {**dict(zip(batch.column_names, batch.columns, strict=True)), **columns}
    )


def count_by_class(
    keys: np.ndarray, classes: np.ndarray, class_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ``keys`` and a class-by-key count matrix. Keys must be non-negative."""
    cells, cell_counts = np.unique(keys * class_count + classes, return_counts=True)
    cell_keys, cell_classes = np.divmod(cells, class_count)
    is_first = np.diff(cell_keys, prepend=-1) != 0
    counts = np.zeros((class_count, is_first.sum()), np.int64)
    counts[cell_classes, np.cumsum(is_first) - 1] = cell_counts
    return cell_keys[is_first], counts


def count_in_tiles(cells: np.ndarray, tile_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Count non-negative, mostly sorted cell indices. Return the non-empty tiles and a row of counts per tile."""
    cell_tiles = cells // tile_size
    run_starts = np.flatnonzero(np.diff(cell_tiles, prepend=-1))
    tiles, run_rows = np.unique(cell_tiles[run_starts], return_inverse=True)
    offsets = np.repeat(
        (run_rows - tiles[run_rows]) * tile_size, np.diff(run_starts, append=len(cells))
    )
    return tiles, np.bincount(
        cells + offsets, minlength=len(tiles) * tile_size
    ).reshape(-1, tile_size)


def rows_as_binary(matrix: np.ndarray) -> pa.Array:
    """Serialise each matrix row as one binary value."""
    row_type = pa.binary(matrix.itemsize * matrix.shape[1])
    return pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix.ravel())]
    ).cast(pa.binary())


def presence_matrix(lists: pa.ListArray, values: np.ndarray) -> np.ndarray:
    """Return a multi-hot matrix with one row per list and one column per value. ``values`` must be sorted."""
    items = lists.flatten().to_numpy()
    rows = pc.list_parent_indices(lists).to_numpy()
    in_values = np.isin(items, values)
    matrix = np.zeros((len(lists), len(values)), np.float32)
    matrix[rows[in_values], np.searchsorted(values, items[in_values])] = 1
    return matrix
