"""Ragged NumPy views of Arrow batches, represented as flat values and per-row start offsets."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from strainlens.functions.batches import flag_run_starts


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flat value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each row's values, or 0 for an empty row."""
    sums = np.zeros(len(offsets) - 1, dtype)
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], dtype=dtype)
    return sums


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the consecutive runs in which all ``keys`` are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def flatten_binary_array(
    values: pa.Array, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten non-null string or binary values into one array of ``dtype``, and return it with the row offsets."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    flat_values = np.frombuffer(data_buffer or b"", np.uint8)[
        offsets[0] : offsets[-1]
    ].view(dtype)
    return flat_values, (offsets - offsets[0]) // flat_values.itemsize


def to_binary_array(flat_values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow array with one binary value per row. The inverse of ``flatten_binary_array``."""
    buffers = [
        None,
        pa.py_buffer(offsets * flat_values.itemsize),
        pa.py_buffer(np.ascontiguousarray(flat_values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(flat_values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), flat_values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def chunk_row_ranges(offsets: np.ndarray, chunk_size: int) -> Iterator[tuple[int, int]]:
    """Group rows into consecutive ranges of about ``chunk_size`` flat values, without splitting any row."""
    return pairwise(run_offsets(offsets[:-1] // chunk_size).tolist())


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Slice batches to about ``target_bytes`` of ``text`` each, so that per-byte processing stays in the CPU cache."""
    for batch in batches:
        for start, end in chunk_row_ranges(
            lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy()), target_bytes
        ):
            yield batch.slice(start, end - start)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by ``keys`` so that no group spans batches. Yields each batch with its group offsets."""
    carryover = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*carryover, batch]) if carryover else batch
        offsets = np.flatnonzero(flag_run_starts(combined, keys))
        if offsets[-1]:
            yield combined.slice(0, offsets[-1]), offsets
        carryover = [combined.slice(offsets[-1])]
    for batch in carryover:
        yield batch, np.array([0, len(batch)])
