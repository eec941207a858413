"""NumPy views of Arrow batches for vectorised per-character operations on string columns."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from strainlens.functions.batches import concat_ranges

# Lookup table from byte to base code: 0 to 3 for A, C, G and T (case-insensitive), otherwise UNKNOWN_BASE.
UNKNOWN_BASE = 4
BASE_CODES = np.full(256, UNKNOWN_BASE, np.uint8)
BASE_CODES[list(b"ACGTacgt")] = [0, 1, 2, 3, 0, 1, 2, 3]
BASE_LETTERS = np.frombuffer(b"ACGTN", np.uint8)

# ASCII offset used to encode quality scores (Phred+33).
PHRED_OFFSET = 33


@dataclass(frozen=True)
class Letters:
    """A string column as a flat byte buffer. Row ``i`` is ``data[offsets[i]:offsets[i + 1]]``; nulls are empty."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, array: pa.Array) -> "Letters":
        """Create a view of an Arrow string or binary array."""
        array = array.cast(pa.large_binary()).fill_null(b"")
        _, offset_buffer, data_buffer = array.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(array) + 1, 8 * array.offset
        )
        return cls(
            np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    def codes(self) -> np.ndarray:
        """Encode each character as a base code."""
        return np.frombuffer(
            self.data.tobytes().translate(BASE_CODES.tobytes()), np.uint8
        )

    def per_letter(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each row's value once per character in that row."""
        return np.repeat(row_values, self.lengths)

    def positions(self, start: np.ndarray | int = 0) -> np.ndarray:
        """Return each character's position within its row, counting from ``start``."""
        return np.arange(len(self.data)) + self.per_letter(start - self.offsets[:-1])

    def cut(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        """Return the slices ``data[start:stop]`` as an Arrow string array."""
        offsets = np.concatenate([[0], np.cumsum(stops - starts)])
        data = self.data[
            np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], stops - starts)
        ]
        return pa.StringArray.from_buffers(
            len(starts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
        )

    def take(self, rows: np.ndarray) -> "Letters":
        """Copy the selected rows, in the given order."""
        lengths = self.lengths[rows]
        return Letters(
            self.data[concat_ranges(self.offsets[rows], lengths)],
            np.append(0, np.cumsum(lengths)),
        )

    def as_array(self, data_type: pa.DataType | None = None) -> pa.Array:
        """Convert the rows to an Arrow string (default) or binary array."""
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(np.ascontiguousarray(self.data)),
        ]
        return pa.Array.from_buffers(
            data_type or pa.string(), len(self.lengths), buffers
        )

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-character integer or boolean values within each row."""
        sums = np.zeros(len(self.lengths), np.int64)
        is_nonempty = self.lengths > 0
        sums[is_nonempty] = np.add.reduceat(
            values[: self.offsets[-1]], self.offsets[:-1][is_nonempty], dtype=np.int64
        )
        return sums


def reverse_complement_codes(codes: np.ndarray) -> np.ndarray:
    """Return the reverse complement of an array of base codes."""
    return np.where(codes == UNKNOWN_BASE, codes, 3 - codes)[::-1]


def decode_bases(codes: np.ndarray) -> str:
    """Decode base codes into a string, using N for unknown bases."""
    return BASE_LETTERS[codes].tobytes().decode()


def quality_sum(
    quality_column: str, weight_fn: Callable[[np.ndarray], np.ndarray]
) -> Column:
    """Sum ``weight_fn(quality)`` over a quality string. Uses a UDF because Spark has no built-in equivalent."""
    weights = weight_fn(np.arange(256) - PHRED_OFFSET).astype(np.int16)

    @F.arrow_udf("bigint")
    def summed_qualities(quality_strings: pa.Array) -> pa.Array:
        qualities = Letters.of(quality_strings)
        return pa.array(qualities.row_sums(weights[qualities.data]))

    return summed_qualities(quality_column)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = 1 << 18
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``target_bytes`` of ``column`` to keep per-character arrays small."""
    for batch in batches:
        slice_ids = Letters.of(batch[column]).offsets[:-1] // target_bytes
        _, starts, sizes = np.unique(slice_ids, return_index=True, return_counts=True)
        for start, size in zip(starts, sizes, strict=True):
            yield batch.slice(start, size)
