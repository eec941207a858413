"""Shingle sets, b-bit MinHash signatures (Li and König, WWW 2010) and exact intersection sizes."""

from dataclasses import dataclass
from itertools import pairwise
from math import sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from strainlens.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
    chunk_row_ranges,
)
from strainlens.llm.words import split_on_whitespace, window_hashes

_SHINGLES_PER_PASS = 1 << 16
_CELLS_PER_PASS = 1 << 21


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 64-bit hashes of each text's ``shingle_size``-word shingles, and per-text offsets.

    Only ASCII letters are lowercased. A text with fewer words yields one shingle, and a text with no words yields none.
    """
    words = split_on_whitespace(pc.ascii_lower(texts))
    hashes = window_hashes(words.hashes, shingle_size)
    word_counts = np.diff(words.offsets)
    for length in np.unique(
        word_counts[(word_counts > 0) & (word_counts < shingle_size)]
    ).tolist():
        starts = words.offsets[:-1][word_counts == length]
        hashes[starts] = window_hashes(
            words.hashes[concat_ranges(starts, np.full(len(starts), length))], length
        )[::length]
    shingle_counts = np.maximum(
        word_counts - shingle_size + 1, np.minimum(word_counts, 1)
    )
    shingles = hashes[concat_ranges(words.offsets[:-1], shingle_counts)]
    offsets = lengths_to_offsets(shingle_counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct_indices = run_offsets(shingles, offsets_to_row_indices(offsets))[:-1]
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


@dataclass(frozen=True)
class MinHashScheme:
    """MinHash LSH with ``minima`` hash functions in bands of ``band_rows``. Signatures keep each value's low ``bits``.

    With the defaults, two sets with Jaccard similarity 0.8 share no band with a probability of 3 in a million.
    """

    minima: int = 256
    band_rows: int = 6
    bits: int = 2

    def __post_init__(self) -> None:
        if (
            self.minima % 64
            or not 0 < self.band_rows <= self.minima
            or not 0 < self.bits <= 32
        ):
            raise ValueError(
                "Need a multiple of 64 minima, at least one band, and 1 to 32 bits"
            )

    def minima_of(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row of 32-bit MinHash values per set, using affine permutations of the shingle hashes."""
        seeds = splitmix64(np.arange(1, self.minima + 1, dtype=np.uint64))
        multipliers = seeds.astype(np.uint32) | 1
        increments = (seeds >> 32).astype(np.uint32)
        minhashes = np.full((len(offsets) - 1, self.minima), 0xFFFFFFFF, np.uint32)
        set_ids = offsets_to_row_indices(offsets)
        for start in range(0, len(shingles), _SHINGLES_PER_PASS):
            batch = slice(start, start + _SHINGLES_PER_PASS)
            values = shingles[batch].astype(np.uint32)
            set_starts = run_offsets(set_ids[batch])[:-1]
            permuted = np.empty_like(values)
            batch_minhashes = np.empty((self.minima, len(set_starts)), np.uint32)
            for multiplier, increment, row in zip(
                multipliers, increments, batch_minhashes, strict=True
            ):
                np.multiply(values, multiplier, out=permuted)
                permuted += increment
                np.minimum.reduceat(permuted, set_starts, out=row)
            batch_set_ids = set_ids[batch][set_starts]
            minhashes[batch_set_ids] = np.minimum(
                minhashes[batch_set_ids], batch_minhashes.T
            )
        return minhashes

    def band_keys(self, minhashes: np.ndarray) -> np.ndarray:
        """Return one LSH key per set and band, hashed from the band index and its full 32-bit MinHash values."""
        num_bands = self.minima // self.band_rows
        keys = splitmix64(np.arange(1, num_bands + 1, dtype=np.uint64))
        for row in range(self.band_rows):
            keys = splitmix64(
                keys + minhashes[:, row * num_bands : (row + 1) * num_bands]
            )
        return keys.view(np.int64)

    def packed(self, minhashes: np.ndarray) -> np.ndarray:
        """Pack signatures into 64-bit words, one bit plane at a time, starting with the least significant."""
        planes = [np.packbits(minhashes >> bit & 1, axis=1) for bit in range(self.bits)]
        return np.hstack(planes).view(np.int64)

    def similarities(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the pairwise Jaccard similarity between the signatures in ``left`` and ``right``."""
        words_per_plane = self.minima // 64
        mismatches = np.zeros((len(left), len(right)), np.uint16)
        for word in range(words_per_plane):
            diff_bits = np.zeros(mismatches.shape, np.int64)
            for i in range(word, words_per_plane * self.bits, words_per_plane):
                diff_bits |= left[:, i, None] ^ right[:, i]
            mismatches += np.bitwise_count(diff_bits.view(np.uint64))
        return 1 - mismatches / np.float32(self._unequal_if_disjoint)

    def similarity_sql(self, left: str, right: str) -> str:
        """Build the SQL expression equivalent to ``similarities`` for two signature columns."""
        words_per_plane = self.minima // 64
        word_groups = [
            range(word, words_per_plane * self.bits, words_per_plane)
            for word in range(words_per_plane)
        ]
        count_exprs = [
            f"bit_count({' | '.join(f'({left}[{i}] ^ {right}[{i}])' for i in group)})"
            for group in word_groups
        ]
        return f"1 - ({' + '.join(count_exprs)}) / {self._unequal_if_disjoint}D"

    def lowest_estimate(self, similarity: float) -> float:
        """Return the cutoff five standard deviations below ``similarity``. Pairs with a lower estimate can be pruned."""
        expected_mismatches = (1 - similarity) * self._unequal_if_disjoint
        return (
            similarity
            - 5
            * sqrt(expected_mismatches * (1 - expected_mismatches / self.minima))
            / self._unequal_if_disjoint
        )

    @property
    def _unequal_if_disjoint(self) -> float:
        """Expected mismatches for disjoint sets, correcting for low bits that collide with probability 2^-bits."""
        return self.minima * (1 - 0.5**self.bits)


def overlaps(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the pairwise intersection sizes of the shingle sets as a strictly upper triangular matrix.

    Frequent shingles are counted with a matrix product, and the rest by enumerating pairs in their short posting lists.
    """
    num_sets = len(offsets) - 1
    order = np.argsort(shingles, kind="stable")
    set_ids = offsets_to_row_indices(offsets)[order]
    posting_offsets = run_offsets(shingles[order])
    intersection_sizes = np.zeros((num_sets, num_sets), np.int32)
    doc_freqs = np.diff(posting_offsets)
    is_frequent = doc_freqs > max(num_sets // 16, 8)
    frequent_indices = np.flatnonzero(is_frequent)
    for start in range(
        0, len(frequent_indices), batch_size := max(_CELLS_PER_PASS // num_sets, 1)
    ):
        batch = frequent_indices[start : start + batch_size]
        incidence = np.zeros((num_sets, len(batch)), np.float32)
        incidence[
            set_ids[concat_ranges(posting_offsets[batch], doc_freqs[batch])],
            np.repeat(np.arange(len(batch)), doc_freqs[batch]),
        ] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int32)
    pair_counts = np.repeat(posting_offsets[1:] * ~is_frequent, doc_freqs) - np.arange(
        1, len(set_ids) + 1
    )
    positions = np.flatnonzero(pair_counts > 0)
    for batch_start, batch_end in chunk_row_ranges(
        lengths_to_offsets(pair_counts[positions]), _CELLS_PER_PASS
    ):
        batch = positions[batch_start:batch_end]
        flat_indices = (
            np.repeat(set_ids[batch] * num_sets, pair_counts[batch])
            + set_ids[concat_ranges(batch + 1, pair_counts[batch])]
        )
        np.add.at(intersection_sizes.reshape(-1), flat_indices, np.int32(1))
    return np.triu(intersection_sizes, 1)
