"""Canonical k-mers for batches of sequences, packed losslessly at two bits per base."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from strainlens.functions.batches import concat_ranges, rows_as_binary
from strainlens.functions.letters import UNKNOWN_BASE, Letters

BASES_PER_WORD = 32
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Kmers:
    """Canonical k-mers (the smaller of a k-mer and its reverse complement) containing only A, C, G and T.

    ``starts`` holds their offsets in the batch's sequence buffer, and ``flipped`` marks the reverse-complemented ones.
    """

    starts: np.ndarray
    words: list[np.ndarray]
    flipped: np.ndarray

    @classmethod
    def of(cls, letters: Letters, k: int, stride: int = 1) -> "Kmers":
        """Extract the k-mers at every ``stride``-th position of each row, in order."""
        codes = letters.codes()
        starts = np.flatnonzero(_flag_valid_kmer_starts(codes, letters.offsets, k))
        if stride > 1:
            starts = starts[letters.positions()[starts] % stride == 0]
        forward = _pack_kmers(codes, starts, k)
        reverse = _pack_kmers(~codes[::-1], len(codes) - k - starts, k)
        flipped = reverse[-1] < forward[-1]
        for forward_word, reverse_word in zip(
            forward[-2::-1], reverse[-2::-1], strict=True
        ):
            flipped = (reverse_word < forward_word) | (
                (reverse_word == forward_word) & flipped
            )
        # Select the reverse-strand word where flipped. This is in place and branchless to avoid mispredictions.
        for forward_word, reverse_word in zip(forward, reverse, strict=True):
            reverse_word ^= forward_word
            reverse_word *= flipped
            forward_word ^= reverse_word
        return cls(starts, forward, flipped)

    def exact(self) -> pa.Array:
        """Return lossless keys: integers that preserve lexicographic order for k < 32, byte strings for k > 32."""
        if len(self.words) == 1:
            return pa.array(self.words[0].view(np.int64))
        return rows_as_binary(np.column_stack(self.words))

    def hashed(self) -> pa.Array:
        """Return one 64-bit hash per k-mer, for use in estimates."""
        hashes = self.words[0]
        for word in self.words[1:]:
            hashes = hash64(hashes) + word
        return pa.array(hashes.view(np.int64))


def pack_forward_kmers(
    codes: np.ndarray, offsets: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and packed words of forward-strand k-mers with no unknown bases. Requires ``k`` <= 32."""
    starts = np.flatnonzero(_flag_valid_kmer_starts(codes, offsets, k))
    return starts, _pack_kmers(codes, starts, k)[0]


def reverse_complement_kmers(words: np.ndarray, k: int) -> np.ndarray:
    """Return the reverse complements of packed k-mers."""
    words = (~words).byteswap()
    for bits, mask in ((4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333)):
        words = (words & mask) << bits | (words >> bits) & mask
    return words >> 2 * (BASES_PER_WORD - k)


def split_by_minimizer(
    letters: Letters, k: int, minimizer_length: int, buckets: np.ndarray | int
) -> tuple[np.ndarray, ...]:
    """Return the starts, stops and bucket IDs of maximal segments whose k-mers all map to the same bucket.

    A k-mer's bucket is determined by its minimizer, which is strand-independent and usually shared by adjacent
    k-mers. Every row must end with a non-base sentinel character.
    """
    if np.all(buckets == 1):
        has_kmer = _flag_valid_kmer_starts(letters.codes(), letters.offsets, k)
        boundaries = np.flatnonzero(np.diff(has_kmer, prepend=False, append=False))
        return (
            boundaries[::2],
            boundaries[1::2] + k - 1,
            np.zeros(len(boundaries) // 2, np.int64),
        )
    mmers = Kmers.of(letters, minimizer_length)
    hashes = np.full(len(letters.data) + k, -1)
    hashes[mmers.starts + 1] = hash64(mmers.words[0]) >> np.uint64(1)
    min_hashes = _sliding_window_min(hashes, k - minimizer_length + 1)
    boundaries = np.flatnonzero(min_hashes[1:] != min_hashes[:-1])
    min_hashes = min_hashes[boundaries + 1]
    bucket_ids = np.where(
        min_hashes < 0,
        -1,
        min_hashes % np.broadcast_to(buckets, letters.data.shape)[boundaries],
    )
    is_new_bucket = np.diff(bucket_ids, prepend=-1) != 0
    boundaries = boundaries[is_new_bucket]
    bucket_ids = bucket_ids[is_new_bucket]
    runs = np.flatnonzero(bucket_ids >= 0)
    return boundaries[runs], boundaries[runs + 1] + k - 1, bucket_ids[runs]


def hash64(words: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to 64-bit words. Every output bit depends on all input bits."""
    for _ in range(2):
        words = words + _HASH_MULTIPLIER
        words *= _HASH_MULTIPLIER
        words ^= words >> np.uint64(32)
    return words


def hash_slots(words: np.ndarray, bits: int) -> np.ndarray:
    """Map each 64-bit word to a slot in a hash table of size ``2**bits``."""
    slots = words.view(np.uint64) * _HASH_MULTIPLIER
    slots >>= 64 - bits
    return slots.view(np.int64)


def factorize_words(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted first-occurrence indices of the distinct 64-bit words, and each word's ID in that order.

    Sorting hashes with the index packed into their low bits is several times faster than a stable argsort, which is
    only needed for the few words with hash collisions.
    """
    bits = len(words).bit_length()
    keys = words * _HASH_MULTIPLIER
    keys &= ~np.uint64((1 << bits) - 1)
    keys |= np.arange(len(words), dtype=np.uint64)
    keys.sort()
    order = keys.view(np.int64) & (1 << bits) - 1
    is_first = np.ones(len(words), bool)
    keys >>= bits
    sorted_words = words[order]
    if len(
        colliding_keys := np.unique(
            keys[1:][(keys[1:] == keys[:-1]) & (sorted_words[1:] != sorted_words[:-1])]
        )
    ):
        collision_starts = np.searchsorted(keys, colliding_keys)
        collisions = concat_ranges(
            collision_starts,
            np.searchsorted(keys, colliding_keys, "right") - collision_starts,
        )
        order[collisions] = order[
            collisions[np.lexsort((sorted_words[collisions], keys[collisions]))]
        ]
        sorted_words[collisions] = words[order[collisions]]
    is_first[1:] = sorted_words[1:] != sorted_words[:-1]
    group_starts = np.flatnonzero(is_first)
    word_ids = np.empty(len(words), np.int64)
    first_indices = np.sort(order[group_starts])
    word_ids[first_indices] = np.arange(len(first_indices))
    word_ids[order] = np.repeat(
        word_ids[order[group_starts]], np.diff(group_starts, append=len(words))
    )
    return first_indices, word_ids


def _flag_valid_kmer_starts(
    codes: np.ndarray, offsets: np.ndarray, k: int
) -> np.ndarray:
    """Flag positions that start ``k`` known bases within one row. The mask ends at the last possible start."""
    is_known = codes != UNKNOWN_BASE
    is_valid_pair = is_known[:-1] & is_known[1:]
    is_valid_pair[offsets[(offsets > 0) & (offsets < len(codes))] - 1] = False
    return _sliding_window_min(is_valid_pair, k - 1) if k > 1 else is_known


def _sliding_window_min(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the minimum of each window of ``width`` values by repeatedly doubling the window size."""
    current_width = 1
    while step := min(current_width, width - current_width):
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _pack_kmers(codes: np.ndarray, starts: np.ndarray, k: int) -> list[np.ndarray]:
    """Pack the k-mer at each start into 64-bit words, building every position's word in up to five doubling steps."""
    words, width = np.concatenate([codes & 3, np.zeros(BASES_PER_WORD, np.uint8)]), 1
    for word_type in (np.uint8, np.uint8, np.uint16, np.uint32, np.uint64)[
        : (k - 1).bit_length()
    ]:
        doubled = words[:-width].astype(word_type)
        doubled *= 4**width
        doubled |= words[width:]
        words, width = doubled, 2 * width
    packed = [
        words[offset:].take(starts).astype(np.uint64, copy=False)
        for offset in range(0, k, BASES_PER_WORD)
    ]
    packed[-1] >>= 2 * (-k % width)
    return packed
