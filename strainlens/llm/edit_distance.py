"""Myers' bit-parallel edit distance (JACM 1999), vectorised across many searches.

Each search matches one pattern against one region of a text. Its current column of the distance matrix is encoded
as two bit vectors, and each array operation advances all searches by one symbol. Patterns of up to 64 symbols use
machine words.
"""

from typing import NamedTuple

import numpy as np

from strainlens.llm.arrays import lengths_to_offsets, concat_ranges, chunk_row_ranges

_WORD_BITS = 64
_SYMBOLS_PER_PASS = 1 << 18


class Searches(NamedTuple):
    """Parallel arrays holding each search's pattern index and the start and end offsets of its text region."""

    patterns: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray

    def take(self, indices: np.ndarray) -> "Searches":
        return Searches(*(column[indices] for column in self))


def find_closest_substrings(
    symbols: np.ndarray, offsets: np.ndarray, text: np.ndarray, searches: Searches
) -> tuple[np.ndarray, np.ndarray]:
    """Return each search's minimum edit distance to any substring of its region, and that substring's end in ``text``.

    Ties go to the earliest end. Patterns are concatenated in ``symbols`` and start at the positions in ``offsets``.
    Every searched pattern must be non-empty.
    """
    pattern_lengths = offsets[searches.patterns + 1] - offsets[searches.patterns]
    region_lengths = searches.lasts - searches.firsts
    distances = np.empty_like(pattern_lengths)
    end_offsets = np.empty_like(pattern_lengths)
    longest_first = np.argsort(-region_lengths)
    for dtype, uses_dtype in (
        (np.uint64, pattern_lengths <= _WORD_BITS),
        (object, pattern_lengths > _WORD_BITS),
    ):
        indices = longest_first[uses_dtype[longest_first]]
        for chunk in (
            indices[start:end]
            for start, end in chunk_row_ranges(
                lengths_to_offsets(region_lengths[indices]), _SYMBOLS_PER_PASS
            )
        ):
            match_masks = _build_match_masks(
                symbols, offsets, text, searches.take(chunk), dtype
            )
            distances[chunk], end_offsets[chunk] = _run_myers(
                match_masks, pattern_lengths[chunk], region_lengths[chunk]
            )
    return distances, searches.firsts + end_offsets


def _build_match_masks(
    symbols: np.ndarray,
    offsets: np.ndarray,
    text: np.ndarray,
    searches: Searches,
    dtype: type,
) -> np.ndarray:
    """Return a bitmask for each symbol of each region, marking where that symbol occurs in the search's pattern."""
    unique_patterns, pattern_codes = np.unique(searches.patterns, return_inverse=True)
    pattern_lengths = offsets[unique_patterns + 1] - offsets[unique_patterns]
    region_lengths = searches.lasts - searches.firsts
    alphabet, symbol_codes = np.unique(
        symbols[concat_ranges(offsets[unique_patterns], pattern_lengths)],
        return_inverse=True,
    )
    stride = len(alphabet) + 1
    keys, key_indices = np.unique(
        np.repeat(np.arange(len(unique_patterns)), pattern_lengths) * stride
        + symbol_codes,
        return_inverse=True,
    )
    masks = np.zeros(len(keys) + 1, dtype)
    np.bitwise_or.at(
        masks, key_indices, 1 << concat_ranges(0, pattern_lengths).astype(dtype)
    )
    text_codes = _lookup_sorted(
        alphabet, text[concat_ranges(searches.firsts, region_lengths)]
    )
    return masks[
        _lookup_sorted(
            keys, np.repeat(pattern_codes, region_lengths) * stride + text_codes
        )
    ]


def _lookup_sorted(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    positions = np.searchsorted(sorted_keys, values)
    return np.where(
        sorted_keys.take(positions, mode="clip") == values, positions, len(sorted_keys)
    )


def _run_myers(
    match_masks: np.ndarray, pattern_lengths: np.ndarray, region_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each search's minimum distance and the end offset within its region at which it is first reached.

    ``region_lengths`` must be in descending order, so the last searches finish first. Bit i of ``v_pos`` and
    ``v_neg`` marks a vertical delta of +1 or -1 between rows i and i + 1 of the distance matrix.
    """
    high_bit = 1 << (pattern_lengths - 1).astype(match_masks.dtype)
    full_mask = high_bit | high_bit - 1
    v_pos = full_mask
    v_neg = np.zeros_like(full_mask)
    starts = lengths_to_offsets(region_lengths)
    distances = pattern_lengths
    min_distances = pattern_lengths.copy()
    end_offsets = np.zeros_like(pattern_lengths)
    for step, num_active in enumerate(
        np.searchsorted(-region_lengths, -np.arange(region_lengths[0])).tolist()
    ):
        state = (v_pos, v_neg, full_mask, high_bit, starts, distances)
        v_pos, v_neg, full_mask, high_bit, starts, distances = (
            column[:num_active] for column in state
        )
        match_or_neg = match_masks[starts + step] | v_neg
        diag_zero = ((match_or_neg & v_pos) + v_pos) ^ v_pos | match_or_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distances = distances + (h_pos & high_bit != 0) - (h_neg & high_bit != 0)
        v_neg = h_pos << 1 & diag_zero & full_mask
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        improved = np.flatnonzero(distances < min_distances[:num_active])
        min_distances[improved], end_offsets[improved] = distances[improved], step + 1
    return min_distances, end_offsets
