"""Vectorized six-frame translation and alignment against protein profiles."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from strainlens.functions.banded import running_maximum
from strainlens.functions.batches import concat_ranges
from strainlens.functions.letters import UNKNOWN_BASE, Letters, reverse_complement_codes

# The standard genetic code, with codons in alphabetical order from AAA to TTT. Stop codons are *.
GENETIC_CODE = "KNKNTTTTRSRSIIMIQHQHPPPPRRRRLLLLEDEDAAAAGGGGVVVV*Y*YSSSS*CWCLFLF"

# Residues are encoded in this order. X marks a codon with an unknown base; NO_CODON, one cut off by the sequence end.
RESIDUES = "ACDEFGHIKLMNPQRSTVWY*X"
UNKNOWN = len(RESIDUES) - 1
NO_CODON = len(RESIDUES)

GAP_PENALTY = 6

# A word seeds an alignment if it reaches this fraction of the maximum score at its position, and half of the maximum
# when extended by this many residues to the left or right.
_SEED_SHARE, _SURROUNDINGS = 0.7, 12
_IMPOSSIBLE, _ROUNDING = -1e9, 1e-9

# Upper bounds use integer arithmetic: scores are scaled by this factor and rounded up.
_BOUND_SCALE = 256

_CODON_RESIDUES = np.full((UNKNOWN_BASE + 1,) * 3, UNKNOWN, np.uint8)
_CODON_RESIDUES[:UNKNOWN_BASE, :UNKNOWN_BASE, :UNKNOWN_BASE].flat = [
    RESIDUES.index(residue) for residue in GENETIC_CODE
]


def encode_both_strands(sequences: Letters) -> Letters:
    """Return the base codes of all rows, followed by their reverse complements in reverse row order."""
    codes = sequences.codes()
    offsets = sequences.offsets
    return Letters(
        np.append(codes, reverse_complement_codes(codes)),
        np.append(offsets, 2 * offsets[-1] - offsets[-2::-1]),
    )


def translate_codons(codes: Letters) -> np.ndarray:
    """Translate the codon starting at each base. Every third residue belongs to the same reading frame."""
    residues = np.full(len(codes.data), NO_CODON, np.uint8)
    codons = (codes.data[:-2] * (UNKNOWN_BASE + 1) + codes.data[1:-1]) * (
        UNKNOWN_BASE + 1
    ) + codes.data[2:]
    residues[:-2] = _CODON_RESIDUES.take(codons)
    residues[np.arange(len(residues)) + 3 > codes.per_letter(codes.offsets[1:])] = (
        NO_CODON
    )
    return residues


def encode_peptide_kmers(
    residues: np.ndarray, word_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions and integer encodings of all in-frame words of ``word_size`` known residues."""
    padded = np.append(residues, np.full(3 * word_size, NO_CODON, np.uint8))
    words = np.zeros(len(residues), np.int64)
    is_known = np.ones(len(residues), bool)
    for shifted in (
        padded[3 * offset :][: len(residues)] for offset in range(word_size)
    ):
        words = words * UNKNOWN + shifted
        is_known = is_known & (shifted < UNKNOWN)
    return np.flatnonzero(is_known), words[is_known]


def gather_residues(
    codes: Letters, residues: np.ndarray, rows: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return the residues at ``positions``, whose first axis matches ``rows``, or NO_CODON outside a row's bounds."""
    in_bounds = (positions.T >= codes.offsets[rows]) & (
        positions.T < codes.offsets[rows + 1]
    )
    return np.where(in_bounds.T, residues.take(positions, mode="clip"), NO_CODON)


class WordTable(NamedTuple):
    """Lookup table of sorted seed ``words`` and their positions, with a hash filter that rejects most other words."""

    words: np.ndarray
    places: np.ndarray
    may_be_there: np.ndarray

    @classmethod
    def of(cls, words: np.ndarray, positions: np.ndarray) -> "WordTable":
        """Build a table from non-negative words and their positions."""
        order = np.argsort(words, kind="stable")
        hash_filter = np.zeros(16 * len(words) + 1, bool)
        hash_filter[words % len(hash_filter)] = True
        return cls(words[order], positions[order], hash_filter)

    def hits(
        self, starts: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query start and table position of every word match."""
        is_candidate = self.may_be_there[words % len(self.may_be_there)]
        first_entries = np.searchsorted(self.words, words[is_candidate])
        counts = (
            np.searchsorted(self.words, words[is_candidate], "right") - first_entries
        )
        return (
            np.repeat(starts[is_candidate], counts),
            self.places[concat_ranges(first_entries, counts)],
        )


class ProfileSearch:
    """Finds segments that reach half the maximum score of any profile (a position-specific scoring matrix)."""

    def __init__(self, profiles: list[np.ndarray], word_size: int) -> None:
        self._word_size = word_size
        self._bounds = np.cumsum([0, *map(len, profiles)])
        self._scores = np.pad(
            np.concatenate(profiles), ((0, 0), (0, 1)), constant_values=_IMPOSSIBLE
        )
        self._best = self._scores.max(1)
        self._owners = np.repeat(np.arange(len(profiles)), np.diff(self._bounds))
        positions = np.flatnonzero(
            np.arange(len(self._owners)) + word_size <= self._bounds[self._owners + 1]
        )
        words = np.zeros_like(positions)
        margins = (1 - _SEED_SHARE) * self._best[
            positions[:, None] + range(word_size)
        ].sum(1)
        for offset in range(word_size):
            losses = (
                self._best[positions + offset, None]
                - self._scores[positions + offset, :UNKNOWN]
            )
            prefix_ids, residues = np.nonzero(losses <= margins[:, None])
            positions = positions[prefix_ids]
            words = words[prefix_ids] * UNKNOWN + residues
            margins = margins[prefix_ids] - losses[prefix_ids, residues]
        self._seeds = WordTable.of(words, positions)

    def hits(
        self, codes: Letters, residues: np.ndarray
    ) -> list[tuple[float, int, int, int, int]]:
        """Return (score, profile, row, start, end) for the best hit, if any, around each seeded diagonal."""
        starts, positions = self._seeds.hits(
            *encode_peptide_kmers(residues, self._word_size)
        )
        rows = np.searchsorted(codes.offsets, starts, "right") - 1
        profile_ids = self._owners[positions]
        offsets = np.arange(-_SURROUNDINGS, self._word_size + _SURROUNDINGS)
        windows = positions[:, None] + offsets
        window_residues = gather_residues(
            codes, residues, rows, starts[:, None] + 3 * offsets
        )
        clipped = windows.clip(
            self._bounds[profile_ids, None], self._bounds[profile_ids + 1, None] - 1
        )
        margins = (self._scores[clipped, window_residues] - self._best[clipped] / 2) * (
            windows == clipped
        )
        is_candidate = (
            np.maximum(
                margins[:, _SURROUNDINGS:].sum(1), margins[:, :-_SURROUNDINGS].sum(1)
            )
            >= 0
        )
        diagonals = np.unique(
            np.stack(
                [
                    profile_ids,
                    rows,
                    starts - 3 * (positions - self._bounds[profile_ids]),
                ]
            )[:, is_candidate],
            axis=1,
        )
        return [
            (score, profile_id, *location)
            for profile_id in np.unique(diagonals[0]).tolist()
            for score, *location in self._aligned(
                profile_id, codes, residues, *diagonals[1:, diagonals[0] == profile_id]
            )
        ]

    def _aligned(
        self,
        profile_id: int,
        codes: Letters,
        residues: np.ndarray,
        rows: np.ndarray,
        origins: np.ndarray,
    ) -> Iterator[tuple[float, int, int, int]]:
        profile_slice = slice(*self._bounds[profile_id : profile_id + 2])
        min_score = self._best[profile_slice].sum() / 2
        max_gaps = int(min_score // GAP_PENALTY)
        windows = origins[:, None] + 3 * np.arange(
            -max_gaps, profile_slice.stop - profile_slice.start + max_gaps
        )
        window_residues = gather_residues(codes, residues, rows, windows)
        is_candidate = (
            score_upper_bounds(self._scores[profile_slice], window_residues)
            >= min_score - 2 * _ROUNDING
        )
        if not is_candidate.any():
            return iter(())
        rows = rows[is_candidate]
        windows = windows[is_candidate]
        scores, starts, ends = align_to_profile(
            self._scores[profile_slice], window_residues[is_candidate]
        )
        hit_fields = (
            scores,
            rows,
            windows[:, 0] + 3 * starts,
            windows[:, 0] + 3 * ends,
        )
        is_positive = scores > _ROUNDING
        return zip(
            *(
                values[is_positive & (scores >= min_score - _ROUNDING)].tolist()
                for values in hit_fields
            ),
            strict=True
        )


def score_upper_bounds(profile: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Return a tight upper bound on each window's ``align_to_profile`` score, at a fraction of the cost.

    Each cell is offset by one gap penalty per preceding residue and profile position, so gap transitions cost nothing.
    """
    gap_penalty = GAP_PENALTY * _BOUND_SCALE
    residues = np.ascontiguousarray(windows.T, np.intp)
    match_scores = np.maximum(
        np.ceil(profile * _BOUND_SCALE) + 2 * gap_penalty, 0
    ).astype(np.int32)
    gap_offsets = gap_penalty * np.arange(len(residues) + 1, dtype=np.int32)[:, None]
    shifted_scores = np.repeat(gap_offsets, len(windows), axis=1)
    for position_scores in match_scores:
        np.maximum(
            shifted_scores[1:],
            position_scores.take(residues) + shifted_scores[:-1],
            out=shifted_scores[1:],
        )
        running_maximum(shifted_scores)
    return (
        (shifted_scores - gap_offsets).max(0) - gap_penalty * len(profile)
    ) / _BOUND_SCALE


def align_to_profile(
    profile: np.ndarray, windows: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the score, start and end of the segment in each window that aligns best to the full profile."""
    columns = np.arange(windows.shape[1] + 1)
    rows = np.arange(len(windows))[:, None]
    scores = np.zeros((len(windows), len(columns)))
    starts = np.tile(columns, (len(windows), 1))
    for position_scores in profile:
        match_scores = scores[:, :-1] + position_scores[windows]
        scores = scores - GAP_PENALTY
        starts[:, 1:] = np.where(
            match_scores >= scores[:, 1:], starts[:, :-1], starts[:, 1:]
        )
        scores[:, 1:] = np.maximum(match_scores, scores[:, 1:])
        # A running maximum finds the best starting column for an insertion that ends at each cell.
        shifted_scores = scores + GAP_PENALTY * columns
        gap_starts = np.maximum.accumulate(
            columns * (shifted_scores >= np.maximum.accumulate(shifted_scores, axis=1)),
            axis=1,
        )
        scores = scores[rows, gap_starts] - GAP_PENALTY * (columns - gap_starts)
        starts = starts[rows, gap_starts]
    ends = scores.argmax(1)[:, None]
    return scores[rows, ends].ravel(), starts[rows, ends].ravel(), ends.ravel()
