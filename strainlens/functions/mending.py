"""Vectorised read error correction: find the fewest substitutions that make all of a read's k-mers solid."""

from typing import NamedTuple

import numpy as np

from strainlens.functions.batches import concat_ranges
from strainlens.functions.letters import UNKNOWN_BASE, Letters
from strainlens.functions.packing import pack_forward_kmers
from strainlens.functions.spectra import Spectrum

K = 21

# A k-mer in at least SOLID distinct reads is solid. One confirmed by a second read may come from a minor clone.
SOLID, CONFIRMED = 5, 2


class _Drafts(NamedTuple):
    """Candidate corrections: ``codes`` holds their base codes and ``reads`` their source read indices."""

    codes: Letters
    reads: np.ndarray

    def take(self, rows: np.ndarray) -> "_Drafts":
        return _Drafts(self.codes.take(rows), self.reads[rows])


def correct_read_codes(
    reads: Letters, spectrum: Spectrum, max_substitutions: int
) -> np.ndarray:
    """Return the base codes of all reads after error correction.

    Only reads with an unconfirmed k-mer are corrected. Each iteration tries every single-base substitution that makes
    one more k-mer solid. A read's search stops at the first iteration with a fully solid candidate and selects the
    best-supported one. A read with two errors in every k-mer has no viable first substitution and is left unchanged.
    """
    corrected = reads.codes().copy()
    candidates = _Drafts(
        Letters(corrected, reads.offsets), np.arange(len(reads.lengths))
    )
    counts = _counts(candidates.codes, spectrum)
    needs_correction = (reads.row_sums(counts < CONFIRMED) > 0) & (
        reads.row_sums(reads.data > 127) == 0
    )
    candidates = candidates.take(np.flatnonzero(needs_correction))
    counts = counts[reads.per_letter(needs_correction)]
    for _ in range(max_substitutions):
        if not needs_correction[candidates.reads].any():
            break
        candidates = _apply_single_substitutions(
            candidates,
            (counts < SOLID)
            & candidates.codes.per_letter(needs_correction[candidates.reads]),
            spectrum,
        )
        counts = _counts(candidates.codes, spectrum)
        solid_rows = np.flatnonzero(candidates.codes.row_sums(counts < SOLID) == 0)
        rows_by_support = solid_rows[
            np.argsort(-candidates.codes.row_sums(counts)[solid_rows], kind="stable")
        ]
        best_candidates = candidates.take(
            rows_by_support[
                np.unique(candidates.reads[rows_by_support], return_index=True)[1]
            ]
        )
        corrected[
            concat_ranges(
                reads.offsets[best_candidates.reads], best_candidates.codes.lengths
            )
        ] = best_candidates.codes.data
        needs_correction[best_candidates.reads] = False
    return corrected


def _flag_kmer_starts(codes: Letters) -> np.ndarray:
    return np.arange(len(codes.data)) + K <= codes.per_letter(codes.offsets[1:])


def _counts(codes: Letters, spectrum: Spectrum) -> np.ndarray:
    """Return the count of the k-mer at each position: 0 if it has an unknown base, SOLID if no k-mer starts there."""
    counts, (starts, words) = np.where(
        _flag_kmer_starts(codes), 0, SOLID
    ), pack_forward_kmers(codes.data, codes.offsets, K)
    counts[starts] = spectrum.counts_of(words)
    return counts


def _apply_single_substitutions(
    candidates: _Drafts, is_weak: np.ndarray, spectrum: Spectrum
) -> _Drafts:
    rows, kmer_starts, positions = _find_error_candidates(candidates.codes, is_weak)
    kmer_codes = candidates.codes.data[kmer_starts[:, None] + np.arange(K)]
    shifts = 2 * np.arange(K)[::-1]
    kmer_codes[np.arange(len(rows)), positions - kmer_starts] = 0
    words = (kmer_codes @ (1 << shifts))[:, None] | np.arange(UNKNOWN_BASE) << shifts[
        positions - kmer_starts, None
    ]
    is_solid = (
        (spectrum.counts_of(words.view(np.uint64)) >= SOLID)
        & (kmer_codes != UNKNOWN_BASE).all(1)[:, None]
    ).ravel()
    rows = np.repeat(rows, UNKNOWN_BASE)
    positions = np.repeat(positions, UNKNOWN_BASE)
    bases = np.arange(len(is_solid)) % UNKNOWN_BASE
    substituted = candidates.take(rows[is_solid])
    substituted.codes.data[
        substituted.codes.offsets[:-1]
        + (positions - candidates.codes.offsets[rows])[is_solid]
    ] = bases[is_solid]
    return substituted


def _find_error_candidates(
    codes: Letters, is_weak: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices, weak k-mer starts and base positions at which to try substitutions.

    Next to a solid k-mer, only the one base outside it can be wrong. In a row with no solid k-mer, every base of
    the first and last k-mers is tried.
    """
    weak_starts = np.flatnonzero(is_weak)
    rows, first_indices = np.unique(
        np.searchsorted(codes.offsets, weak_starts, "right") - 1, return_index=True
    )
    first_weak = weak_starts[first_indices]
    non_weak_positions = np.flatnonzero(~is_weak)
    last_in_run = (
        non_weak_positions[np.searchsorted(non_weak_positions, first_weak)] - 1
    )
    after_solid = first_weak > codes.offsets[rows]
    before_solid = last_in_run + K < codes.offsets[rows + 1]
    kmer_starts = np.where(after_solid, first_weak, last_in_run)
    is_anchored = after_solid | before_solid
    unanchored_starts = np.append(first_weak[~is_anchored], last_in_run[~is_anchored])
    return (
        np.append(rows[is_anchored], np.repeat(np.tile(rows[~is_anchored], 2), K)),
        np.append(kmer_starts[is_anchored], np.repeat(unanchored_starts, K)),
        np.append(
            (kmer_starts + after_solid * (K - 1))[is_anchored],
            unanchored_starts[:, None] + np.arange(K),
        ),
    )
