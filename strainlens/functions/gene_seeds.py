"""Find candidate alignment diagonals between sequences and known genes using nucleotide and peptide seeds."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from strainlens.functions import proteins
from strainlens.functions.batches import concat_ranges
from strainlens.functions.letters import UNKNOWN_BASE, Letters
from strainlens.functions.packing import pack_forward_kmers

# Spaced seeds (Ma, Tromp and Li 2002): bases must match at the twelve positions where a pattern has a 1.
SPACED_SEEDS = (
    "11011011001110111",
    "111010010101110111",
    "1110111000101101011",
    "11110010110101000111",
)
PEPTIDE_SEED_LENGTH = 6

# A seed is confirmed if a flanking window of FLANK bases on either side has at least FLANK_MATCHES matches.
FLANK, FLANK_MATCHES = 40, 25

# Matching codons only count in runs at least this long, which rarely occur by chance.
_CODON_RUN = 3


def _iter_seed_words(
    codes: Letters, residues: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield start positions and packed words for the peptide seed, then for each spaced seed."""
    yield proteins.encode_peptide_kmers(residues, PEPTIDE_SEED_LENGTH)
    for pattern in SPACED_SEEDS:
        starts, words = pack_forward_kmers(codes.data, codes.offsets, len(pattern))
        yield starts, words.view(np.int64) & int(pattern.replace("1", "3"), 4)


class Diagonals(NamedTuple):
    """Implied start positions of ``variants`` in ``rows``, with seed counts and the first seed's variant offset."""

    rows: np.ndarray
    variants: np.ndarray
    origins: np.ndarray
    seeds: np.ndarray
    offsets: np.ndarray

    def take(self, indices: np.ndarray) -> "Diagonals":
        """Select diagonals by index, in the given order."""
        return Diagonals(*(values[indices] for values in self))


class GeneSeedIndex:
    """A seed index of gene variants, translated in their first reading frame."""

    def __init__(self, variants: Letters) -> None:
        self._codes = Letters(variants.codes(), variants.offsets)
        self._residues = proteins.translate_codons(self._codes)
        self._residues[variants.positions() % 3 > 0] = proteins.NO_CODON
        starts, words = zip(*_iter_seed_words(self._codes, self._residues), strict=True)
        # Seed IDs are ordered by variant, then seed type and position, so a single integer sort groups their hits.
        positions = np.concatenate(starts)
        variant_ids = np.searchsorted(variants.offsets, positions, "right") - 1
        order = np.argsort(variant_ids, kind="stable")
        self._owners = variant_ids[order]
        self._offsets = (positions - variants.offsets[variant_ids])[order]
        self._bits = len(order).bit_length()
        self._longest = variants.lengths.max(initial=0)
        entries = np.empty_like(order)
        entries[order] = (self._longest - self._offsets) << self._bits | np.arange(
            len(order)
        )
        entries_by_type = np.split(
            entries, np.cumsum([len(seed_starts) for seed_starts in starts[:-1]])
        )
        self._tables = list(map(proteins.WordTable.of, words, entries_by_type))

    def diagonals(self, codes: Letters, residues: np.ndarray) -> Diagonals:
        """Return all seeded diagonals of the query sequences, sorted by row and origin."""
        padded_offsets = codes.offsets[:-1] + self._longest * np.arange(
            len(codes.lengths)
        )
        position_keys = codes.positions(padded_offsets) << self._bits
        seeds = zip(self._tables, _iter_seed_words(codes, residues), strict=True)
        hits = np.concatenate(
            [
                np.add(*table.hits(position_keys[starts], words))
                for table, (starts, words) in seeds
            ]
        )
        hits.sort()
        origins = hits >> self._bits
        seed_ids = hits & (1 << self._bits) - 1
        is_first = np.ones(len(hits), bool)
        variants = self._owners[seed_ids]
        is_first[1:] = (origins[1:] != origins[:-1]) | (variants[1:] != variants[:-1])
        group_starts = np.flatnonzero(is_first)
        rows = np.searchsorted(padded_offsets, origins[group_starts], "right") - 1
        counts = np.diff(group_starts, append=len(hits))
        origins = origins[group_starts] - padded_offsets[rows] - self._longest
        return Diagonals(
            rows,
            variants[group_starts],
            origins,
            counts,
            self._offsets[seed_ids[group_starts]],
        )

    def confirmed(
        self, codes: Letters, residues: np.ndarray, candidates: Diagonals
    ) -> tuple[np.ndarray, Letters]:
        """Filter out chance hits and return the remaining diagonals' indices and matching codons."""
        origins = codes.offsets[candidates.rows] + candidates.origins
        codons = self._equal_codons(
            codes, residues, candidates.rows, candidates.variants, origins
        )
        variant_starts = self._codes.offsets[candidates.variants] + candidates.offsets
        has_flank_support = (
            self._flank_matches(codes, origins + candidates.offsets, variant_starts)
            >= FLANK_MATCHES
        )
        confirmed_indices = np.flatnonzero(
            has_flank_support
            | (codons.lengths >= 2 * PEPTIDE_SEED_LENGTH)
            | (candidates.seeds > 2 * len(self._tables))
        )
        return confirmed_indices, codons.take(confirmed_indices)

    def _flank_matches(
        self, codes: Letters, query_starts: np.ndarray, variant_starts: np.ndarray
    ) -> np.ndarray:
        flank_offsets = np.append(
            np.arange(-FLANK, 0), len(SPACED_SEEDS[0]) + np.arange(FLANK)
        )
        query_bases = codes.data.take(
            query_starts[:, None] + flank_offsets, mode="clip"
        )
        is_match = (
            query_bases
            == self._codes.data.take(
                variant_starts[:, None] + flank_offsets, mode="clip"
            )
        ) & (query_bases != UNKNOWN_BASE)
        return (
            np.lib.stride_tricks.sliding_window_view(is_match, FLANK, axis=1)[
                :, :: FLANK // 4
            ]
            .sum(2)
            .max(1)
        )

    def _equal_codons(
        self,
        codes: Letters,
        residues: np.ndarray,
        rows: np.ndarray,
        variants: np.ndarray,
        origins: np.ndarray,
    ) -> Letters:
        """For each diagonal, return the indices of variant codons that encode the same residue as the query."""
        skipped = np.maximum(codes.offsets[rows] - origins + 2, 0) // 3
        counts = (
            np.minimum(self._codes.lengths[variants], codes.offsets[rows + 1] - origins)
            // 3
            - skipped
        )
        # End each diagonal with a sentinel codon that never matches, so runs cannot cross into the next diagonal.
        codon_offsets = 3 * concat_ranges(skipped, counts + 1)
        bounds = np.append(0, np.cumsum(counts + 1))
        variant_residues = self._residues.take(
            np.repeat(self._codes.offsets[variants], counts + 1) + codon_offsets,
            mode="clip",
        )
        query_residues = residues.take(
            np.repeat(origins, counts + 1) + codon_offsets, mode="clip"
        )
        is_match = (variant_residues == query_residues) & (
            variant_residues < proteins.UNKNOWN
        )
        is_match[bounds[1:] - 1] = False
        run_starts, run_ends = (
            np.flatnonzero(np.diff(is_match, prepend=False)).reshape(-1, 2).T
        )
        match_indices = concat_ranges(
            run_starts, (run_ends - run_starts) * (run_ends - run_starts >= _CODON_RUN)
        )
        return Letters(
            codon_offsets[match_indices] // 3, np.searchsorted(match_indices, bounds)
        )
