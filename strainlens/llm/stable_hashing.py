"""LSH with quantised Gaussian projections (Datar, Immorlica, Indyk and Mirrokni, SoCG 2004) on compact sketches.

Each projection of a unit vector is quantised into bins, and nearby vectors tend to fall into the same bin. A sketch
stores one bit per projection: the parity of the bin index. Each hash table buckets by a subset of those bits, so the
sketch alone determines a vector's bucket in every table, and two sketches determine where they first collide.

Tables are grouped into families that share some projections. Vectors that match on the shared bits form a region, and
every bucket of the family lies within one region. A sketch is therefore shuffled once per family, not once per table.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import count, pairwise
from math import ceil, comb, log, log1p, pi, sqrt

import numpy as np

from strainlens.llm.arrays import lengths_to_offsets, run_offsets

# Target number of unrelated vectors per region (an upper bound) and per bucket.
REGION_SIZE, _BUCKET_SIZE = 1 << 17, 12

# Expected number of collisions within a family for a pair at the threshold, given that it shares a region.
_MIN_COLLISIONS = 2

_FEWEST_SHARED, _MOST_OWN = 5, 20
_ENTRIES_PER_SORT = 1 << 16
_PAIRS_PER_PASS = 1 << 14
_ROW_BITS = 32


@dataclass(frozen=True)
class StableHashing:
    """LSH scheme with ``families`` groups of ``tables`` hash tables each.

    Each table uses ``shared`` family-wide and ``own`` table-specific projections, quantised into bins of ``width``.
    A sketch has ``words`` 64-bit words. Pairs with a Hamming distance above ``most_differences`` are not candidates.
    """

    families: int
    tables: int
    shared: int
    own: int
    width: float
    words: int
    most_differences: int
    seed: int = 0

    @classmethod
    def sized_for(
        cls, num_vectors: int, min_cosine: float, miss_rate: float
    ) -> "StableHashing":
        """Choose parameters that keep buckets small and limit false negatives at ``min_cosine`` to ``miss_rate``."""
        radius = max(sqrt(2 - 2 * min_cosine), 0.01)
        width = 5 * radius
        p_flip_near = _bit_flip_probability(radius / width)
        p_flip_far = _bit_flip_probability(sqrt(2) / width)
        region_bits, bucket_bits = (
            ceil(log(max(num_vectors, 1) / size) / -log1p(-p_flip_far))
            for size in (REGION_SIZE, _BUCKET_SIZE)
        )
        shared_bits = max(region_bits, _FEWEST_SHARED)
        table_bits = min(max(bucket_bits - shared_bits, 1), _MOST_OWN)
        num_tables = ceil(_MIN_COLLISIONS / (1 - p_flip_near) ** table_bits)
        num_words = 4 * ceil((shared_bits + table_bits) / 24)

        num_bits = 64 * num_words
        hamming_pmf = np.array(
            [
                comb(num_bits, k) * p_flip_near**k * (1 - p_flip_near) ** (num_bits - k)
                for k in range(num_bits)
            ]
        )
        max_hamming = int(
            np.flatnonzero(np.cumsum(hamming_pmf[::-1])[::-1] > miss_rate / 4)[-1]
        )
        p_region = _collision_probabilities(num_bits, shared_bits, max_hamming)
        p_bucket = _collision_probabilities(
            num_bits - shared_bits, table_bits, max_hamming
        )
        p_miss = 1 - p_region * (1 - (1 - p_bucket) ** num_tables)
        miss_budget = miss_rate - hamming_pmf[max_hamming + 1 :].sum()
        num_families = next(
            n
            for n in count(1)
            if hamming_pmf[: max_hamming + 1] @ p_miss**n <= miss_budget
        )
        return cls(
            num_families,
            num_tables,
            shared_bits,
            table_bits,
            width,
            num_words,
            max_hamming,
        )

    def sketches(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return a sketch of ``words`` 64-bit words for each unit vector."""
        rng = np.random.default_rng([self.seed, unit_vectors.shape[1]])
        num_bits = 64 * self.words
        directions = rng.standard_normal((unit_vectors.shape[1], num_bits))
        shifts = rng.random(num_bits)
        bins = np.floor(unit_vectors @ (directions / self.width) + shifts).astype(
            np.int32
        )
        return _pack_bits(bins & 1)

    @cached_property
    def shared_masks(self) -> np.ndarray:
        """Masks of the sketch bits that form the region key, one per family."""
        return self._masks(self._picks[0])

    @cached_property
    def own_masks(self) -> np.ndarray:
        """Masks of the sketch bits that form the bucket key within a region, one per family and table."""
        return self._masks(self._picks[1])

    def candidates(
        self,
        sketches: np.ndarray,
        clique_ids: np.ndarray,
        sides: np.ndarray,
        family: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of row pairs from one region whose sketches are close and first collide in ``family``.

        Rows in the same clique are never paired. ``sides`` is all 0 for a self-join, or -1 and 1 to pair only rows
        from opposite join sides. Rows that would collide with each other in many tables are compared just once.
        """
        order = np.argsort(clique_ids)
        clique_ids, sides = (
            np.unique(clique_ids[order], return_inverse=True)[1],
            sides[order],
        )
        sketches = sketches.take(order, 0)
        sketch_bytes = sketches.view(np.uint8).T.copy()
        is_high_collision = _flag_high_collision_rows(
            self._buckets(sketch_bytes, family, range(min(self.tables, 3))),
            clique_ids,
            self.tables,
        )

        def iter_close_pairs() -> (
            Iterator[tuple[np.ndarray, np.ndarray, np.ndarray | None]]
        ):
            high_collision_rows = np.flatnonzero(is_high_collision)
            for left, right, _ in self._close_pairs(
                np.zeros(len(high_collision_rows), np.int64),
                high_collision_rows,
                sketches,
                clique_ids,
                sides,
            ):
                yield left, right, None
            group_ids = np.where(is_high_collision, -1, clique_ids)
            batch_size = ceil(_ENTRIES_PER_SORT / len(order))
            rows = np.append(high_collision_rows, np.flatnonzero(~is_high_collision))
            grouped_bytes = sketch_bytes.take(rows, 1)
            for start in range(0, self.tables, batch_size):
                buckets = self._buckets(
                    grouped_bytes,
                    family,
                    range(self.tables)[start : start + batch_size],
                )
                yield from self._close_pairs(buckets, rows, sketches, group_ids, sides)

        for left, right, buckets in iter_close_pairs():
            diff_bits = (sketches[left] ^ sketches[right]).T
            pair_indices = self._unmet_before(
                family, diff_bits, np.flatnonzero(clique_ids[left] != clique_ids[right])
            )
            collides = _matches_under_masks(
                diff_bits[:, pair_indices], self.own_masks[family]
            )
            pair_indices = pair_indices[
                (
                    collides.any(0)
                    if buckets is None
                    else collides.argmax(0) == buckets[pair_indices] >> self.own
                )
            ]
            if len(pair_indices):
                yield order[left[pair_indices]], order[right[pair_indices]]

    def _close_pairs(
        self,
        buckets: np.ndarray,
        rows: np.ndarray,
        sketches: np.ndarray,
        group_ids: np.ndarray,
        sides: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield pairs of ``rows`` from different groups that share a bucket and have close sketches, with that bucket.

        Each group's rows must be contiguous. Sorting keeps them contiguous within each bucket.
        """
        entries = np.sort((buckets << _ROW_BITS | np.arange(len(rows))).ravel())
        rows = rows.take(entries & (1 << _ROW_BITS) - 1)
        buckets = entries >> _ROW_BITS
        sketches = sketches.take(rows, 0)
        for left, right in _generate_candidate_pairs(
            buckets, group_ids.take(rows), sides.take(rows)
        ):
            hamming_by_word = np.bitwise_count(
                sketches.take(left, 0) ^ sketches.take(right, 0)
            )
            if len(
                close_indices := np.flatnonzero(
                    sum(hamming_by_word.T, np.uint16(0)) <= self.most_differences
                )
            ):
                yield rows[left[close_indices]], rows[right[close_indices]], buckets[
                    left[close_indices]
                ]

    def _unmet_before(
        self, family: int, diff_bits: np.ndarray, pair_indices: np.ndarray
    ) -> np.ndarray:
        for prev_family in range(family):
            if not len(pair_indices):
                break
            has_collided = _matches_under_masks(
                diff_bits[:, pair_indices], self.shared_masks[prev_family, None]
            )[0]
            has_collided[has_collided] = _matches_under_masks(
                diff_bits[:, pair_indices[has_collided]], self.own_masks[prev_family]
            ).any(0)
            pair_indices = pair_indices[~has_collided]
        return pair_indices

    def _buckets(
        self, sketch_bytes: np.ndarray, family: int, tables: range
    ) -> np.ndarray:
        """Return a bucket key per table and sketch: the table index followed by that table's sampled sketch bits."""
        buckets = np.repeat(
            np.array(tables, np.int32)[:, None], sketch_bytes.shape[1], 1
        )
        for bit_indices in self._picks[1][family, tables].T:
            buckets <<= 1
            buckets |= (
                sketch_bytes[bit_indices // 8]
                & (1 << bit_indices[:, None] % 8).astype(np.uint8)
                != 0
            )
        return buckets.astype(np.int64)

    @cached_property
    def _picks(self) -> tuple[np.ndarray, np.ndarray]:
        rng = np.random.default_rng(self.seed)
        family_permutations = rng.permuted(
            np.tile(np.arange(64 * self.words, dtype=np.int16), (self.families, 1)),
            axis=1,
        )
        table_permutations = rng.permuted(
            np.repeat(family_permutations[:, None, self.shared :], self.tables, 1),
            axis=2,
        )
        return (
            family_permutations[:, : self.shared],
            table_permutations[..., : self.own].copy(),
        )

    def _masks(self, bit_indices: np.ndarray) -> np.ndarray:
        return np.bitwise_or.reduce(
            _pack_bits(np.eye(64 * self.words, dtype=bool))[bit_indices], axis=-2
        )


def _bit_flip_probability(distance_in_widths: float) -> float:
    """Return the probability that a projection puts two points an odd number of bins apart, using a Fourier series."""
    frequencies = pi * np.arange(1, 200, 2)
    return float(
        0.5
        - (
            4 / frequencies**2 * np.exp(-((frequencies * distance_in_widths) ** 2) / 2)
        ).sum()
    )


def _collision_probabilities(
    num_bits: int, num_sampled: int, max_hamming: int
) -> np.ndarray:
    """Return the probability that all sampled bits match, for each Hamming distance from 0 to ``max_hamming``."""
    return np.array(
        [
            comb(num_bits - k, num_sampled) / comb(num_bits, num_sampled)
            for k in range(max_hamming + 1)
        ]
    )


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=1, bitorder="little").view("<u8")


def _matches_under_masks(diff_bits: np.ndarray, masks: np.ndarray) -> np.ndarray:
    """Return, per mask and pair, whether the two sketches match on every bit in the mask."""
    matches = np.ones((len(masks), diff_bits.shape[1]), bool)
    for word, mask_words in zip(diff_bits, masks.T, strict=True):
        matches &= word & mask_words[:, None] == 0
    return matches


def _flag_high_collision_rows(
    buckets: np.ndarray, clique_ids: np.ndarray, num_tables: int
) -> np.ndarray:
    """Flag rows whose collision count, estimated from a few tables, exceeds twice their descending rank by that count."""

    def mean_key_frequency(keys: np.ndarray) -> np.ndarray:
        _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
        return counts[inverse].reshape(keys.shape).mean(0)

    collision_counts = num_tables * (
        mean_key_frequency(buckets)
        - mean_key_frequency(buckets << _ROW_BITS | clique_ids)
    )
    order = np.argsort(-collision_counts)
    is_high_collision = np.zeros(len(clique_ids), bool)
    is_high_collision[order] = collision_counts[order] > 2 * np.arange(len(clique_ids))
    return is_high_collision


def _generate_candidate_pairs(
    buckets: np.ndarray, group_ids: np.ndarray, sides: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each position with those of later groups in its bucket, restricted to the opposite join side if set."""

    def get_run_ends(*keys: np.ndarray) -> np.ndarray:
        offsets = run_offsets(*keys)
        return offsets[1:].take(_owners(offsets))

    bucket_ends = get_run_ends(buckets)
    group_ends = get_run_ends(buckets, group_ids)
    for side in (-1, 1) if sides.any() else (0,):
        starts = group_ends
        pair_counts = bucket_ends - group_ends
        if side:
            opposite_indices = np.flatnonzero(sides == -side)
            prefix_counts = lengths_to_offsets(sides == -side)
            starts = prefix_counts[group_ends]
            pair_counts = (prefix_counts[bucket_ends] - prefix_counts[group_ends]) * (
                sides == side
            )
        probe_indices = np.flatnonzero(pair_counts > 0)
        offsets = lengths_to_offsets(pair_counts.take(probe_indices))
        shifts = starts.take(probe_indices) - offsets[:-1]
        batch_starts = np.unique(
            np.searchsorted(
                offsets, np.arange(0, offsets[-1], _PAIRS_PER_PASS), "right"
            )
            - 1
        )
        for start, end in pairwise([*batch_starts, len(probe_indices)]):
            probe_positions = start + _owners(offsets[start : end + 1] - offsets[start])
            match_positions = shifts.take(probe_positions) + np.arange(
                offsets[start], offsets[end]
            )
            yield probe_indices.take(probe_positions), (
                opposite_indices.take(match_positions) if side else match_positions
            )


def _owners(offsets: np.ndarray) -> np.ndarray:
    """Return each position's run index. Runs must be non-empty. For many short runs, cumsum is faster than repeat."""
    steps = np.zeros(offsets[-1], np.int64)
    steps[offsets[1:-1]] = 1
    return np.cumsum(steps, out=steps)
