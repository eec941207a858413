"""Exact nearest-neighbour search in a codebook by slicing space along every axis (Nene and Nayar, TPAMI 1997).

Entries are sorted in each dimension, and every prefix of that order is stored as a bitmask. The entries within
a radius of a coordinate are then the difference of two masks, and those in the hypercube around a query point
are the AND of these slices. Distances are computed only for entries inside the hypercube.
"""

from typing import NamedTuple

import numpy as np

_MASK_DTYPE = np.dtype("<u8")
_UNREACHABLE = np.iinfo(np.int64).max


class SliceIndex(NamedTuple):
    """Nearest-neighbour index over integer ``entries``, with sorted ``coordinates`` and prefix masks per dimension."""

    entries: np.ndarray
    coordinates: np.ndarray
    prefix_masks: np.ndarray
    initial_radius: int

    @classmethod
    def of(cls, entries: np.ndarray) -> "SliceIndex":
        """Index one or more entries. The initial radius is half their median nearest-neighbour distance."""
        num_entries, num_dims = entries.shape
        entry_masks = np.packbits(
            np.eye(num_entries, -(-num_entries // 64) * 64, dtype=bool),
            axis=1,
            bitorder="little",
        ).view(_MASK_DTYPE)
        prefix_masks = np.zeros(
            (num_dims, num_entries + 1, entry_masks.shape[1]), _MASK_DTYPE
        )
        prefix_masks[:, 1:] = np.bitwise_or.accumulate(
            entry_masks[np.argsort(entries.T)], axis=1
        )
        nearest_dists = np.sort(np.linalg.norm(entries[:, None] - entries, axis=2))[
            :, min(1, num_entries - 1)
        ]
        return cls(
            entries,
            np.sort(entries.T),
            prefix_masks,
            int(np.median(nearest_dists)) // 2,
        )

    def in_cubes(self, points: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """Return a bitmask for each point of the entries within its radius in every dimension."""
        cube_masks = np.tile(self.prefix_masks[0, -1], (len(points), 1))
        for values, coordinates, masks in zip(
            points.T, self.coordinates, self.prefix_masks, strict=True
        ):
            starts = np.searchsorted(coordinates, values - radii)
            ends = np.searchsorted(coordinates, values + radii, "right")
            cube_masks &= masks[ends] ^ masks[starts]
        return cube_masks

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and squared distance of each point's nearest entry, breaking ties by lowest index.

        The search radius doubles while the hypercube is empty. If the best candidate is farther away than the
        radius, the radius grows to that distance, which guarantees that no entry outside the hypercube is as close.
        """
        best_indices = np.zeros(len(points), np.int64)
        min_sq_dists = np.full(len(points), _UNREACHABLE)
        visited = np.zeros((len(points), self.prefix_masks.shape[2]), _MASK_DTYPE)
        pending = np.arange(len(points))
        radii = np.full(len(points), self.initial_radius)
        while len(pending):
            candidate_masks = self.in_cubes(points[pending], radii) & ~visited[pending]
            visited[pending] |= candidate_masks
            is_candidate = np.unpackbits(
                candidate_masks.view(np.uint8),
                axis=1,
                count=len(self.entries),
                bitorder="little",
            )
            positions, candidates = np.nonzero(is_candidate)
            self._measure(
                points, pending[positions], candidates, best_indices, min_sq_dists
            )
            dist_bounds = np.ceil(np.sqrt(min_sq_dists[pending])).astype(np.int64)
            next_radii = np.where(
                min_sq_dists[pending] == _UNREACHABLE, 2 * radii + 1, dist_bounds
            )
            pending = pending[next_radii > radii]
            radii = next_radii[next_radii > radii]
        return best_indices, min_sq_dists

    def _measure(
        self,
        points: np.ndarray,
        rows: np.ndarray,
        candidates: np.ndarray,
        best_indices: np.ndarray,
        min_sq_dists: np.ndarray,
    ) -> None:
        deltas = points[rows] - self.entries[candidates]
        prev_sq_dists = min_sq_dists[rows]
        sq_dists = np.einsum("ij,ij->i", deltas, deltas)
        np.minimum.at(min_sq_dists, rows, sq_dists)
        best_indices[rows[sq_dists < prev_sq_dists]] = len(self.entries)
        is_nearest = sq_dists == min_sq_dists[rows]
        np.minimum.at(best_indices, rows[is_nearest], candidates[is_nearest])
