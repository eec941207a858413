"""Exact nearest neighbour search over sparse unit vectors, using a block-max inverted index.

Examples are grouped into consecutive blocks, and each term's posting list stores its maximum weight per block (Ding
and Suel, SIGIR 2011). These maxima give an upper bound on a query's cosine similarity within a block. Blocks are
scored in descending order of that bound until it falls below the k-th best score, so results match a full scan.
"""

from typing import NamedTuple

import numpy as np

from strainlens.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    chunk_row_ranges,
)

BLOCK_SIZE = 128

# Round cosine similarities to this many decimals so that floating-point summation order cannot affect ties.
SCORE_DECIMALS = 12
_TERMS_PER_PASS = 1 << 12


class SparseRows(NamedTuple):
    """Rows of terms and weights in compressed sparse row (CSR) format."""

    offsets: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    @property
    def count(self) -> int:
        """The number of rows."""
        return len(self.offsets) - 1

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        """Select rows by index, in the given order."""
        lengths = np.diff(self.offsets)[row_indices]
        flat_indices = concat_ranges(self.offsets[row_indices], lengths)
        return SparseRows(
            lengths_to_offsets(lengths),
            self.terms[flat_indices],
            self.weights[flat_indices],
        )

    def restricted(self, term_mask: np.ndarray) -> "SparseRows":
        """Keep only the terms selected by ``term_mask`` and renumber them consecutively."""
        entry_mask = term_mask[self.terms]
        terms = (np.cumsum(term_mask) - 1)[self.terms[entry_mask]]
        return SparseRows(
            lengths_to_offsets(entry_mask)[self.offsets],
            terms,
            self.weights[entry_mask],
        )

    def norms(self) -> np.ndarray:
        """Return the L2 norm of each row."""
        return np.sqrt(row_sums(self.weights * self.weights, self.offsets, np.float64))

    def weighted(self, idf: np.ndarray) -> "SparseRows":
        """Convert term counts to sublinear TF-IDF weights: (1 + log count) * ``idf``."""
        return self._replace(
            weights=(1 + np.log(self.weights, dtype=np.float64)) * idf[self.terms]
        )

    def tf_idf(self, idf: np.ndarray) -> "SparseRows":
        """Return the TF-IDF vectors from ``weighted``, normalised to unit length."""
        vectors = self.weighted(idf)
        return self._replace(
            weights=vectors.weights / np.repeat(vectors.norms(), np.diff(self.offsets))
        )


class BlockMaxIndex(NamedTuple):
    """Inverted index with postings sorted by term and block. ``maxima`` has a row per term and a column per block."""

    maxima: np.ndarray
    cell_offsets: np.ndarray
    examples: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, examples: SparseRows, num_terms: int) -> "BlockMaxIndex":
        """Build an index from unit vectors. Bounds are tightest when similar examples are adjacent."""
        example_ids = offsets_to_row_indices(examples.offsets)
        num_blocks = -(-examples.count // BLOCK_SIZE)
        cells = examples.terms * num_blocks + example_ids // BLOCK_SIZE
        maxima = np.zeros(num_terms * num_blocks)
        order = np.argsort(cells, kind="stable")
        np.maximum.at(maxima, cells, examples.weights)
        cell_offsets = lengths_to_offsets(np.bincount(cells, minlength=len(maxima)))
        return cls(
            maxima.reshape(num_terms, num_blocks),
            cell_offsets,
            example_ids[order],
            examples.weights[order],
        )

    def nearest(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's ``k`` nearest examples and their cosine similarities, best first.

        Ties go to the earlier example. If fewer than ``k`` share a term, results are padded with -1 and a cosine of 0.
        """
        neighbours = np.full((queries.count, k), -1)
        cosines = np.zeros((queries.count, k))
        nonempty_rows = np.flatnonzero(np.diff(queries.offsets))
        for start, end in chunk_row_ranges(
            np.append(queries.offsets[nonempty_rows], 0), _TERMS_PER_PASS
        ):
            rows = nonempty_rows[start:end]
            batch = queries.take(rows)
            bounds = np.add.reduceat(
                self.maxima[batch.terms] * batch.weights[:, None], batch.offsets[:-1]
            )
            bounds = bounds.round(SCORE_DECIMALS)
            active = np.arange(len(rows))
            for blocks in np.argsort(-bounds, axis=1, kind="stable").T:
                bound = bounds[active, blocks[active]]
                kth_id = neighbours[rows[active], -1]
                kth_cosine = cosines[rows[active], -1]
                active = active[
                    (bound > kth_cosine)
                    | ((bound == kth_cosine) & (blocks[active] * BLOCK_SIZE < kth_id))
                ]
                if not len(active):
                    break
                query_ids = rows[active]
                candidates = np.hstack(
                    [
                        neighbours[query_ids],
                        blocks[active, None] * BLOCK_SIZE + np.arange(BLOCK_SIZE),
                    ]
                )
                scores = np.hstack(
                    [
                        cosines[query_ids],
                        self._block_cosines(batch.take(active), blocks[active]),
                    ]
                )
                top_k = np.lexsort((candidates, -scores))[:, :k]
                neighbours[query_ids], cosines[query_ids] = np.take_along_axis(
                    candidates, top_k, 1
                ), np.take_along_axis(scores, top_k, 1)
        return neighbours, cosines

    def _block_cosines(self, queries: SparseRows, blocks: np.ndarray) -> np.ndarray:
        """Compute the cosine similarity between each query and every example in its assigned block."""
        query_ids = offsets_to_row_indices(queries.offsets)
        cells = queries.terms * self.maxima.shape[1] + blocks[query_ids]
        posting_counts = self.cell_offsets[cells + 1] - self.cell_offsets[cells]
        postings = concat_ranges(self.cell_offsets[cells], posting_counts)
        bins = (
            np.repeat(query_ids * BLOCK_SIZE, posting_counts)
            + self.examples[postings] % BLOCK_SIZE
        )
        products = np.repeat(queries.weights, posting_counts) * self.weights[postings]
        return (
            np.bincount(bins, products, queries.count * BLOCK_SIZE)
            .reshape(-1, BLOCK_SIZE)
            .round(SCORE_DECIMALS)
        )
