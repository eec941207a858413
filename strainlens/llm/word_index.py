"""Exact k-nearest-neighbour search by TF-IDF cosine similarity over all words, for document-length queries.

Most words have a short posting list, which is cheaper to scan than to bound. The few long lists account for nearly
all the work, so they are stored in blocks with per-block maxima. The short lists give every example a partial score.
Fully scoring the best candidates gives a lower bound on the k-th best score, and a block of the long lists is
scanned only if its maxima show that one of its examples could reach that bound. Blocks are scored in single
precision, and the few remaining candidates are rescored in double precision.

All Python workers on an executor build their index concurrently, so it is built in chunks that need little memory
beyond the index itself. Chunking does not affect the result.
"""

from collections.abc import Callable
from io import BytesIO
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from strainlens.llm.arrays import (
    to_binary_array,
    flatten_binary_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_offsets,
    chunk_row_ranges,
)
from strainlens.llm.block_max import BLOCK_SIZE, SCORE_DECIMALS, SparseRows
from strainlens.llm.toxic_terms import to_count_matrix

_QUERIES_PER_PASS, _PAIRS_PER_PASS = 128, 256
_POSTINGS_PER_PASS = 1 << 17

# Each term range needs a scan of all postings, so large samples use wider ranges rather than more of them.
_MAX_TERM_RANGES = 32

Weighting = Callable[[SparseRows], SparseRows]


class WordIndex(NamedTuple):
    """Inverted index with binary posting lists (``holders``) and per-example L2 normalisation factors (``scales``).

    Before normalisation, most postings of a term have the same weight. They are sorted by weight, so ``runs`` stores
    the weights run-length encoded. The longest lists are also stored densely in ``blocks``, with a matrix per block
    and a row per example. ``columns`` maps their terms to matrix columns and all other terms to -1. ``maxima`` has a
    row of maximum weights per block. ``remainders`` holds the residuals from rounding ``blocks`` to single precision.
    """

    holders: pa.Array
    runs: SparseRows
    scales: np.ndarray
    columns: np.ndarray
    blocks: np.ndarray
    remainders: np.ndarray
    maxima: np.ndarray

    @classmethod
    def of(
        cls,
        examples: SparseRows,
        term_count: int,
        long_lists: int = 256,
        weigh: Weighting = lambda rows: rows,
    ) -> "WordIndex":
        """Build an index from vectors of positive weights. Bounds are tightest when similar examples are adjacent.

        To save memory, ``examples`` may hold counts instead. ``weigh`` must then convert any subset of them to weights.
        """
        doc_freqs = np.zeros(term_count, np.int64)
        for start in range(0, len(examples.terms), _POSTINGS_PER_PASS):
            np.add.at(doc_freqs, examples.terms[start : start + _POSTINGS_PER_PASS], 1)
        dense_terms = np.argsort(-doc_freqs, kind="stable")[:long_lists]
        columns = np.full(term_count, -1, np.int32)
        columns[dense_terms] = np.arange(len(dense_terms))

        capacity = BLOCK_SIZE * max(-(-examples.count // BLOCK_SIZE), 1)
        postings, runs = _build_posting_lists(
            examples, weigh, lengths_to_offsets(doc_freqs), np.min_scalar_type(capacity)
        )
        scales, *block_arrays = _build_dense_postings(
            examples, weigh, columns, capacity, len(dense_terms)
        )
        return cls(postings, runs, scales, columns, *block_arrays)

    def nearest(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's ``k`` nearest examples and their cosines, best first, breaking ties by lowest index.

        If fewer than ``k`` examples share a term with the query, the result is padded with index -1 and cosine 0.
        """
        neighbours = np.full((queries.count, k), -1)
        cosines = np.zeros((queries.count, k))
        non_empty = np.flatnonzero(np.diff(queries.offsets))
        score_buffer = np.empty(
            (min(len(non_empty), _QUERIES_PER_PASS), len(self.blocks) * BLOCK_SIZE)
        )
        for start in range(0, len(non_empty), _QUERIES_PER_PASS):
            rows = non_empty[start : start + _QUERIES_PER_PASS]
            query_indices, example_indices, scores = self._contenders(
                queries.take(rows), k, score_buffer[: len(rows)]
            )
            ranks = np.arange(len(query_indices)) - np.searchsorted(
                query_indices, query_indices
            )
            top_k = np.lexsort((-scores, query_indices))[ranks < k]
            positions = rows[query_indices[top_k]], ranks[ranks < k]
            neighbours[positions], cosines[positions] = (
                example_indices[top_k],
                scores[top_k],
            )
        return neighbours, cosines

    def _contenders(
        self, queries: SparseRows, k: int, scores: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return sorted (query, example, cosine) arrays for a superset of the top ``k``. Overwrites ``scores``."""
        columns = self.columns[queries.terms]
        dense_queries = np.zeros((queries.count, self.blocks.shape[2]))
        is_short = columns < 0
        dense_queries[
            offsets_to_row_indices(queries.offsets)[~is_short], columns[~is_short]
        ] = queries.weights[~is_short]
        sparse_queries = SparseRows(
            lengths_to_offsets(is_short)[queries.offsets],
            queries.terms[is_short],
            queries.weights[is_short],
        )
        self._read_short_lists(sparse_queries, scores)

        approx_scores = scores.astype(np.float32).reshape(queries.count, -1, BLOCK_SIZE)
        # The dot product of unit vectors is at most 1, so each of its terms adds at most one rounding error.
        queries_f32 = dense_queries.astype(np.float32)
        error_bound = (dense_queries.shape[1] + 2) * float(np.finfo(np.float32).eps)
        block_argmax = approx_scores.argmax(2)
        block_max = np.take_along_axis(approx_scores, block_argmax[..., None], 2)[
            ..., 0
        ]
        thresholds = np.maximum(
            self._assured(dense_queries, block_argmax, block_max, k) - 2 * error_bound,
            0,
        ).astype(np.float32)[:, None]
        needs_scan = block_max + dense_queries @ self.maxima.T > thresholds
        for block in np.flatnonzero(needs_scan.any(0)):
            active_rows = np.flatnonzero(needs_scan[:, block])
            active_rows = (
                slice(None) if 2 * len(active_rows) > queries.count else active_rows
            )
            approx_scores[active_rows, block] += self._block_cosines(
                queries_f32[active_rows], block
            )
        candidates = np.flatnonzero(approx_scores > thresholds[..., None])
        candidates = candidates[
            _top_k_candidate_mask(
                candidates // scores.shape[1],
                approx_scores.take(candidates),
                k,
                2 * error_bound,
            )
        ]
        query_indices, example_indices = np.divmod(candidates, scores.shape[1])
        cosines = scores[query_indices, example_indices]
        for start in range(0, len(candidates), _PAIRS_PER_PASS):
            chunk = slice(start, start + _PAIRS_PER_PASS)
            positions = np.divmod(example_indices[chunk], BLOCK_SIZE)
            weights = np.add(
                self.blocks[positions], self.remainders[positions], dtype=np.float64
            )
            cosines[chunk] += np.vecdot(weights, dense_queries[query_indices[chunk]])
        return query_indices, example_indices, cosines.round(SCORE_DECIMALS)

    def _read_short_lists(self, queries: SparseRows, scores: np.ndarray) -> None:
        terms = pa.array(queries.terms)
        index_dtype = np.min_scalar_type(len(self.scales))
        run_bounds, lengths, weights = self.runs.take(queries.terms)
        products = weights * np.repeat(queries.weights, np.diff(run_bounds))
        for row, (start, end) in enumerate(pairwise(queries.offsets.tolist())):
            postings = flatten_binary_array(
                self.holders.take(terms.slice(start, end - start)), index_dtype
            )[0]
            runs = slice(run_bounds[start], run_bounds[end])
            sums = np.bincount(
                postings, np.repeat(products[runs], lengths[runs]), len(self.scales)
            )
            np.multiply(sums, self.scales, out=scores[row])

    def _assured(
        self,
        dense_queries: np.ndarray,
        block_argmax: np.ndarray,
        block_max: np.ndarray,
        k: int,
    ) -> np.ndarray:
        """Return a lower bound, up to rounding, on the k-th best cosine by scoring each top block's best candidate."""
        if len(self.blocks) < k:
            return np.zeros(len(dense_queries))
        rows = np.arange(len(dense_queries))[:, None]
        top_blocks = np.argsort(-block_max, axis=1)[:, : 2 * k]
        full_scores = (
            block_max[rows, top_blocks]
            + (
                self.blocks[top_blocks, block_argmax[rows, top_blocks]]
                @ dense_queries[..., None]
            )[..., 0]
        )
        return np.sort(full_scores, axis=1)[:, -k]

    def _block_cosines(self, dense_queries: np.ndarray, block: int) -> np.ndarray:
        return dense_queries @ self.blocks[block].T


def _build_posting_lists(
    examples: SparseRows, weigh: Weighting, offsets: np.ndarray, index_dtype: np.dtype
) -> tuple[pa.Array, SparseRows]:
    """Build ``holders`` and ``runs`` for posting lists that start at ``offsets``, sorting one term range at a time."""
    postings = np.empty(offsets[-1], index_dtype)
    starts = []
    weights = [np.empty(0)]
    for start, end in chunk_row_ranges(
        offsets, max(_POSTINGS_PER_PASS, -(-len(postings) // _MAX_TERM_RANGES))
    ):
        positions = np.flatnonzero((examples.terms >= start) & (examples.terms < end))
        chunk = weigh(
            SparseRows(
                np.searchsorted(positions, examples.offsets),
                examples.terms[positions],
                examples.weights[positions],
            )
        )
        order = np.argsort(
            chunk.weights / (2 * chunk.weights.max(initial=1)) + chunk.terms
        )
        postings[offsets[start] : offsets[end]] = offsets_to_row_indices(chunk.offsets)[
            order
        ]
        run_starts = run_offsets(chunk.terms[order], chunk.weights[order])[:-1]
        starts.append(offsets[start] + run_starts)
        weights.append(chunk.weights[order[run_starts]])
    bounds = np.concatenate([*starts, offsets[-1:]])
    runs = SparseRows(
        np.searchsorted(bounds, offsets), np.diff(bounds), np.concatenate(weights)
    )
    return to_binary_array(postings, offsets), runs


def _build_dense_postings(
    examples: SparseRows,
    weigh: Weighting,
    columns: np.ndarray,
    capacity: int,
    num_columns: int,
) -> tuple[np.ndarray, ...]:
    """Build ``scales``, ``blocks``, ``remainders`` and ``maxima``, one chunk of examples at a time."""
    scales = np.zeros(capacity)
    maxima = np.zeros((capacity // BLOCK_SIZE, num_columns))
    blocks, remainders = (
        np.zeros((capacity // BLOCK_SIZE, BLOCK_SIZE, num_columns), np.float32)
        for _ in range(2)
    )
    for start, end in chunk_row_ranges(examples.offsets, _POSTINGS_PER_PASS):
        chunk = weigh(examples.take(np.arange(start, end)))
        norms = chunk.norms()
        is_long = columns[chunk.terms] >= 0
        np.divide(1, norms, out=scales[start:end], where=norms > 0)
        example_indices = start + offsets_to_row_indices(chunk.offsets)[is_long]
        column_indices = columns[chunk.terms[is_long]]
        weights = chunk.weights[is_long] * scales[example_indices]
        cells = (*np.divmod(example_indices, BLOCK_SIZE), column_indices)
        blocks[cells] = weights
        remainders[cells] = weights - blocks[cells]
        np.maximum.at(maxima, (example_indices // BLOCK_SIZE, column_indices), weights)
    return scales, blocks, remainders, maxima


def _top_k_candidate_mask(
    query_indices: np.ndarray, cosines: np.ndarray, k: int, tolerance: float
) -> np.ndarray:
    """Flag the cosines in, or within ``tolerance`` of, their query's top ``k``. ``query_indices`` must be ascending."""
    keys = 4.0 * query_indices - cosines
    return (
        keys
        <= np.sort(keys).take(
            lengths_to_offsets(np.bincount(query_indices))[query_indices] + k - 1,
            mode="clip",
        )
        + tolerance
    )


def pack_examples(example_terms: DataFrame) -> tuple[bytes, np.ndarray]:
    """Return a bounded sample's ``terms`` and ``counts`` as Parquet (far smaller than its index) and each ``draw``.

    Examples are sorted by most frequent term and length, so those in a block tend to share a language and size.
    """
    top_term_expr = (
        "get(terms, int(array_position(counts, array_max(counts))) - 1) AS commonest"
    )
    table = example_terms.selectExpr(
        top_term_expr, "size(terms) AS size", "draw", "terms", "counts"
    ).toArrow()
    order = pc.sort_indices(
        table, [(name, "ascending") for name in ("commonest", "size", "draw")]
    ).to_numpy()
    sizes, text_hashes = (table[name].to_numpy()[order] for name in ("size", "draw"))
    table, buffer = table.select(["terms", "counts"]).combine_chunks(), BytesIO()
    writer_options = {
        "compression": "zstd",
        "use_dictionary": False,
        "column_encoding": "DELTA_BINARY_PACKED",
    }
    with pq.ParquetWriter(buffer, table.schema, **writer_options) as writer:
        for start, end in chunk_row_ranges(
            lengths_to_offsets(sizes), _POSTINGS_PER_PASS
        ):
            writer.write_table(table.take(order[start:end]))
    return buffer.getvalue(), text_hashes


def unpack_examples(packed: bytes, term_mask: np.ndarray) -> SparseRows:
    """Deserialise the counts from ``pack_examples``, restricted to ``term_mask``, into the smallest integer dtypes."""
    parquet_file = pq.ParquetFile(pa.BufferReader(packed))
    lengths, terms, counts = ([np.empty(0, np.uint8)] for _ in range(3))
    for row_group in range(parquet_file.num_row_groups):
        chunk = to_count_matrix(
            parquet_file.read_row_group(row_group, use_threads=False)
        ).restricted(term_mask)
        for parts, values in (
            (lengths, np.diff(chunk.offsets)),
            (terms, chunk.terms),
            (counts, chunk.weights),
        ):
            parts.append(values.astype(np.min_scalar_type(values.max(initial=0))))
    return SparseRows(
        lengths_to_offsets(np.concatenate(lengths)),
        np.concatenate(terms),
        np.concatenate(counts),
    )
