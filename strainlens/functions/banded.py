"""Vectorised banded affine-gap alignment (Gotoh 1982) of many short sequences.

A query of n bases and a window of n + w - 1 give a band of w diagonals. Cell (i, d) of the score matrix has
consumed i bases of the query and i + d of the window.
"""

import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from strainlens.functions.batches import append_columns
from strainlens.functions.dna import PADDING_CHAR
from strainlens.functions.letters import BASE_CODES, UNKNOWN_BASE, Letters

# Sentinel entry or exit diagonal that lets an alignment start or end anywhere.
UNANCHORED = -1

# An alignment starts after ``clipped`` query bases and ``skipped`` window bases. Its ``path`` has one character per
# operation: = (match), X (mismatch), ? (unknown base), I (insertion, query only) and D (deletion, window only).
ALIGNMENT_SCHEMA = "clipped int, skipped int, score int, path string"

_ALIGNMENT_ARROW_SCHEMA = pa.schema(
    {
        "clipped": pa.int32(),
        "skipped": pa.int32(),
        "score": pa.int32(),
        "path": pa.string(),
    }
)
_MATCH_OPS = np.frombuffer(b"=X?", np.uint8)
_NEG_INF = -(1 << 28)
_CELLS_PER_PASS, _MANY_COLUMNS = 1 << 21, 64


class Scoring(NamedTuple):
    """Match score and penalties for a mismatch, gap opening, per-base gap extension and end clipping."""

    match: int
    mismatch: int
    gap: int
    gap_letter: int
    clip: int = 0


def run_length_encode(path: str) -> list[tuple[str, int]]:
    """Encode an alignment path as (operation, length) runs."""
    return [(run[0], len(run)) for run in re.findall(r"=+|X+|\?+|I+|D+", path)]


def runs_to_cigar(runs: Iterable[tuple[str, int]]) -> str:
    """Convert (operation, length) runs to a CIGAR string, merging =, X and ? into M."""
    groups = groupby(
        (run for run in runs if run[1]), lambda run: "M" if run[0] in "=X?" else run[0]
    )
    return "".join(
        f"{sum(length for _, length in group)}{operation}"
        for operation, group in groups
    )


def align_batches(
    batches: Iterator[pa.RecordBatch], scoring: Scoring
) -> Iterator[pa.RecordBatch]:
    """Replace the ``query``, ``window``, ``entry`` and ``exit`` columns with each row's best alignment.

    Leading matches on an anchored entry diagonal are always accepted, so no gap is placed within them.
    """
    for batch in batches:
        queries, windows = (Letters.of(batch[name]) for name in ("query", "window"))
        entries, exits = (batch[name].to_numpy() for name in ("entry", "exit"))
        min_insertions = np.maximum(entries - exits, 0) * (exits != UNANCHORED)
        prefix_lengths = np.minimum(
            _count_leading_matches(queries, windows, entries),
            queries.lengths - min_insertions,
        )
        suffixes = (
            Letters.of(seqs.cut(seqs.offsets[:-1] + prefix_lengths, seqs.offsets[1:]))
            for seqs in (queries, windows)
        )
        suffix_alignments = align(*suffixes, scoring, entries, exits)
        yield append_columns(
            batch.drop_columns(["query", "window", "entry", "exit"]),
            clipped=suffix_alignments["clipped"],
            skipped=suffix_alignments["skipped"],
            score=pc.add(
                suffix_alignments["score"],
                (prefix_lengths * scoring.match).astype(np.int32),
            ),
            path=pc.binary_join_element_wise(
                pc.binary_repeat("=", prefix_lengths), suffix_alignments["path"], ""
            ),
        )


def _count_leading_matches(
    queries: Letters, windows: Letters, entries: np.ndarray
) -> np.ndarray:
    query_codes = queries.codes()
    window_codes = windows.codes()[
        queries.positions(windows.offsets[:-1] + np.maximum(entries, 0))
    ]
    cum_mismatches = np.append(
        0, np.cumsum((query_codes != window_codes) | (query_codes == UNKNOWN_BASE))
    )
    return queries.row_sums(
        cum_mismatches[1:] == queries.per_letter(cum_mismatches[queries.offsets[:-1]])
    ) * (entries != UNANCHORED)


def align(
    queries: Letters,
    windows: Letters,
    scoring: Scoring,
    entries: np.ndarray,
    exits: np.ndarray,
) -> pa.RecordBatch:
    """Return the best alignment of each query to its window. Rows are bucketed by shape for vectorisation."""
    lengths = queries.lengths
    widths = windows.lengths - queries.lengths + 1
    bucket_keys = (2 * np.log2(lengths + 32)).astype(int) << 8 | (
        2 * np.log2(widths + 16)
    ).astype(int)
    results = [pa.RecordBatch.from_pylist([], _ALIGNMENT_ARROW_SCHEMA)]
    for bucket in (
        np.flatnonzero(bucket_keys == key) for key in np.unique(bucket_keys)
    ):
        length = lengths[bucket].max()
        width = widths[bucket].max()
        for rows in np.array_split(
            bucket,
            min(len(bucket), 1 + len(bucket) * length * width // _CELLS_PER_PASS),
        ):
            query = _to_code_matrix(queries, rows, length)
            window = _to_code_matrix(windows, rows, length + width - 1)
            matrix = _fill_score_matrix(
                query, window, widths[rows], entries[rows], scoring
            )
            query_ends, diagonals, scores = _find_best_ends(
                matrix, lengths[rows], exits[rows], scoring
            )
            clipped, skipped, paths = _traceback(
                matrix, query, window, entries[rows], query_ends, diagonals, scoring
            )
            results.append(
                pa.record_batch(
                    [clipped, skipped, scores, paths], _ALIGNMENT_ARROW_SCHEMA.names
                ).cast(_ALIGNMENT_ARROW_SCHEMA)
            )
    return pa.concat_batches(results).take(
        np.argsort(np.argsort(bucket_keys, kind="stable"))
    )


def _to_code_matrix(seqs: Letters, rows: np.ndarray, length: int) -> np.ndarray:
    """Return base codes, one column per sequence. Padding and out-of-range positions get a code above UNKNOWN_BASE."""
    positions = seqs.offsets[rows] + np.arange(length)[:, None]
    bases = np.full(positions.shape, ord(PADDING_CHAR), np.uint8)
    in_bounds = positions < seqs.offsets[rows + 1]
    bases[in_bounds] = seqs.data[positions[in_bounds]]
    return BASE_CODES[bases] + (bases == ord(PADDING_CHAR))


def _substitution_scores(
    query: np.ndarray, window: np.ndarray, scoring: Scoring
) -> np.ndarray:
    mismatch_scores = np.where(
        window > UNKNOWN_BASE, np.int32(_NEG_INF), np.int32(-scoring.mismatch)
    )
    return np.where(
        (query == window) & (query < UNKNOWN_BASE),
        np.int32(scoring.match),
        mismatch_scores,
    )


def _fill_score_matrix(
    query: np.ndarray,
    window: np.ndarray,
    widths: np.ndarray,
    entries: np.ndarray,
    scoring: Scoring,
) -> np.ndarray:
    """Compute the score matrix, indexed by query position, diagonal and sequence. Deletions use a running maximum."""
    width = len(window) - len(query) + 1
    diagonals = np.arange(width, dtype=np.int32)[:, None]
    matrix = np.empty((len(query) + 1, width, len(entries)), "i4")
    extension_costs = diagonals * scoring.gap_letter
    restart_scores = np.where(entries == UNANCHORED, -scoring.clip, _NEG_INF).astype(
        np.int32
    )
    matrix[0] = np.where((entries == UNANCHORED) | (entries == diagonals), 0, _NEG_INF)
    insertion_scores = np.full_like(matrix[0], _NEG_INF)
    out_of_band = np.flatnonzero(diagonals >= widths)
    mismatch_scores = _substitution_scores(np.uint8(UNKNOWN_BASE), window, scoring)
    gap_costs = extension_costs[1:] + scoring.gap
    masked_query = np.where(query < UNKNOWN_BASE, query, np.uint8(255))
    match_bonus = np.int32(scoring.match + scoring.mismatch)
    for query_pos, row in enumerate(matrix):
        if query_pos:
            prev_row = matrix[query_pos - 1]
            band = slice(query_pos - 1, query_pos - 1 + width)
            np.subtract(
                np.maximum(insertion_scores[1:], prev_row[1:] - scoring.gap),
                scoring.gap_letter,
                out=insertion_scores[:-1],
            )
            np.multiply(
                window[band] == masked_query[query_pos - 1], match_bonus, out=row
            )
            row += mismatch_scores[band]
            row += prev_row
            np.maximum(
                np.maximum(row, insertion_scores, out=row), restart_scores, out=row
            )
        np.maximum(
            row[1:],
            running_maximum(row + extension_costs)[:-1] - gap_costs,
            out=row[1:],
        )
        row.put(out_of_band, _NEG_INF)
    return matrix


def running_maximum(values: np.ndarray) -> np.ndarray:
    """Compute each column's running maximum in place. With many columns, a doubling scan is faster than accumulate."""
    if values.shape[1] < _MANY_COLUMNS:
        return np.maximum.accumulate(values, out=values)
    for step in (1 << bit for bit in range((len(values) - 1).bit_length())):
        values[step:] = np.maximum(values[step:], values[:-step])
    return values


def _find_best_ends(
    matrix: np.ndarray, lengths: np.ndarray, exits: np.ndarray, scoring: Scoring
) -> tuple[np.ndarray, ...]:
    """Return the query position, diagonal and score at the end of each alignment. Ties go to the last cell."""
    query_pos = np.arange(len(matrix))[:, None]
    seq_idx = np.arange(len(lengths))
    end_scores = np.where(
        query_pos > lengths,
        4 * _NEG_INF,
        matrix.max(axis=1) - scoring.clip * (query_pos < lengths),
    )
    query_pos = np.where(
        exits == UNANCHORED, len(matrix) - 1 - end_scores[::-1].argmax(axis=0), lengths
    )
    diagonals = np.where(
        exits == UNANCHORED,
        matrix.shape[1] - 1 - matrix[query_pos, ::-1, seq_idx].argmax(axis=1),
        exits,
    )
    return (
        query_pos,
        diagonals,
        matrix[query_pos, diagonals, seq_idx] - scoring.clip * (query_pos < lengths),
    )


def _traceback(
    matrix: np.ndarray,
    query: np.ndarray,
    window: np.ndarray,
    entries: np.ndarray,
    query_ends: np.ndarray,
    diagonals: np.ndarray,
    scoring: Scoring,
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Trace back all alignments from their ends, and return the clipped and skipped base counts and the paths.

    Each iteration covers one diagonal segment and the preceding gap. Segments are maximal, so gaps are left-aligned.
    """
    positions = np.arange(len(query))[:, None]
    seq_idx = np.arange(len(query_ends))
    query_pos = query_ends
    ops = np.full(query.shape, ord("I"), np.uint8)
    deletions = np.zeros((len(matrix), len(query_ends)), np.int64)
    clipped, skipped = np.zeros((2, len(query_ends)), np.int64)
    while True:
        query_codes = query[:, seq_idx]
        window_codes = window[positions + diagonals, seq_idx]
        breaks = (
            np.diff(matrix[:, diagonals, seq_idx], axis=0)
            != _substitution_scores(query_codes, window_codes, scoring)
        ) & (positions < query_pos)
        segment_starts = (breaks * (positions + 1)).max(axis=0, initial=0)
        match_ops = _MATCH_OPS[
            np.where(
                np.maximum(query_codes, window_codes) >= UNKNOWN_BASE,
                2,
                query_codes != window_codes,
            )
        ]
        ops[:, seq_idx] = np.where(
            (positions >= segment_starts) & (positions < query_pos),
            match_ops,
            ops[:, seq_idx],
        )
        clipped[seq_idx], skipped[seq_idx] = segment_starts, segment_starts + diagonals
        is_local_start = (segment_starts == 0) | (
            matrix[segment_starts, diagonals, seq_idx] == -scoring.clip
        )
        is_active = ~np.where(
            entries[seq_idx] == UNANCHORED,
            is_local_start,
            (segment_starts == 0) & (diagonals == entries[seq_idx]),
        )
        if not is_active.any():
            return (
                clipped,
                skipped,
                _build_paths(
                    ops, (positions >= clipped) & (positions < query_ends), deletions
                ),
            )
        seq_idx = seq_idx[is_active]
        query_pos = segment_starts[is_active]
        diagonals = diagonals[is_active]
        deleted, inserted = _find_preceding_gaps(
            matrix, query_pos, diagonals, seq_idx, scoring
        )
        deletions[query_pos, seq_idx] += deleted
        query_pos = query_pos - inserted
        diagonals = diagonals + inserted - deleted


def _find_preceding_gaps(
    matrix: np.ndarray,
    query_pos: np.ndarray,
    diagonals: np.ndarray,
    seq_idx: np.ndarray,
    scoring: Scoring,
) -> tuple[np.ndarray, np.ndarray]:
    """Return (deletion, insertion) lengths: the shortest deletion giving each cell's score, else the shortest insertion."""
    width = matrix.shape[1]
    gap_lengths = np.arange(1, width)[:, None]
    pre_gap_scores = (
        matrix[query_pos, diagonals, seq_idx]
        + scoring.gap
        + scoring.gap_letter * gap_lengths
    )
    valid_deletions = (gap_lengths <= diagonals) & (
        matrix[query_pos, diagonals - gap_lengths, seq_idx] == pre_gap_scores
    )
    pre_insertion_scores = matrix[
        np.maximum(query_pos - gap_lengths, 0),
        np.minimum(diagonals + gap_lengths, width - 1),
        seq_idx,
    ]
    valid_insertions = (
        (gap_lengths <= query_pos)
        & (diagonals + gap_lengths < width)
        & (pre_insertion_scores == pre_gap_scores)
    )
    if not (valid_deletions | valid_insertions).any(axis=0).all():
        raise ValueError("No alignment leads from the entry to the exit")
    is_deletion = valid_deletions.any(axis=0)
    return (valid_deletions.argmax(axis=0) + 1) * is_deletion, (
        valid_insertions.argmax(axis=0) + 1
    ) * ~is_deletion


def _build_paths(
    ops: np.ndarray, is_aligned: np.ndarray, deletions: np.ndarray
) -> pa.Array:
    """Build each path by interleaving the operations of the aligned query bases with the deletions around them."""
    path_ops = np.full((ops.shape[1], len(ops) + len(deletions)), ord("D"), np.uint8)
    repeats = np.empty(path_ops.shape, np.int64)
    path_ops[:, 1::2], repeats[:, 1::2], repeats[:, ::2] = (
        ops.T,
        is_aligned.T,
        deletions.T,
    )
    return Letters(
        np.repeat(path_ops, repeats.ravel()), np.append(0, repeats.sum(axis=1).cumsum())
    ).as_array()
