"""Seed extension: align each read to the genome window around a band of seeded diagonals."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from strainlens.functions.banded import UNANCHORED, Scoring, align
from strainlens.functions.batches import concat_ranges, append_columns
from strainlens.functions.dna import PADDING_CHAR
from strainlens.functions.letters import BASE_LETTERS, UNKNOWN_BASE, Letters

# How far a window extends past the seeded diagonals. The part of a read after a longer gap has its own seed.
MARGIN = 32

# A full-length ungapped alignment with at most this many mismatches is accepted as is.
MAX_UNGAPPED_MISMATCHES = 2

# Four times the standard short-read scores, but with a low gap extension penalty.
READ_SCORING = Scoring(match=4, mismatch=16, gap=27, gap_letter=1, clip=20)

MIN_ALIGNED_BASES = 30
BASES_PER_EDIT = 10

# An alignment spans ``pos`` (1-based) to ``stop`` (exclusive). ``edits`` counts every base in a gap.
_ALIGNMENT_INT_COLUMNS = ("strand", "contig", "pos", "stop", "edits", "merit")
_BASES_PER_PASS = 1 << 20

# An alignment starts ``skipped`` bases into its window and covers ``span`` bases. ``events`` counts each gap once.
_COUNT_COLUMNS = ("skipped", "span", "aligned", "edits", "events", "merit")


class Bands(NamedTuple):
    """Seeded diagonals ``low`` to ``high``: candidate start positions of a read's ``strand`` on a ``contig``."""

    strand: np.ndarray
    contig: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, rows: np.ndarray) -> "Bands":
        """Select bands by row index, in the given order."""
        return Bands(*(values[rows] for values in self))


def align_ungapped(strands: Letters, genome: Letters, bands: Bands) -> pa.RecordBatch:
    """Return all full-length ungapped alignments within the bands. ``strands`` and ``genome`` hold base codes."""
    lengths, low = strands.lengths[bands.strand], np.maximum(bands.low, 0)
    counts = np.maximum(
        np.minimum(bands.high, genome.lengths[bands.contig] - lengths) - low + 1, 0
    )
    strand, contig, lengths = (
        np.repeat(values, counts) for values in (bands.strand, bands.contig, lengths)
    )
    starts = concat_ranges(low, counts)
    mismatches = np.zeros(len(strand), np.int64)
    for length in np.unique(lengths):
        read_windows, genome_windows = (
            np.lib.stride_tricks.sliding_window_view(sequences.data, length)
            for sequences in (strands, genome)
        )
        same_length_rows = np.flatnonzero(lengths == length)
        for chunk in np.array_split(
            same_length_rows, 1 + len(same_length_rows) * length // _BASES_PER_PASS
        ):
            read = read_windows[strands.offsets[strand[chunk]]]
            reference = genome_windows[genome.offsets[contig[chunk]] + starts[chunk]]
            mismatches[chunk] = ((read != reference) | (read == UNKNOWN_BASE)).sum(
                axis=1
            )
    scores = READ_SCORING.match * (2 * lengths - mismatches)
    is_accepted = mismatches <= MAX_UNGAPPED_MISMATCHES
    int_columns = [strand, contig, starts + 1, starts + 1 + lengths, mismatches, scores]
    return _build_alignment_batch(
        [values[is_accepted] for values in int_columns],
        _format_cigar_op(lengths[is_accepted], "M"),
    )


def align_gapped(
    strands: Letters, genome: Letters, bands: Bands, long_gaps: bool
) -> Iterator[pa.RecordBatch]:
    """Yield each band's best alignment, allowing gaps and clipping, if it meets the length and identity thresholds.

    If ``long_gaps`` is set, a gap counts as one difference; otherwise each of its bases does.
    """
    window_sizes = strands.lengths[bands.strand] + bands.high - bands.low + 2 * MARGIN
    for rows in np.split(
        np.arange(len(window_sizes)),
        np.flatnonzero(np.diff(np.cumsum(window_sizes) // _BASES_PER_PASS)) + 1,
    ):
        chunk = bands.take(rows)
        codes = strands.take(bands.strand[rows])
        positions = concat_ranges(chunk.low - MARGIN, window_sizes[rows])
        contigs = np.repeat(chunk.contig, window_sizes[rows])
        window_bases = BASE_LETTERS[
            genome.data.take(genome.offsets[contigs] + positions, mode="clip")
        ]
        window_bases[(positions < 0) | (positions >= genome.lengths[contigs])] = ord(
            PADDING_CHAR
        )
        reads = Letters(BASE_LETTERS[codes.data], codes.offsets)
        windows = Letters(window_bases, np.append(0, np.cumsum(window_sizes[rows])))
        (extended,) = extend_candidates(
            [pa.record_batch({"read": reads.as_array(), "window": windows.as_array()})]
        )
        skipped, span, aligned, edits, events, scores = (
            extended[name].to_numpy() for name in _COUNT_COLUMNS
        )
        pos = chunk.low - MARGIN + skipped + 1
        differences = events if long_gaps else edits
        alignments = _build_alignment_batch(
            [chunk.strand, chunk.contig, pos, pos + span, edits, scores],
            extended["cigar"],
        )
        yield alignments.filter(
            (aligned >= MIN_ALIGNED_BASES) & (differences * BASES_PER_EDIT <= aligned)
        )


def extend_candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``read`` and ``window`` with their best alignment's counts and CIGAR, allowing gaps and clipping."""
    for batch in batches:
        reads = Letters.of(batch["read"])
        windows = Letters.of(batch["window"])
        counts, cigars = _summarise_alignments(
            align(reads, windows, READ_SCORING, *np.full((2, len(batch)), UNANCHORED)),
            reads.lengths,
        )
        count_columns = dict(
            zip(_COUNT_COLUMNS, np.stack(counts).astype(np.int32), strict=True)
        )
        yield append_columns(
            batch.drop_columns(["read", "window"]), **count_columns, cigar=cigars
        )


def _build_alignment_batch(
    int_columns: list[np.ndarray], cigars: pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(
        [*(values.astype(np.int32) for values in int_columns), cigars],
        [*_ALIGNMENT_INT_COLUMNS, "cigar"],
    )


def _summarise_alignments(
    found: pa.RecordBatch, read_lengths: np.ndarray
) -> tuple[list, pa.Array]:
    """Compute the count columns and CIGAR strings for the alignments in ``found``."""
    paths = Letters.of(found["path"])
    inserted, deleted, matches = (paths.row_sums(paths.data == op) for op in b"ID=")
    in_gap = np.isin(paths.data, list(b"ID"))
    operations = np.where(in_gap, paths.data, np.uint8(ord("M")))
    is_run_start = np.append(operations != np.roll(operations, 1), True)
    is_run_start[paths.offsets] = True
    bounds = np.flatnonzero(is_run_start)
    aligned = paths.lengths - inserted - deleted
    events = aligned - matches + paths.row_sums(is_run_start[:-1] & in_gap)
    counts = [
        found["skipped"],
        aligned + deleted,
        aligned,
        paths.lengths - matches,
        events,
        found["score"],
    ]

    runs = _format_cigar_op(
        np.diff(bounds),
        Letters(operations[bounds[:-1]], np.arange(len(bounds))).as_array(),
    )
    aligned_cigars = pc.binary_join(
        pa.ListArray.from_arrays(
            np.searchsorted(bounds, paths.offsets).astype(np.int32), runs
        ),
        "",
    )
    left_clip_lengths = found["clipped"].to_numpy() * (paths.lengths > 0)
    left_clips, right_clips = (
        pc.if_else(n > 0, _format_cigar_op(n, "S"), "")
        for n in (
            left_clip_lengths,
            read_lengths - left_clip_lengths - aligned - inserted,
        )
    )
    return counts, pc.binary_join_element_wise(
        left_clips, aligned_cigars, right_clips, ""
    )


def _format_cigar_op(lengths: np.ndarray, operations: pa.Array | str) -> pa.Array:
    return pc.binary_join_element_wise(pc.cast(lengths, pa.string()), operations, "")
