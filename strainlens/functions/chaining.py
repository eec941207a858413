"""Anchor chaining and alignment block selection for a single contig."""

from bisect import bisect
from collections.abc import Iterator
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

from strainlens.functions.banded import Scoring, runs_to_cigar, run_length_encode

CONTIG_SCORING = Scoring(match=1, mismatch=4, gap=6, gap_letter=1, clip=5)

# Penalty for opening a block. Blocks are therefore longer than this, and a gap with a higher penalty ends a block.
BLOCK_PENALTY = 64
MIN_IDENTITY_PCT = 95

# Maximum distance between anchors in the same block, and how far a block can extend past its outermost anchors.
REACH = 256


class Anchor(NamedTuple):
    """An exact match of the contig from ``start`` to ``stop``. Anchors in the same ``chain`` can share a block."""

    start: int
    stop: int
    reference: str
    is_reverse: bool
    diagonal: int
    chain: int = 0


class AlignedSegment(NamedTuple):
    """An alignment between anchors, beginning at ``start`` and ``reference_start``, plus the following anchor."""

    chain: int
    reference: str
    is_reverse: bool
    start: int
    reference_start: int
    path: str
    anchor_size: int


class _Route(NamedTuple):
    score: int
    anchor: Anchor | None = None
    before: "_Route | None" = None


class _AlignmentRun(NamedTuple):
    step: str
    size: int
    start: int
    reference_start: int


def find_best_routes(anchors: list[Anchor]) -> list[list[Anchor]]:
    """Return the top-scoring routes through the anchors with distinct endpoints, one per copy of a repeat."""
    active_routes, best_distant_route, all_routes = [], _Route(0), []
    midpoints = sorted((anchor.start + anchor.stop) // 2 for anchor in anchors)
    for anchor in sorted(anchors):
        distant_routes = [
            route for route in active_routes if route.anchor.stop + REACH < anchor.start
        ]
        active_routes = [
            route
            for route in active_routes
            if route.anchor.stop + REACH >= anchor.start
        ]
        best_distant_route = max(
            [best_distant_route, *distant_routes], key=attrgetter("score")
        )
        candidates = (
            extended
            for route in (*active_routes, best_distant_route)
            for extended in _extend_route(route, anchor, midpoints)
        )
        best_route = max(candidates, key=attrgetter("score"))
        active_routes.append(best_route)
        all_routes.append(best_route)
    max_score = max(route.score for route in all_routes)
    return sorted(
        (_backtrack_route(route) for route in all_routes if route.score == max_score),
        key=lambda route: get_anchor_locus(route[-1]),
    )


def get_anchor_locus(anchor: Anchor) -> tuple[str, int]:
    """Return the anchor's reference sequence and its strand-independent midpoint on that sequence."""
    return anchor.reference, abs((anchor.start + anchor.stop) // 2 + anchor.diagonal)


def _extend_route(
    route: _Route, anchor: Anchor, midpoints: list[int]
) -> Iterator[_Route]:
    """Yield the route extended to ``anchor`` in the current block and in a new one, trimming the anchor's overlap.

    A block-length interval containing one of the anchor ``midpoints`` maps elsewhere. It will not align here, so
    spanning it is penalised almost as much as opening a new block after it.
    """
    previous = route.anchor or Anchor(0, 0, "", False, 0)
    shift = anchor.diagonal - previous.diagonal
    if route.anchor and (previous.reference, previous.is_reverse) == (
        anchor.reference,
        anchor.is_reverse,
    ):
        start = max(anchor.start, previous.stop, previous.stop - shift)
        if start < anchor.stop and start - previous.stop <= REACH:
            gain = (
                anchor.stop
                - start
                - (
                    CONTIG_SCORING.gap + CONTIG_SCORING.gap_letter * abs(shift)
                    if shift
                    else 0
                )
            )
            if start - previous.stop > BLOCK_PENALTY and bisect(
                midpoints, previous.stop
            ) < bisect(midpoints, start):
                gain -= BLOCK_PENALTY - 1
            yield _Route(
                route.score + gain,
                anchor._replace(start=start, chain=previous.chain),
                route,
            )
    if (start := max(anchor.start, previous.stop)) < anchor.stop:
        gain = anchor.stop - start - BLOCK_PENALTY
        yield _Route(
            route.score + gain,
            anchor._replace(start=start, chain=previous.chain + 1),
            route,
        )


def _backtrack_route(route: _Route) -> list[Anchor]:
    anchors = []
    while route.anchor:
        anchors.append(route.anchor)
        route = route.before
    return anchors[::-1]


def select_best_blocks(segments: list[AlignedSegment]) -> list[tuple]:
    """Split a contig's aligned chains into the blocks with the best total score, with no overlap on the contig.

    A block is (reference, is_reverse, start, stop, reference_start, reference_stop, cigar, mismatches, indels).
    """
    blocks, covered_end = [], 0
    for (_, reference, is_reverse), chain in groupby(
        segments, lambda segment: segment[:3]
    ):
        for runs in _find_high_scoring_segments(
            list(_iter_chain_runs(list(chain), covered_end))
        ):
            matches, mismatches, unknown = (
                sum(run.size for run in runs if run.step == op) for op in "=X?"
            )
            if matches > BLOCK_PENALTY and 100 * matches >= MIN_IDENTITY_PCT * (
                matches + mismatches + unknown
            ):
                first = runs[0]
                last = runs[-1]
                indels = sum(run.step in "ID" for run in runs)
                covered_end = last.start + last.size
                reference_span = (
                    first.reference_start,
                    last.reference_start + last.size,
                )
                cigar = runs_to_cigar(
                    run[:2] for run in (runs[::-1] if is_reverse else runs)
                )
                blocks.append(
                    (
                        reference,
                        is_reverse,
                        first.start,
                        covered_end,
                        *reference_span,
                        cigar,
                        mismatches,
                        indels,
                    )
                )
    return blocks


def _iter_chain_runs(
    chain: list[AlignedSegment], covered_end: int
) -> Iterator[_AlignmentRun]:
    """Yield a chain's alignment runs, skipping contig positions before ``covered_end``, where earlier blocks end."""
    contig_pos = chain[0].start
    reference_pos = chain[0].reference_start
    for segment in chain:
        for op, size in (*run_length_encode(segment.path), ("=", segment.anchor_size)):
            overlap = max(covered_end - contig_pos, 0)
            if size > overlap and not (overlap and op == "D"):
                yield _AlignmentRun(
                    op,
                    size - overlap,
                    contig_pos + overlap,
                    reference_pos + overlap * (op != "I"),
                )
            contig_pos = contig_pos + size * (op != "D")
            reference_pos = reference_pos + size * (op != "I")


def _find_high_scoring_segments(
    runs: list[_AlignmentRun],
) -> Iterator[list[_AlignmentRun]]:
    """Yield high-scoring segments, ending each at its peak once the score drops by ``BLOCK_PENALTY`` or to zero.

    Reaching either end of the chain adds the clip penalty as a bonus, so one early mismatch does not shorten a block.
    """
    start = 0
    end = 0
    score = CONTIG_SCORING.clip
    peak_score = 0
    for run_number, (op, size, _, _) in enumerate(runs, 1):
        score_per_base = {
            "=": CONTIG_SCORING.match,
            "X": -CONTIG_SCORING.mismatch,
            "?": -CONTIG_SCORING.mismatch,
        }.get(op, -CONTIG_SCORING.gap_letter)
        score += (
            size * score_per_base
            - CONTIG_SCORING.gap * (op in "ID")
            + CONTIG_SCORING.clip * (run_number == len(runs))
        )
        if score > peak_score and op not in "ID":
            peak_score, end = score, run_number
        if score <= max(0, peak_score - BLOCK_PENALTY) or run_number == len(runs):
            if peak_score > BLOCK_PENALTY:
                yield runs[start:end]
            start, score, peak_score = run_number, 0, 0
