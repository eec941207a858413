"""Tests comparing banded alignment with a recursive reference implementation on synthetic sequences."""

import random
from functools import cache
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from strainlens.functions import chaining, extension
from strainlens.functions.banded import UNANCHORED, align, run_length_encode
from strainlens.functions.letters import Letters
from tests.support import random_dna


def compute_expected_score(query, window, entry_diagonal, exit_diagonal, scoring):
    width = len(window) - len(query) + 1

    @cache
    def score_cell(query_pos, diagonal):
        candidates = [
            (
                -scoring.clip * (query_pos > 0)
                if entry_diagonal == UNANCHORED
                or (query_pos, diagonal) == (0, entry_diagonal)
                else -np.inf
            )
        ]
        if query_pos and (ref_base := window[query_pos - 1 + diagonal]) != "#":
            is_match = ref_base == query[query_pos - 1] != "N"
            candidates.append(
                score_cell(query_pos - 1, diagonal)
                + (scoring.match if is_match else -scoring.mismatch)
            )
        gaps = [(size, query_pos, diagonal - size) for size in range(1, diagonal + 1)]
        gaps += [
            (size, query_pos - size, diagonal + size)
            for size in range(1, min(query_pos + 1, width - diagonal))
        ]
        return max(
            candidates
            + [
                score_cell(*cell) - scoring.gap - size * scoring.gap_letter
                for size, *cell in gaps
            ]
        )

    if exit_diagonal != UNANCHORED:
        return score_cell(len(query), exit_diagonal)
    return max(
        score_cell(i, d) - scoring.clip * (i < len(query))
        for i in range(len(query) + 1)
        for d in range(width)
    )


def generate_random_case(rng):
    reference = query = random_dna(rng, rng.randrange(60))
    for _ in range(rng.randrange(4)):
        edit_pos = rng.randint(0, len(query))
        query = (
            query[:edit_pos]
            + rng.choice(["", "N", random_dna(rng, 1), random_dna(rng, 5)])
            + query[edit_pos + rng.choice([0, 1, 4]) :]
        )
    width = rng.randint(1, 16)
    allow_anchors = rng.random() < 0.6
    padding = random_dna(rng, 99) if allow_anchors else "#" * 99
    window = (padding[: width // 2] + reference + padding)[: len(query) + width - 1]
    entry_diagonal = rng.randrange(width)
    anchors = (
        entry_diagonal,
        rng.randrange(max(entry_diagonal - len(query), 0), width),
    )
    return (
        query,
        window,
        *(
            rng.choice([UNANCHORED, anchor]) if allow_anchors else UNANCHORED
            for anchor in anchors
        ),
    )


@pytest.mark.parametrize("scoring", [extension.READ_SCORING, chaining.CONTIG_SCORING])
def test_alignment_paths_are_valid_and_optimal(scoring):
    rng = random.Random(1)
    cases = [generate_random_case(rng) for _ in range(300)]
    queries, windows, entries, exits = zip(*cases, strict=True)
    sequence_batches = (
        Letters.of(pa.array(sequences)) for sequences in (queries, windows)
    )
    rows = align(
        *sequence_batches, scoring, np.array(entries), np.array(exits)
    ).to_pylist()
    for case, alignment in zip(
        cases, (SimpleNamespace(**row) for row in rows), strict=True
    ):
        query, window, entry_diagonal, exit_diagonal = case
        query_bases, ref_bases = iter(query[alignment.clipped :]), iter(
            window[alignment.skipped :]
        )
        for op in alignment.path:
            pair = {
                next(bases)
                for bases, gap_op in ((query_bases, "D"), (ref_bases, "I"))
                if op != gap_op
            }
            assert op in "ID" or op == (
                "?" if "N" in pair else "=" if len(pair) == 1 else "X"
            )
        right_clipped = len(list(query_bases))
        op_scores = {
            "=": scoring.match,
            "I": -scoring.gap_letter,
            "D": -scoring.gap_letter,
        }
        score = sum(op_scores.get(op, -scoring.mismatch) for op in alignment.path)
        score -= scoring.gap * sum(
            op in "ID" for op, _ in run_length_encode(alignment.path)
        )
        assert (
            score - scoring.clip * (bool(alignment.clipped) + bool(right_clipped))
            == alignment.score
            == compute_expected_score(*case, scoring)
        )
        assert entry_diagonal == UNANCHORED or (
            alignment.clipped,
            alignment.skipped,
        ) == (0, entry_diagonal)
        assert exit_diagonal == UNANCHORED or (right_clipped, len(list(ref_bases))) == (
            0,
            len(window) - len(query) - exit_diagonal,
        )


def collect_alignments(reads, windows):
    batch = pa.record_batch(
        {"number": range(len(reads)), "read": reads, "window": windows}
    )
    table = (
        pa.Table.from_batches(extension.extend_candidates([batch]))
        .sort_by("number")
        .drop_columns("number")
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def test_alignments_report_gaps_and_soft_clips_regardless_of_batching():
    rng = random.Random(2)
    left = random_dna(rng, 39) + "A"
    right = "A" + random_dna(rng, 39)
    margin = "T" * extension.MARGIN
    reads = [
        left + right,
        f"{left}CCC{right}",
        f"{'G' * 9}{left}{'G' * 7}",
        "N" * 30,
        left + right,
    ]
    genomes = [
        f"{left}CCCC{right}",
        left + right,
        f"{'T' * 9}{left}",
        left,
        left + right,
    ]
    windows = [
        margin + (genome + "T" * 99)[: len(read) + len(margin)]
        for read, genome in zip(reads, genomes)
    ]
    batch_alignments = collect_alignments(reads, windows)
    assert [(*row[1:5], row[-1]) for row in batch_alignments] == [
        (84, 80, 4, 1, "40M4D40M"),
        (80, 80, 3, 1, "40M3I40M"),
        (40, 40, 0, 0, "9S40M7S"),
        (0, 0, 0, 0, "30S"),
        (80, 80, 0, 0, "80M"),
    ]
    assert batch_alignments == [
        row
        for read, window in zip(reads, windows)
        for row in collect_alignments([read], [window])
    ]
