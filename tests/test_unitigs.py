"""Tests that merging overlapping fragments reconstructs the original synthetic sequences."""

import random
from itertools import pairwise

import pytest

from strainlens.functions.unitigs import glue
from tests.support import create_arrow_table, random_dna, other_strand

FRAGMENTS_SCHEMA = (
    "sample_id string, bases string, sightings bigint, head bigint, tail bigint"
)
K, STEP = 11, 7


def split_into_fragments(
    bases: str, edges: list[int | None], rng: random.Random
) -> list[tuple]:
    """Return one fragment per pair of consecutive edges, each on a random strand."""
    rows = []
    for index, (head, tail) in enumerate(pairwise(edges)):
        fragment = bases[index * STEP : (index + 1) * STEP + K - 1]
        rows.append(
            rng.choice(
                [
                    ("s", fragment, 1, head, tail),
                    ("s", other_strand(fragment), 1, tail, head),
                ]
            )
        )
    return rows


def test_chains_are_merged_and_keep_their_outer_edges(spark):
    rng, rows, expected = random.Random(1), [], {}
    for size, head, tail in [
        (1, None, None),
        (2, -1, None),
        (64, -2, -3),
        (333, None, -4),
    ]:
        bases = random_dna(rng, size * STEP + K - 1)
        rows += split_into_fragments(
            bases, [head, *range(1000 * size + 1, 1001 * size), tail], rng
        )
        expected[size] = [(bases, head, tail), (other_strand(bases), tail, head)]
    unitigs = glue(create_arrow_table(FRAGMENTS_SCHEMA, rows), K).to_pylist()
    assert sorted(row["sightings"] for row in unitigs) == list(expected)
    assert all(
        (row["bases"], row["head"], row["tail"]) in expected[row["sightings"]]
        for row in unitigs
    )
    assert (
        glue(create_arrow_table(FRAGMENTS_SCHEMA, reversed(rows)), K).to_pylist()
        == unitigs
    )


@pytest.mark.parametrize("size", [1, 2, 50])
def test_cycle_is_linearized_into_one_unitig_without_edges(spark, size):
    rng = random.Random(size)
    unrolled_cycle = random_dna(rng, size * STEP) * 4
    (row,) = glue(
        create_arrow_table(
            FRAGMENTS_SCHEMA,
            split_into_fragments(unrolled_cycle, [*range(size), 0], rng),
        ),
        K,
    ).to_pylist()
    assert (len(row["bases"]), row["sightings"], row["head"], row["tail"]) == (
        size * STEP + K - 1,
        size,
        None,
        None,
    )
    assert (
        row["bases"] in unrolled_cycle or other_strand(row["bases"]) in unrolled_cycle
    )
