"""Tests for Hilbert curve indexing and for shard balancing, ordering and file pruning."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from strainlens.llm.hilbert_shards import (
    hilbert_index,
    find_matching_files,
    read_shards,
    write_shards,
)
from tests.llm.corpora import add_conflicting_columns
from tests.support import create_df, collect_dicts

SCHEMA = "doc_id bigint, text string, source string, age int, quality double"


def generate_rows(count: int) -> list[tuple]:
    rng = random.Random(4)
    sources = [None, "é", *"abcdefgh", *["hot"] * 6]
    texts = [rng.choice([None, "ü" * rng.randrange(99)]) for _ in range(count)]
    return [
        (*pair, rng.choice(sources), rng.randrange(500), rng.random())
        for pair in enumerate(texts)
    ]


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 3), (2, 1), (2, 4), (3, 3), (4, 2)]
)
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    positions = hilbert_index(cells.T, bits)
    assert sorted(positions) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[positions.argsort()], axis=0)).sum(axis=1) == 1).all()


def test_shards_are_balanced_and_contiguous_under_skew(spark, tmp_path, cluster_plans):
    rows = generate_rows(603) + [
        (doc_id, "same", "hot", None, None) for doc_id in range(1000, 1400)
    ]
    write_shards(
        add_conflicting_columns(create_df(SCHEMA, rows)),
        str(tmp_path),
        ["source", "age"],
        7,
    )
    stored = sorted(
        collect_dicts(read_shards(spark, str(tmp_path))),
        key=lambda row: (row["curve"], row["doc_id"]),
    )
    sizes = Counter(row["shard"] for row in stored)
    assert set(sizes.values()) == {143, 144}
    assert [(row["shard"], row["slot"]) for row in stored] == [
        (s, slot) for s in range(7) for slot in range(sizes[s])
    ]
    assert sorted(tuple(row.values())[:5] for row in stored) == rows
    assert {(row["input_shard"], row["input_slot"]) for row in stored} == {
        ("shard", "slot")
    }


def compute_hilbert_index(x: int, y: int, grid_size: int) -> int:
    """Compute the 2D Hilbert index using the standard recursion over four rotated quadrants."""
    if grid_size == 1:
        return 0
    half = grid_size // 2
    quadrant = [(False, False), (False, True), (True, True), (True, False)].index(
        (x >= half, y >= half)
    )
    local_coords = [
        (y, x),
        (x, y - half),
        (x - half, y - half),
        (half - 1 - y, grid_size - 1 - x),
    ][quadrant]
    return quadrant * half * half + compute_hilbert_index(*local_coords, half)


def test_hilbert_indices_and_shard_assignments_match_reference(spark, tmp_path):
    def assign_quantile_bins(values: list, n_bins: int) -> list[int]:
        return [
            (2 * sum(v < x for v in values) + values.count(x))
            * n_bins
            // (2 * len(values))
            for x in values
        ]

    rows = [*generate_rows(299), (299, "long " * 2_000_000, "a", 7, 0.5)]
    source_bins, age_bins = (
        assign_quantile_bins(values, 16)
        for values in zip(*((row[2] or "", row[3]) for row in rows), strict=True)
    )
    sort_keys = [
        (compute_hilbert_index(x, y, 16), doc_id)
        for doc_id, (x, y) in enumerate(zip(source_bins, age_bins, strict=True))
    ]
    write_shards(create_df(SCHEMA, rows), str(tmp_path), ["source", "age"], 7, bits=4)
    stored = read_shards(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(row.curve, row.doc_id) for row in stored] == sort_keys and stored[
        -1
    ].text == rows[-1][1]
    assert [row.shard for row in stored] == assign_quantile_bins(sort_keys, 7)


def test_prunes_files_on_either_column_and_balances_shards_by_bytes(spark, tmp_path):
    rows, folder = generate_rows(4000), str(tmp_path)
    write_shards(
        create_df(SCHEMA, rows), folder, ["age", "quality"], 64, balance="bytes"
    )
    for col_name, col_index, low, high in (
        ("age", 3, 70, 90),
        ("quality", 4, 0.8, 0.83),
        ("age", 3, 600, 700),
    ):
        assert find_matching_files(spark, folder, {col_name: (low, high)}).count() <= 20
        result = (
            read_shards(spark, folder, {col_name: (low, high)})
            .select("doc_id")
            .collect()
        )
        assert sorted(result) == [
            row[:1] for row in rows if low <= row[col_index] <= high
        ]
    sizes = Counter()
    for row in read_shards(spark, folder).collect():
        sizes[row.shard] += len((row.text or "").encode()) + 16
    assert len(sizes) == 64 and max(sizes.values()) - min(sizes.values()) <= 2 * (
        2 * 98 + 16
    )


@pytest.mark.parametrize("rows", [[], [(1, "a", "s", 1, 0.5)] * 2 + [(None,) * 5]])
def test_round_trips_empty_input_duplicates_and_null_rows(spark, tmp_path, rows):
    write_shards(create_df(SCHEMA, rows), str(tmp_path), ["source", "age"], 40)
    stored = read_shards(spark, str(tmp_path)).collect()
    assert Counter(row[:5] for row in stored) == Counter(rows)
    assert len({(row.shard, row.slot) for row in stored}) == len(rows)
