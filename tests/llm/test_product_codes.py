"""Tests for the slice index and product quantization against exhaustive search. All vectors are synthetic."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from strainlens.llm.product_codes import compress_vectors, encode_vectors
from strainlens.llm.queries import product_quantised_vectors
from strainlens.llm.slicing import SliceIndex
from strainlens.llm.tables import SCHEMAS
from tests.llm.corpora import add_conflicting_columns
from tests.support import create_arrow_table, create_df, collect_sorted_tuples


def vectors(rows):
    return add_conflicting_columns(
        create_df(SCHEMAS["embeddings"], rows).repartition(3)
    ).selectExpr("*", "1 AS length", "2 AS code")


def compute_expected_quantization(rows, n_subspaces, n_centroids, n_iterations):
    """Return the reference codebooks and an (id, label, code, squared error) tuple for each valid row."""

    def scale_and_split(vector):
        scaled = [math.floor(4096 * float(np.float32(x))) for x in vector]
        width = len(vector) // n_subspaces
        return [
            scaled[subspace * width : (subspace + 1) * width]
            for subspace in range(n_subspaces)
        ]

    def find_nearest(point, codebook):
        return min(
            (sum((a - b) ** 2 for a, b in zip(point, centroid, strict=True)), n)
            for n, centroid in enumerate(codebook)
        )

    valid_rows = [
        (i, label, scale_and_split(v))
        for i, v, label in rows
        if v and all(x is not None and math.isfinite(x) for x in v)
    ]
    valid_rows.sort(key=lambda row: row[0])
    codebooks = [
        [row[2][subspace] for row in valid_rows[:n_centroids]]
        for subspace in range(n_subspaces)
    ]
    for _ in range(n_iterations):
        for subspace, codebook in enumerate(codebooks):
            codes = [find_nearest(row[2][subspace], codebook)[1] for row in valid_rows]
            for centroid_id in set(codes):
                members = [
                    row[2][subspace]
                    for row, code in zip(valid_rows, codes, strict=True)
                    if code == centroid_id
                ]
                codebook[centroid_id] = [
                    sum(column) // len(members) for column in zip(*members, strict=True)
                ]
    assignments = [
        (i, label, list(map(find_nearest, subvectors, codebooks)))
        for i, label, subvectors in valid_rows
    ]
    return codebooks, [
        (i, label, bytes(n for _, n in nearest), sum(d for d, _ in nearest))
        for i, label, nearest in assignments
    ]


def make_edge_case_rows():
    rng = random.Random(3)
    rows = [
        (500 - i, [rng.gauss(0, 0.2) for _ in range(16)], rng.choice([None, 0, 0, 7]))
        for i in range(300)
    ]
    duplicates = [(i, rows[-1][1], 1) for i in range(195, 200)]
    invalid = [None, [], [0.1] * 15 + [None], [math.nan] * 16, [0.0] * 15 + [-math.inf]]
    return [
        *rows,
        *duplicates,
        rows[0],
        (600, [0.0] * 16, 2),
        *((i, vector, 3) for i, vector in enumerate(invalid)),
    ]


@pytest.mark.parametrize(
    ("entries", "dimensions", "spread"),
    [(1, 3, 9), (16, 8, 2), (64, 2, 50), (200, 4, 10**6)],
)
def test_slice_index_finds_nearest_centroid_and_breaks_ties_by_index(
    entries, dimensions, spread
):
    rng = np.random.default_rng(entries)
    codebook = rng.integers(-spread, spread, (entries, dimensions))
    points = rng.integers(-3 * spread, 3 * spread, (3000, dimensions))
    distances = ((points[:, None] - codebook) ** 2).sum(2)
    nearest_ids, min_distances = SliceIndex.of(codebook).nearest(points)
    assert (nearest_ids == distances.argmin(1)).all() and (
        min_distances == distances.min(1)
    ).all()


def test_slice_index_prunes_centroids_outside_hypercube(monkeypatch):
    rng = np.random.default_rng(1)
    distance_counts = []
    original_measure = SliceIndex._measure
    codebook = rng.integers(0, 1000, (256, 2))
    points = rng.integers(0, 1000, (500, 2))
    masks = SliceIndex.of(codebook).in_cubes(points, np.full(500, 90))
    in_cube = np.unpackbits(masks.view(np.uint8), axis=1, bitorder="little")
    assert (in_cube == (np.abs(points[:, None] - codebook).max(2) <= 90)).all()
    monkeypatch.setattr(
        SliceIndex,
        "_measure",
        lambda *args: distance_counts.append(len(args[2])) or original_measure(*args),
    )
    SliceIndex.of(codebook).nearest(points)
    assert sum(distance_counts) < 4 * len(points)


@pytest.mark.parametrize(("parts", "entries", "rounds"), [(4, 70, 2), (2, 5, 0)])
def test_codebooks_and_codes_match_reference(spark, parts, entries, rounds):
    invalid_rows = [(None, [0.5] * 16, 1), (-1, [0.5] * 8, 1), (-2, [0.5] * 17, 1)]
    compressed = compress_vectors(
        vectors(make_edge_case_rows() + invalid_rows), parts, entries, rounds
    )
    codebooks, expected = compute_expected_quantization(
        make_edge_case_rows(), parts, entries, rounds
    )
    assert compressed.codebooks.tolist() == codebooks
    assert Counter(collect_sorted_tuples(compressed.codes)) == Counter(expected)


def test_encode_vectors_assigns_nearest_centroids_from_existing_codebooks(spark):
    codebooks, expected = compute_expected_quantization(make_edge_case_rows(), 4, 9, 1)
    batch = [
        *make_edge_case_rows()[200:305],
        *make_edge_case_rows()[-5:],
        (None, [0.5] * 16, 1),
        *((-n, [0.5] * 8, 1) for n in range(200)),
    ]
    encoded = encode_vectors(vectors(batch), np.array(codebooks))
    assert Counter(collect_sorted_tuples(encoded.codes)) == Counter(
        row for row in expected if row[0] <= 300
    )
    assert encode_vectors(vectors(batch), np.zeros((4, 0, 0), np.int64)).codes.isEmpty()


def test_query_sums_errors_by_label_including_null_group(
    spark, tmp_path, cluster_plans
):
    pq.write_table(
        create_arrow_table(SCHEMAS["embeddings"], make_edge_case_rows()),
        tmp_path / "embeddings.parquet",
    )
    codebooks, encoded_rows = compute_expected_quantization(
        make_edge_case_rows(), 8, 16, 6
    )
    digest = hashlib.sha256(
        ",".join(
            str(x) for codebook in codebooks for centroid in codebook for x in centroid
        ).encode()
    ).hexdigest()
    expected = [
        (
            i,
            code.hex(),
            error,
            sum(other[3] for other in encoded_rows if other[1] == label),
            digest,
        )
        for i, label, code, error in encoded_rows
    ]
    assert sorted(product_quantised_vectors(spark, str(tmp_path)).collect()) == expected


def test_fewer_vectors_than_centroids_reconstruct_within_fixed_point_precision(spark):
    rows = make_edge_case_rows()[:5]
    compressed = compress_vectors(vectors(rows))
    reconstructed = dict(compressed.restored().collect())
    assert compressed.codebooks.shape == (8, 5, 2) and collect_sorted_tuples(
        compressed.codes, "max(error)"
    ) == [(0,)]
    assert all(
        reconstructed[i] == pytest.approx(vector, abs=1 / 4096) for i, vector, _ in rows
    )


def test_returns_no_codes_without_valid_vectors_and_rejects_oversized_values(spark):
    for rows in ([], [(1, None, 1), (2, [math.nan] * 8, 1)]):
        compressed = compress_vectors(vectors(rows))
        assert compressed.codes.isEmpty() and compressed.codebooks.size == 0
    with pytest.raises(PythonException, match="too large"):
        compress_vectors(vectors([(1, [1e30] * 8, 1)]))
