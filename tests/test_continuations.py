"""Tests for super-k-mer bucketing and k-mer extension voting on synthetic reads."""

import random

import pyarrow as pa
import pytest

from strainlens.functions import packing
from strainlens.functions.unitigs import build_unitig_fragments, split_into_super_kmers
from tests.support import random_dna, other_strand


def test_minimizers_are_computed_only_for_samples_with_several_buckets(monkeypatch):
    rng = random.Random(1)
    batch_sizes = []
    original_kmers_of = packing.Kmers.of
    monkeypatch.setattr(
        packing.Kmers,
        "of",
        lambda sequences, k: batch_sizes.append(len(sequences.lengths))
        or original_kmers_of(sequences, k),
    )
    rows = [
        {
            "sample_id": sample,
            "buckets": num_buckets,
            "weight": 1,
            "bases": f"N{random_dna(rng, 100)}N",
            "quals": "~" * 102,
        }
        for sample, num_buckets in [("small", 1)] * 9 + [("large", 4)]
    ]
    super_kmers = pa.Table.from_batches(
        split_into_super_kmers([pa.RecordBatch.from_pylist(rows)], 21)
    ).to_pylist()
    assert [row["bases"] for row in super_kmers if row["sample_id"] == "small"] == [
        row["bases"] for row in rows[:9]
    ]
    assert sum(
        len(row["bases"]) - 22 for row in super_kmers
    ) == 10 * 80 and batch_sizes == [1]


@pytest.mark.parametrize(
    "best, rival, weight, chosen",
    [
        (2, "G", 1, "C"),
        (1, "G", 1, "N"),
        (9, "G", 2, "N"),
        (10, "G", 2, "C"),
        (2, "g", 2, "C"),
        (2, "g", 3, "N"),
    ],
)
def test_extension_base_requires_a_clear_majority_across_both_strands(
    best, rival, weight, chosen
):
    reverse_read = rival.translate(str.maketrans("Gg", "Cc")) + other_strand("AAACCT")
    bucket = pa.table(
        {
            "sample_id": ["s", "s"],
            "bases": ["AAACCTC", reverse_read],
            "weight": [best, weight],
        }
    )
    (row,) = build_unitig_fragments(bucket, 5).to_pylist()
    assert (row["before"], row["bases"], row["after"], row["sightings"]) == (
        "A",
        "AACCT",
        chosen,
        best + weight,
    )
