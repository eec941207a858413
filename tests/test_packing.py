"""Tests comparing packed k-mers of synthetic sequences with a string-based reference implementation."""

import random

import numpy as np
import pyarrow as pa
import pytest

from strainlens.functions import packing
from strainlens.functions.letters import Letters
from tests.support import canonical_kmers, random_dna


@pytest.mark.parametrize("k", [1, 2, 3, 8, 11, 16, 17, 32, 33, 64, 77])
def test_packed_kmers_encode_the_canonical_strand_for_any_k(k):
    rng = random.Random(k)
    sequences = [
        "",
        None,
        random_dna(rng, k),
        random_dna(rng, k - 1),
        f"{random_dna(rng, 90)}N{random_dna(rng, 90).lower()}",
        "",
    ]
    packed_kmers = packing.Kmers.of(Letters.of(pa.array(sequences)), k)
    base4_kmers = [
        kmer.translate(str.maketrans("ACGT", "0123"))
        for sequence in sequences
        for kmer in canonical_kmers(sequence, k)
    ]
    expected = [
        [int(kmer[start : start + 32], 4) for start in range(0, k, 32)]
        for kmer in base4_kmers
    ]
    assert np.column_stack(packed_kmers.words).tolist() == expected


@pytest.mark.parametrize("size", [0, 1, 5000])
def test_factorize_words_assigns_codes_by_first_occurrence_despite_hash_collisions(
    monkeypatch, size
):
    monkeypatch.setattr(packing, "_HASH_MULTIPLIER", np.uint64(1))
    words = np.random.default_rng(1).integers(0, 900, size).astype(np.uint64) ** 2 * 9
    first_indices, codes = packing.factorize_words(words)
    assert (
        first_indices.tolist() == sorted(np.unique(words, return_index=True)[1])
        and (words[first_indices][codes] == words).all()
    )
