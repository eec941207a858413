"""Tests comparing sketches, tiled counts and approximate searches with exact results."""

import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from strainlens import schemas
from strainlens.operators.assemblies.kmer_content import nearest_references
from strainlens.operators.learning.neighbours import find_nearest_samples
from strainlens.operators.learning.vectors import build_marker_vectors
from strainlens.operators.reads.complexity import (
    distinct_kmers,
    find_overrepresented_sequences,
)
from strainlens.operators.reports import background
from strainlens.operators.reports.cooccurrence import find_cooccurring_taxa
from tests.cultures import (
    generate_uniform_families,
    make_marker_profiles,
    generate_random_cultures,
    to_unit_vectors,
)
from tests.support import (
    canonical_kmers,
    random_dna,
    create_df,
    sort_rows,
    other_strand,
    make_read_pair_rows,
    substitute_bases,
    generate_tiling_read_pairs,
    collect_sorted_tuples,
)

pytestmark = pytest.mark.usefixtures("spark")


def test_distinct_kmer_counts_are_within_tolerance_and_totals_are_exact():
    rng = random.Random(1)
    samples = {
        "big": generate_tiling_read_pairs(random_dna(rng, 30_000), 40),
        "small": [("acgtN" + random_dna(rng, 40), "G" * 90)] * 2,
        "none": [(None, "")],
    }
    actual = collect_sorted_tuples(
        distinct_kmers(
            create_df(schemas.READ_PAIRS, make_read_pair_rows(samples)), [21, 33, 77]
        )
    )
    assert len(actual) == 9
    for sample, k, total, distinct in actual:
        kmers = [
            kmer
            for pair in samples[sample]
            for read in pair
            for kmer in canonical_kmers(read, k)
        ]
        assert total == len(kmers) and distinct == pytest.approx(
            len(set(kmers)), rel=0.05, abs=bool(kmers)
        )


def test_finds_overrepresented_sequences_when_input_exceeds_sketch_capacity():
    rng = random.Random(2)
    reads = (
        [random_dna(rng, 30) for _ in range(3859)]
        + ["adapter"] * 20
        + ["ADAPTER"] * 21
        + ["EDGE"] * 40
        + ["ß"] * 60
    )
    rng.shuffle(reads)
    pairs_df = create_df(
        schemas.READ_PAIRS,
        make_read_pair_rows({"R_1": [*itertools.batched(reads, 2), (None, "")]}),
    )
    assert collect_sorted_tuples(
        find_overrepresented_sequences(pairs_df, share=0.01)
    ) == [("ADAPTER", 41, 4000), ("ß", 60, 4000)]


def test_taxon_prevalence_ignores_duplicate_rows():
    rows = [(f"R{n % 300}_{n}", "16S", 1, 5) for n in range(9000)] * 2
    rows += [
        ("_a", "16S", 2, 1),
        ("solo", "16S", 2, 1),
        ("R_0", "16S", 2, 0),
        ("R_1", "16S", None, 1),
    ]
    lines_df = create_df(
        "sample_id string, db string, tax_id bigint, taxon_fragment bigint", rows
    )
    common, rare = collect_sorted_tuples(
        background.reach(lines_df, create_df(schemas.TAXA, [(1, 1, "R", "root")]))
    )
    assert common == (
        "16S",
        1,
        "root",
        pytest.approx(9000, rel=0.05),
        pytest.approx(300, rel=0.05),
    )
    assert rare == ("16S", 2, None, 2, 2)


def test_share_quantiles_are_input_values_within_rank_tolerance():
    rng = random.Random(3)
    ratios = {
        "common": [rng.random() ** 4 for _ in range(20_000)],
        "few": [0.5, 0.1, 0.2],
        "once": [0.3],
    }
    rows = [
        ("16S", "S", taxon, ratio)
        for taxon, values in ratios.items()
        for ratio in values
    ]
    actual = collect_sorted_tuples(
        background.compute_share_quantiles(
            create_df("db string, rank_code string, taxon string, ratio double", rows)
        )
    )
    assert [row[2:4] for row in actual] == [
        (taxon, len(values)) for taxon, values in ratios.items()
    ]
    for _, _, taxon, count, *quantiles in actual:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert (
                abs(sorted(ratios[taxon]).index(value) + 1 - probability * count)
                <= 0.01 * count + 1
            )


def test_finds_nearest_reference_and_its_containment():
    rng = random.Random(4)
    core = random_dna(rng, 4000)
    references = {
        "A": core + random_dna(rng, 4000),
        "B": core + random_dna(rng, 8000),
        "C": random_dna(rng, 300),
        "D": "NNNN",
    }
    references["0"] = substitute_bases(references["A"], 100)
    samples = {
        "a": references["A"][:6000],
        "b": other_strand(references["B"][2000:]),
        "c": references["C"].lower(),
    }
    samples |= {"unrelated": random_dna(rng, 500), "too short": "ACGT", "null": None}
    nearest_df = nearest_references(
        create_df(
            schemas.CONTIGS,
            [
                (n, sample, "h", bases)
                for n, (sample, bases) in enumerate([*samples.items()] * 2)
            ],
        ),
        create_df(
            schemas.GENOMES,
            [(name, "myco", 1, name, bases) for name, bases in references.items()],
        ),
    )
    expected = [
        ("a", "A", 5980 / 7980),
        ("b", "B", 9980 / 11980),
        ("c", "C", 1),
        ("unrelated", "0", 0),
    ]
    assert collect_sorted_tuples(nearest_df) == [
        (sample, name, pytest.approx(containment))
        for sample, name, containment in expected
    ]


def test_cooccurrence_is_exact_across_tiles(cluster_plans):
    cultures = generate_random_cultures(300)
    taxa_per_sample = [
        sorted(taxon for taxon, read_count in profile.items() if read_count >= 10)
        for profile in cultures.values()
    ]
    pair_counts = Counter(
        pair for taxa in taxa_per_sample for pair in itertools.combinations(taxa, 2)
    )
    cooccurrence_df = find_cooccurring_taxa(
        make_marker_profiles(cultures), tile_width=16
    )
    assert collect_sorted_tuples(
        cooccurrence_df, "taxon_a", "taxon_b", "together"
    ) == sort_rows((*pair, n) for pair, n in pair_counts.items() if n > 1)


@pytest.mark.parametrize(
    "cultures",
    [
        generate_random_cultures(2500),
        generate_uniform_families(500, 6),
        generate_uniform_families(1200, 1),
    ],
    ids=["led", "flat", "unrelated"],
)
def test_approximate_neighbours_have_exact_similarities_and_are_near_optimal(cultures):
    cultures = cultures | {"alone": {"seen nowhere else": 9}}
    sample_indices = {sample: index for index, sample in enumerate(cultures)}
    vectors = to_unit_vectors(cultures)
    exact_similarities = vectors @ vectors.T
    np.fill_diagonal(exact_similarities, 0)
    neighbours = defaultdict(dict)
    for sample, rank, neighbour, similarity in collect_sorted_tuples(
        find_nearest_samples(
            build_marker_vectors(make_marker_profiles(cultures)), block_size=128
        )
    ):
        assert similarity > 0 and math.isclose(
            similarity,
            exact_similarities[sample_indices[sample], sample_indices[neighbour]],
        )
        assert rank == len(neighbours[sample]) + 1 and similarity <= min(
            neighbours[sample].values(), default=2
        )
        neighbours[sample][neighbour] = similarity
    top_k_sums = np.sort(exact_similarities)[:, -5:].sum(axis=1)
    assert (
        np.mean(
            [
                sum(neighbours[sample].values()) >= 0.95 * top_k_sums[index]
                for sample, index in sample_indices.items()
            ]
        )
        > 0.95
    )
    assert not neighbours["alone"]
