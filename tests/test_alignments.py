"""Tests for strain clustering."""

import random

import pytest
from strainlens.operators.alignments import strains
from strainlens.operators.alignments.strains import cluster_strains
from tests.support import create_df, sort_rows, collect_sorted_tuples


def compute_expected_clusters(allele_sets):
    adjacency = {
        a: {
            b
            for b in allele_sets
            if 2 * len(allele_sets[a] & allele_sets[b])
            >= len(allele_sets[a] | allele_sets[b])
        }
        for a in allele_sets
    }
    for sample in allele_sets:
        component = {sample}
        while (
            expanded := set().union(*(adjacency[member] for member in component))
        ) != component:
            component = expanded
        yield sample, len(allele_sets[sample]), len(adjacency[sample]) - 1, min(
            component
        ), len(component)


@pytest.mark.parametrize("block_size", [5, 256])
def test_strain_clusters_match_brute_force(spark, block_size):
    rng = random.Random(4)
    chain = [set(range(start, start + 3)) for start in range(25)]
    outbreak = [
        {*range(100, 108), *rng.sample(range(200, 260), rng.randrange(7))}
        for _ in range(50)
    ]
    singletons = [{300, 400 + 2 * i, 401 + 2 * i} for i in range(4)] + [{500}, {501}]
    star_graph = [{600, 601}, *({600, 601, 610 + 2 * i, 611 + 2 * i} for i in range(3))]
    noise = [set(rng.sample(range(700, 712), rng.randrange(1, 6))) for _ in range(40)]
    clones = [
        {*range(1000, 1040), *rng.sample(range(1100, 1110), 2)} - {1000 + i % 5}
        for i in range(30)
    ]
    profiles = chain + outbreak + clones + singletons + star_graph + noise
    allele_sets = {
        f"S_{i}": alleles
        for i, alleles in enumerate(rng.sample(profiles, len(profiles)))
    }
    rows = [
        (sample, "c", allele // 2, "AC"[allele % 2])
        for sample, alleles in allele_sets.items()
        for allele in alleles
    ]
    clusters_df = cluster_strains(
        create_df("sample_id string, contig string, pos int, alt string", rows),
        block_size,
    )
    assert collect_sorted_tuples(clusters_df) == sort_rows(
        compute_expected_clusters(allele_sets)
    )


def test_block_pair_count_scales_linearly_with_outbreak_size(spark, monkeypatch):
    pair_counts = []
    original_settled = strains._settled
    monkeypatch.setattr(
        strains,
        "_settled",
        lambda *args: pair_counts.append(args[0].count()) or original_settled(*args),
    )
    allele_sets = {f"S_{i}": {*range(300), 400 + i} - {i} for i in range(300)}
    rows = [
        (sample, "c", allele, "A")
        for sample, alleles in allele_sets.items()
        for allele in alleles
    ]
    clusters_df = cluster_strains(
        create_df("sample_id string, contig string, pos int, alt string", rows),
        block_size=3,
    )
    assert (
        set(collect_sorted_tuples(clusters_df, "links", "cluster_size")) == {(299, 300)}
        and pair_counts[0] <= 3 * 100
    )
