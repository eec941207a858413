"""Tests for the number of rows that seeding produces for synthetic genes with many variants."""

import random

from strainlens.operators.assemblies.markers import marker_statuses, seeded_diagonals
from tests.support import (
    contigs,
    random_dna,
    create_df,
    other_strand,
    substitute_bases,
    collect_sorted_tuples,
)


def test_intact_gene_copy_yields_one_row_regardless_of_variant_count(spark):
    rng = random.Random(1)
    gene = random_dna(rng, 300)
    fragmented_gene = random_dna(rng, 300)
    rows = [
        (name, substitute_bases(bases, 7 * n))
        for name, bases in (("gene", gene), ("cut", fragmented_gene))
        for n in range(40)
    ]
    genes_df = create_df("marker string, bases string", [*rows, ("twin", gene)])
    variants_df = genes_df.selectExpr(
        "*", "xxhash64(marker, bases) AS variant", "length(bases) AS size"
    )
    drafts_df = contigs(
        R_1=[
            random_dna(rng, 50) + gene + random_dna(rng, 80) + other_strand(gene),
            fragmented_gene[100:220],
        ]
    )
    counts_df = seeded_diagonals(drafts_df, variants_df).groupBy("marker").count()
    assert collect_sorted_tuples(counts_df) == [("cut", 40), ("gene", 2), ("twin", 2)]
    statuses = collect_sorted_tuples(
        marker_statuses(drafts_df, genes_df), "marker", "status"
    )
    assert statuses == [
        ("cut", "fragmented"),
        ("gene", "multi_copy"),
        ("twin", "multi_copy"),
    ]
