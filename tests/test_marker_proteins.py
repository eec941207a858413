"""Tests for protein search and for completeness under synonymous substitutions, using synthetic genes.

Search results are compared with exhaustive alignment of every reading frame.
"""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from strainlens.jobs.assembly import report_completeness
from strainlens.jobs.proteins import find_marker_proteins
from strainlens.operators.assemblies.catalogue import PAGE_SETTING
from strainlens.operators.assemblies.markers import (
    marker_completeness,
    seeded_diagonals,
)
from strainlens.plans.assemblies.queries import marker_protein_search
from strainlens.sources.stored import StoredTable
from strainlens.sources.tables import load_table
from tests import definitions
from tests.definitions import CODON_TABLE, translation
from tests.support import (
    contigs,
    random_dna,
    create_df,
    other_strand,
    collect_dicts,
    substitute_bases,
    collect_sorted_tuples,
)

pytestmark = pytest.mark.usefixtures("spark")

CATALOGUE_SCHEMA = "marker string, bases string"


def recode_with_synonymous_codons(gene: str) -> str:
    """Replace each codon with the synonymous codon at the greatest Hamming distance."""

    def find_most_distant_synonym(codon: str) -> str:
        synonyms = (
            candidate
            for candidate in CODON_TABLE
            if CODON_TABLE[candidate] == CODON_TABLE[codon]
        )
        return max(
            synonyms,
            key=lambda candidate: sum(
                a != b for a, b in zip(codon, candidate, strict=True)
            ),
        )

    return "".join(
        find_most_distant_synonym(gene[offset : offset + 3])
        for offset in range(0, len(gene), 3)
    )


def verify_and_count_hits(
    hits: list[dict], contig_rows: list[dict], catalogue: list[tuple]
) -> Counter:
    """Validate every reported hit and return recall counts over (contig, marker) pairs.

    "hits" counts pairs expected to have a hit; "found" counts those whose best-scoring hit was reported.
    """
    profiles = {
        name: definitions.build_protein_profile(b for n, b in catalogue if n == name)
        for name in dict(catalogue)
    }
    hits_by_key, counts = defaultdict(list), Counter()
    for hit in sorted(hits, key=lambda hit: hit["contig_start"]):
        hits_by_key[hit["contig_id"], hit["marker"]].append(hit)
    for contig in definitions.deduplicate_contigs(contig_rows):
        for marker, profile in profiles.items():
            marker_hits, min_score = (
                hits_by_key.pop((contig["contig_id"], marker), []),
                profile.max(1).sum() / 2,
            )
            assert all(
                previous["contig_end"] < current["contig_start"]
                for previous, current in pairwise(marker_hits)
            )
            for hit in marker_hits:
                hit_bases = contig["bases"][hit["contig_start"] - 1 : hit["contig_end"]]
                assert hit["protein"] == translation(
                    other_strand(hit_bases) if hit["is_reverse"] else hit_bases
                )
                score = definitions.compute_profile_scores(
                    profile, hit["protein"], from_anywhere=False
                )[-1]
                assert (
                    hit["score"] == pytest.approx(score)
                    and score >= min_score
                    and len(hit_bases) % 3 == 0
                )
            if (
                best_score := definitions.compute_best_profile_score(
                    profile, contig["bases"]
                )
            ) >= min_score:
                counts.update(
                    hits=1,
                    found=any(
                        hit["score"] == pytest.approx(best_score) for hit in marker_hits
                    ),
                )
    assert not hits_by_key
    return counts


def test_finds_proteins_across_frames_and_catalogue_pages_and_persists_profiles(
    spark, tmp_path
):
    rng = random.Random(1)
    genes = {
        name: random_dna(rng, length)
        for name, length in {"long": 300, "other": 180, "short": 30}.items()
    }
    catalogue = [
        *genes.items(),
        ("long", substitute_bases(genes["long"], 5, 70).lower()),
        ("long", genes["long"][:90]),
    ]
    recoded = recode_with_synonymous_codons(genes["long"])
    gapped = (
        recoded[:90]
        + recoded[96:200]
        + "NNNN"
        + recoded[204:240]
        + "GCAGCT"
        + recoded[240:]
    )
    drafts_df = contigs(
        R_1=[
            "é" + recoded + recoded + random_dna(rng, 50) + other_strand(gapped),
            recode_with_synonymous_codons(genes["short"]),
            recoded[:100],
            "AC",
            None,
        ],
        R_2=[random_dna(rng, 3002) + genes["other"][:165].lower()],
    )
    spark.conf.set(PAGE_SETTING, "5000")
    find_marker_proteins(
        drafts_df.filter("sample_id = 'R_1'"),
        create_df(CATALOGUE_SCHEMA, catalogue),
        str(tmp_path),
    )
    spark.conf.unset(PAGE_SETTING)
    hits = collect_dicts(
        find_marker_proteins(drafts_df, create_df(CATALOGUE_SCHEMA, []), str(tmp_path))
    )
    assert verify_and_count_hits(hits, collect_dicts(drafts_df), catalogue) == {
        "hits": 3,
        "found": 3,
    }
    locations = sorted(
        (hit["contig_start"], hit["is_reverse"])
        for hit in hits
        if hit["marker"] == "long"
    )
    assert locations == [(2, False), (302, False), (652, True)]
    assert [
        (tmp_path / "proteins" / f"{name}.faa").read_text().count(">") for name in genes
    ] == [3, 1, 1]


def test_protein_search_query_reports_best_scoring_hits(spark, data_dir):
    dataset_dir = data_dir / "sf0.001"
    hits = collect_dicts(
        marker_protein_search(spark, str(dataset_dir)).filter(
            "source = 'draft_contigs'"
        )
    )
    catalogue = [
        (row["marker"], row["bases"])
        for row in definitions.table(dataset_dir, "marker_genes")
    ]
    counts = verify_and_count_hits(
        hits, definitions.table(dataset_dir, "draft_contigs"), catalogue
    )
    assert counts["found"] == counts["hits"] > 30


def test_gene_with_only_synonymous_substitutions_is_complete(spark, tmp_path):
    rng = random.Random(2)
    gene = random_dna(rng, 300)
    recoded = recode_with_synonymous_codons(gene)
    assert sum(a == b for a, b in zip(gene, recoded, strict=True)) < 0.65 * len(gene)
    drafts_df = contigs(
        R_1=[random_dna(rng, 100) + recoded],
        R_2=[other_strand(recoded[:150] + recoded[153:]), "A" + recoded],
        R_3=[recoded[60:150]],
        R_4=[recoded[60:120]],
    )
    report_completeness(
        drafts_df, create_df(CATALOGUE_SCHEMA, [("gene", gene)]), str(tmp_path)
    )
    statuses = collect_sorted_tuples(
        StoredTable(spark, f"{tmp_path}/marker_statuses").read(), "sample_id", "status"
    )
    assert statuses == [
        ("R_1", "single_copy"),
        ("R_2", "multi_copy"),
        ("R_3", "fragmented"),
        ("R_4", "missing"),
    ]
    without_genes_df = marker_completeness(drafts_df, create_df(CATALOGUE_SCHEMA, []))
    assert collect_sorted_tuples(
        without_genes_df, "max(n_markers)", "max(missing_pct)"
    ) == [(0, None)]


def test_seeding_has_high_recall_at_minimum_identity():
    rng = random.Random(3)
    genes = [random_dna(rng, 200) for _ in range(300)]
    drafts_df = contigs(
        R_1=[substitute_bases(gene, *rng.sample(range(200), 48)) for gene in genes]
    )
    completeness_df = marker_completeness(
        drafts_df,
        create_df(
            CATALOGUE_SCHEMA, [(f"gene{n}", gene) for n, gene in enumerate(genes)]
        ),
    )
    assert completeness_df.first().complete_count >= 0.97 * len(genes)


def test_seeding_produces_far_fewer_rows_than_input_bases(spark, data_dir):
    drafts_df, genes_df = (
        load_table(spark, str(data_dir / "sf0.01"), name)
        for name in ("draft_contigs", "marker_genes")
    )
    variants_df = genes_df.selectExpr(
        "marker", "bases", "variant_id AS variant", "length(bases) AS size"
    )
    assert (
        seeded_diagonals(drafts_df, variants_df).count()
        < 0.2 * drafts_df.selectExpr("sum(length(bases))").first()[0]
    )
