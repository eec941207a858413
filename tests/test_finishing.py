"""Tests for mate-link scaffolding, gap closing, repeat resolution and mixed-culture assembly.

Results are compared with known genomes and pure-Python reference implementations.
"""

import random
from collections import Counter
from statistics import mean

import pytest

from strainlens.jobs import assembly, finishing
from strainlens.plans.assemblies import queries
from strainlens.sources.fasta import read_assemblies
from strainlens.sources.stored import StoredTable
from tests import definitions
from tests.support import (
    canonicalize_sequence,
    canonical_kmers,
    contigs,
    random_dna,
    sort_rows,
    other_strand,
    read_pairs,
    collect_dicts,
    generate_tiling_read_pairs,
    collect_sorted_tuples,
    add_sequencing_errors,
)

pytestmark = pytest.mark.usefixtures("spark")

SCAFFOLD_COLUMNS = ("contig_id", "scaffold_id", "place", "is_reverse", "gap_before")


def test_scaffolds_linear_and_circular_genomes_once_reads_are_available(
    spark, tmp_path, stop_at, narrow_lanes
):
    rng = random.Random(1)
    linear = random_dna(rng, 3000)
    circular = random_dna(rng, 2000)
    sequences = [
        linear[1050:2000],
        other_strand(linear[2000:]).lower(),
        linear[:1000],
        "ACGé",
    ]
    sequences += [circular[1020:], other_strand(circular[30:1000])]
    drafts_df = contigs(R_1=[*sequences, sequences[0], "", None])
    reads_df = read_pairs(
        R_1=generate_tiling_read_pairs(linear, 7, 400)
        + generate_tiling_read_pairs(circular * 2, 7, 400)
        + [(None, "G" * 100)] * 50
    )
    unlinked_df = finishing.scaffold_by_mates(drafts_df, read_pairs(), str(tmp_path))
    assert collect_sorted_tuples(unlinked_df, *SCAFFOLD_COLUMNS) == [
        (contig_id, contig_id, 1, False, None) for contig_id in range(6)
    ]
    with stop_at("scaffolding_finished"):
        finishing.scaffold_by_mates(drafts_df, reads_df, str(tmp_path))
    assert collect_sorted_tuples(
        finishing.scaffold_by_mates(drafts_df, reads_df, str(tmp_path)),
        *SCAFFOLD_COLUMNS,
    ) == [
        (0, 0, 2, False, 50),
        (1, 0, 3, True, 0),
        (2, 0, 1, False, None),
        (3, 3, 1, False, None),
        (4, 4, 1, False, None),
        (5, 4, 2, True, 30),
    ]
    assert collect_sorted_tuples(
        StoredTable(spark, f"{tmp_path}/fragment_lengths").read(), "fragment_length"
    ) == [(400,)]
    assert StoredTable(spark, f"{tmp_path}/end_links").read().count() == 4
    expected_scaffolds = [
        linear[:1000] + "N" * 50 + linear[1050:2000] + "N" * 10 + linear[2000:].lower(),
        "ACGé",
    ]
    expected_scaffolds.append(circular[1020:] + "N" * 30 + circular[30:1000])
    assert collect_sorted_tuples(
        read_assemblies(spark, f"{tmp_path}/mate_scaffolds"), "bases"
    ) == sort_rows(zip(expected_scaffolds))


def compute_expected_scaffolds(dataset_dir) -> list[tuple]:
    pairs_by_sample = definitions.group_by_sample(
        definitions.table(dataset_dir, "read_pairs", "isolate_reads")
    )
    return sort_rows(
        (source, *row)
        for source in ("contigs", "draft_contigs")
        for sample, rows in definitions.assemblies(dataset_dir, source).items()
        for row in definitions.build_expected_scaffolds(rows, pairs_by_sample[sample])
    )


def test_scaffolding_query_matches_reference_implementation(spark, data_dir):
    scaffolds = collect_sorted_tuples(
        queries.mate_link_scaffolding_job(spark, str(data_dir / "sf0.01")),
        "source",
        *SCAFFOLD_COLUMNS,
    )
    assert (
        scaffolds == compute_expected_scaffolds(data_dir / "sf0.01")
        and max(row[3] for row in scaffolds) > 1
    )


def test_closes_gaps_of_any_length_using_mates_for_the_assembly_kind(
    spark, tmp_path, stop_at
):
    rng = random.Random(2)
    genome = random_dna(rng, 3000)
    draft = (
        genome[:100]
        + "N"
        + genome[101:400]
        + "n" * 30
        + genome[1000:1500].lower()
        + "NN"
        + genome[1500:]
    )
    unclosable_draft = (
        "NN" + genome[2000:2100] + "N" + genome[2090:2200] + "N" + random_dna(rng, 50)
    )
    drafts_df = contigs(R_1=[draft, unclosable_draft, "ACGT"], R_2=[draft[:200]])
    reads_df = read_pairs(
        R_1=add_sequencing_errors(rng, generate_tiling_read_pairs(genome, 4), 0.003)
    )
    with stop_at("closing_finished"):
        finishing.close_gaps(drafts_df, reads_df, str(tmp_path))
    paired_df, second_mate_df = (
        finishing.close_gaps(drafts_df, reads_df, str(tmp_path), kind)
        for kind in ("assembly", "assembly_r2")
    )
    columns = ("contig_id", "gap_start", "gap_length", "fill", "reason")
    expected = [
        (0, 401, 30, genome[400:1000], None),
        (0, 931, 2, "", None),
        (3, 101, 1, None, "NO_READS"),
    ]
    expected += [
        (1, 1, 2, None, "BAD_FLANK"),
        (1, 103, 1, None, "OVERLAP"),
        (1, 214, 1, None, "NO_PATH"),
    ]
    assert collect_sorted_tuples(paired_df, *columns) == sort_rows(
        [*expected, (0, 101, 1, genome[100], None)]
    )
    assert collect_sorted_tuples(second_mate_df, *columns) == sort_rows(
        [*expected, (0, 101, 1, None, "NO_PATH")]
    )
    closed_df = read_assemblies(spark, f"{tmp_path}/closed_fasta")
    assert collect_sorted_tuples(closed_df, "upper(bases)") == sort_rows(
        zip([genome, unclosable_draft, "ACGT", draft[:200]])
    )
    assert (
        read_assemblies(
            spark, f"{tmp_path}/closed_fasta", second_mate_only=True
        ).count()
        == 4
    )


def test_read_pairs_resolve_repeats_shorter_than_the_fragment_length(tmp_path):
    rng, genomes = random.Random(3), {}
    for length in (100, 150, 220, 700):
        repeat = random_dna(rng, length)
        genomes[f"R_{length}"] = (
            random_dna(rng, 1500)
            + repeat
            + random_dna(rng, 1500)
            + repeat
            + random_dna(rng, 1500)
        )
    genomes["R_100"] += other_strand(genomes["R_100"][1500:1600]) + random_dna(rng, 800)
    reads_df = read_pairs(
        **{
            sample: generate_tiling_read_pairs(genome, 5, 400)
            for sample, genome in genomes.items()
        }
    )
    contigs_by_sample = definitions.group_by_sample(
        collect_dicts(assembly.assemble_samples(reads_df, str(tmp_path)))
    )
    for sample in ("R_100", "R_150", "R_220"):
        assert [row["bases"] for row in contigs_by_sample[sample]] == [
            canonicalize_sequence(genomes[sample])
        ], sample
    both_strands = f"{genomes['R_700']} {other_strand(genomes['R_700'])}"
    assert len(contigs_by_sample["R_700"]) == 4 and all(
        row["bases"] in both_strands for row in contigs_by_sample["R_700"]
    )


def test_mixed_culture_assembly_separates_organisms_and_reports_depths(spark, tmp_path):
    rng = random.Random(4)
    shared_region = random_dna(rng, 300)
    major_genome, minor_genome = (
        random_dna(rng, 1000) + shared_region + random_dna(rng, 1000) for _ in range(2)
    )
    pairs = generate_tiling_read_pairs(major_genome, 2) + generate_tiling_read_pairs(
        minor_genome, 22
    )
    contig_rows = collect_dicts(
        assembly.assemble_mixed_cultures(
            read_pairs(R_1=pairs, R_2=[("G" * 100, None)]), str(tmp_path)
        )
    )
    assert (
        contig_rows[0]["bases"] == canonicalize_sequence(major_genome)
        and len(contig_rows) == 3
    )
    assert all(
        row["bases"] in f"{minor_genome} {other_strand(minor_genome)}"
        and row["length"] > 950
        for row in contig_rows[1:]
    )
    kmer_counts = Counter(
        kmer for pair in pairs for read in pair for kmer in canonical_kmers(read, 33)
    )
    for row in contig_rows:
        assert row["depth"] == pytest.approx(
            mean(map(kmer_counts.get, canonical_kmers(row["bases"], 33)))
        )
    assert (
        f"_depth_{contig_rows[0]['depth']:.2f}\n"
        in (tmp_path / "culture_fasta" / "R_1.fasta").read_text()
    )
    assert collect_sorted_tuples(
        StoredTable(spark, f"{tmp_path}/culture_rejects").read()
    ) == [("R_2", "NO_CONTIG")]


def test_isolate_assemblies_have_high_genome_fraction_and_no_misassemblies(
    spark, data_dir
):
    rows = collect_dicts(
        queries.isolate_assembly_qc_job(spark, str(data_dir / "sf0.001"))
    )
    fractions = sorted(float(row["genome_fraction_pct"]) for row in rows)
    assert len(rows) >= 4 and fractions[len(rows) // 4] > 90, fractions
    assert sum(int(row["n_misassemblies"]) for row in rows) == 0
