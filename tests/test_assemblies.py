"""Tests for assembling known genomes from reads and evaluating assemblies with injected errors."""

import random
import re
from collections import Counter

import pytest

from strainlens import schemas
from strainlens.jobs import assembly as job
from strainlens.jobs.quality_tables import read_report_folder
from strainlens.operators.assemblies.debruijn import assemble
from strainlens.operators.assemblies.markers import marker_completeness
from strainlens.operators.assemblies.polishing import polish
from strainlens.operators.quality import assembly, completeness
from strainlens.plans import inputs
from strainlens.plans.assemblies.queries import contig_alignment
from strainlens.sources.fasta import read_assemblies
from strainlens.sources.stored import StoredTable
from tests import definitions
from tests.support import (
    canonicalize_sequence,
    contigs,
    random_dna,
    create_df,
    sort_rows,
    collect_by_key,
    make_single_reference_dfs,
    other_strand,
    read_pairs,
    collect_dicts,
    substitute_bases,
    generate_tiling_read_pairs,
    collect_sorted_tuples,
)

pytestmark = pytest.mark.usefixtures("spark")


def test_assembles_genomes_despite_read_errors_and_repeats(spark, tmp_path):
    rng = random.Random(1)
    repeat = random_dna(rng, 45)
    simple_genome = random_dna(rng, 900)
    repetitive_genome = (
        random_dna(rng, 400)
        + repeat
        + random_dna(rng, 400)
        + other_strand(repeat)
        + random_dna(rng, 400)
    )
    error_reads = [
        (substitute_bases(simple_genome[start : start + 100], rng.randrange(100)), None)
        for start in range(150, 650, 40)
    ]
    noise_reads = [("G" * 100, "g" * 100), ("ACGT" * 25, "N" * 100), ("", "AC")] * 30
    reads_by_sample = {
        "R_1": generate_tiling_read_pairs(simple_genome, 10)
        + error_reads
        + noise_reads,
        "R_2": generate_tiling_read_pairs(repetitive_genome.lower(), 10),
    }
    pairs_df = read_pairs(
        **reads_by_sample,
        R_3=noise_reads,
        R_4=generate_tiling_read_pairs(random_dna(rng, 180), 20, fragment=140),
    )
    expected = [
        ("R_1", canonicalize_sequence(simple_genome)),
        ("R_2", canonicalize_sequence(repetitive_genome)),
    ]
    assert (
        collect_sorted_tuples(
            job.assemble_samples(pairs_df, str(tmp_path)), "sample_id", "bases"
        )
        == expected
    )
    assert (
        collect_sorted_tuples(
            read_assemblies(spark, f"{tmp_path}/fasta"), "sample_id", "bases"
        )
        == expected
    )
    summary_df = StoredTable(spark, f"{tmp_path}/contigs_summary").read()
    assert collect_sorted_tuples(summary_df) == [
        ("R_1", 1, 0, 0),
        ("R_2", 1, 0, 0),
        ("R_3", 0, 0, 0),
        ("R_4", 0, 1, 180),
    ]


def test_second_mate_only_assembly_is_limited_to_covered_regions(tmp_path):
    genome = random_dna(random.Random(2), 700)
    qc_df = job.reads_to_assembly_qc(
        read_pairs(
            R_1=[*generate_tiling_read_pairs(genome, 60), (genome[:100], "G" * 100)],
            R_2=generate_tiling_read_pairs(genome, 999),
        ),
        *make_single_reference_dfs(genome, "R_1", "R_2"),
        str(tmp_path),
        second_mate_only=True,
    )
    metric_columns = (
        "n50",
        "genome_fraction_pct",
        "reference_mapped_pct",
        "reference_properly_paired_pct",
    )
    assert collect_sorted_tuples(qc_df, "kind", "species", *metric_columns) == [
        ("assembly_r2", "Aa_bb", "-", "0.0", "100.0", "-"),
        ("assembly_r2", "Aa_bb", "550", "78.571", "90.0", "-"),
    ]
    assert [path.name for path in (tmp_path / "fasta").iterdir()] == ["R_1_r2.fasta"]


def test_polishing_corrects_substitutions_and_indels():
    genome = random_dna(random.Random(4), 1200)
    draft = substitute_bases(genome[:500], 300) + genome[502:800] + "T" + genome[800:]
    drafts_df = create_df(
        "sample_id string, bases string", [("R_1", draft), ("R_2", draft)]
    )
    assert collect_sorted_tuples(
        polish(drafts_df, read_pairs(R_1=generate_tiling_read_pairs(genome, 7)))
    ) == [("R_1", genome, 3), ("R_2", draft, 0)]


def test_polishing_corrects_long_indels_and_appends_new_samples(
    spark, tmp_path, stop_at
):
    rng = random.Random(8)
    genome = random_dna(rng, 2400)
    draft = (
        genome[:300]
        + genome[309:600]
        + genome[612:900]
        + genome[930:1200]
        + random_dna(rng, 30)
        + genome[1200:1500]
    )
    draft += (
        random_dna(rng, 12)
        + genome[1500:1900]
        + genome[1904:1940]
        + random_dna(rng, 9)
        + genome[1940:]
    )
    reads_df = read_pairs(R_1=generate_tiling_read_pairs(genome, 5))
    first_batch_df = contigs(R_1=[draft.lower(), draft.lower(), "", None])
    with stop_at("polishing_finished"):
        job.polish_assemblies(first_batch_df, reads_df, str(tmp_path))
    job.polish_assemblies(first_batch_df, reads_df, str(tmp_path))
    polished_df = job.polish_assemblies(
        contigs(R_1=["ACGT"], R_2=["acgé"]), reads_df, str(tmp_path)
    )
    assert collect_sorted_tuples(polished_df, "sample_id", "bases", "corrections") == [
        ("R_1", genome, 7),
        ("R_2", "ACGÉ", 0),
    ]
    assert collect_sorted_tuples(
        read_assemblies(spark, f"{tmp_path}/polished_fasta"), "bases"
    ) == collect_sorted_tuples(polished_df, "bases")
    corrections = (
        StoredTable(spark, f"{tmp_path}/corrections").read().orderBy("pos").collect()
    )
    assert [len(row.new) - len(row.old) for row in corrections] == [
        9,
        12,
        30,
        -30,
        -12,
        4,
        -9,
    ]


def test_every_copy_of_a_repeat_is_aligned_and_scaffolded(spark, tmp_path):
    rng = random.Random(9)
    a = random_dna(rng, 3000)
    b = random_dna(rng, 3000)
    c = random_dna(rng, 3000)
    repeat = random_dna(rng, 1500)
    a = a[:999] + "A" + a[1000:-1] + "C"
    b = b[:-1] + "G"
    gapped = a[:700] + a[730:1400] + "N" * 12 + a[1400:2000]
    contigs_by_sample = {
        "R_1": [a, repeat, b, other_strand(repeat), c],
        "R_2": [a[:1000] + repeat],
        "R_3": [other_strand(gapped)],
    }
    job_args = (
        contigs(**contigs_by_sample),
        *make_single_reference_dfs(a + repeat + b + repeat + c, *contigs_by_sample),
        str(tmp_path),
    )
    metrics = collect_by_key(job.report_assembly_metrics(*job_args))
    assert (
        metrics["R_1"]["genome_fraction_pct"],
        metrics["R_1"]["duplication_ratio"],
    ) == (100, 1)
    assert (metrics["R_2"]["n_misassemblies"], metrics["R_2"]["unaligned_length"]) == (
        1,
        0,
    )
    layout_df = job.scaffold_assemblies(*job_args).filter("sample_id = 'R_1'")
    assert sorted(row.reference_pos for row in layout_df.collect()) == [
        1,
        3001,
        4501,
        7501,
        9001,
    ]
    (block,) = (
        StoredTable(spark, f"{tmp_path}/blocks")
        .read()
        .filter("sample_id = 'R_3'")
        .collect()
    )
    assert (
        block.contig_start,
        block.contig_end,
        block.ref_start,
        block.is_reverse,
    ) == (1, 1982, 1, True)
    assert re.fullmatch(r"\d+M30D\d+M12I600M", block.cigar)


def compute_block_scores(
    blocks_df, contig_sequences: dict, reference_sequences: dict
) -> Counter:
    scores = Counter()
    for block in collect_dicts(blocks_df):
        query_bases = contig_sequences[block["contig_id"]][
            block["contig_start"] - 1 : block["contig_end"]
        ].upper()
        query_bases = iter(
            other_strand(query_bases) if block["is_reverse"] else query_bases
        )
        ref_bases, score = (
            iter(
                reference_sequences[block["ref_contig"]][
                    block["ref_start"] - 1 :
                ].upper()
            ),
            -64,
        )
        for length, op in re.findall(r"(\d+)(.)", block["cigar"]):
            pairs = [
                (op != "D" and next(query_bases), op != "I" and next(ref_bases))
                for _ in range(int(length))
            ]
            score += (
                sum(1 if a == b != "N" else -4 for a, b in pairs)
                if op == "M"
                else -6 - int(length)
            )
        scores[block["contig_id"]] += score
    return scores


def test_short_inversions_and_relocations_score_near_optimal(tmp_path):
    genome, sequences = random_dna(random.Random(12), 4000), []
    for size in (65, 70, 85, 95, 105, 115, 125, 150, 220, 300):
        left_flank, segment, right_flank = (
            genome[size : size + 400],
            genome[size + 400 :][:size],
            genome[2 * size + 400 :][:400],
        )
        relocated = genome[3000 : 3000 + size]
        sequences += [
            left_flank + middle + right_flank
            for middle in (
                other_strand(segment),
                relocated,
                segment + relocated,
                relocated[9:],
            )
        ]
    blocks_df = job.align_assemblies(
        contigs(R_1=sequences), *make_single_reference_dfs(genome, "R_1"), str(tmp_path)
    )
    scores = compute_block_scores(
        blocks_df, dict(enumerate(sequences)), {"main": genome}
    )
    assert (
        max(
            definitions.compute_best_block_score(sequence, [genome]) - scores[i]
            for i, sequence in enumerate(sequences)
        )
        <= 10
    )


def test_dataset_draft_contigs_score_near_optimal(spark, data_dir):
    folder = data_dir / "sf0.001"
    assemblies = dict(
        collect_sorted_tuples(
            inputs.sample_assemblies(spark, str(folder)), "sample_id", "assembly"
        )
    )
    drafts, genomes = (
        definitions.table(folder, name) for name in ("draft_contigs", "genomes")
    )
    sequence_lookups = (
        {row[key]: row["bases"] for row in rows}
        for key, rows in (("contig_id", drafts), ("contig", genomes))
    )
    scores = compute_block_scores(
        contig_alignment(spark, str(folder)).filter("source = 'draft_contigs'"),
        *sequence_lookups,
    )
    within_tolerance = []
    references = definitions.references(folder, assemblies)
    for row in definitions.deduplicate_contigs(drafts):
        sequences = references[row["sample_id"]].values()
        if sequences and 500 <= len(row["bases"]) <= 2500:
            if (
                best_score := definitions.compute_best_block_score(
                    row["bases"], sequences
                )
            ) > 0.6 * len(row["bases"]):
                within_tolerance.append(
                    scores[row["contig_id"]] >= 0.99 * best_score - 20
                )
    assert len(within_tolerance) > 5 and all(within_tolerance)


def test_polished_assembly_is_realigned_in_same_output_folder(spark, tmp_path):
    genome = random_dna(random.Random(13), 1500)
    folder = str(tmp_path)
    drafts_df = contigs(R_1=[substitute_bases(genome, 400, 700, 1000)])
    reference_dfs = make_single_reference_dfs(genome, "R_1")
    draft_metrics_df = job.report_assembly_metrics(drafts_df, *reference_dfs, folder)
    assert collect_sorted_tuples(
        job.polish_assemblies(drafts_df, read_pairs(), folder), "corrections"
    ) == [(0,)]
    reads_df = read_pairs(R_1=generate_tiling_read_pairs(genome, 7))
    polished_metrics_df = job.check_with_reads(
        job.polish_assemblies(drafts_df, reads_df, folder),
        reads_df,
        *reference_dfs,
        folder,
    )
    assert [
        set(collect_sorted_tuples(df, "n_mismatches_per_100_kbp"))
        for df in (draft_metrics_df, polished_metrics_df)
    ] == [{(200,)}, {(0,)}]


def test_read_support_distinguishes_structural_variations_from_misassemblies(
    spark, tmp_path
):
    reference = random_dna(random.Random(10), 5000)
    strain = reference[:1000] + other_strand(reference[1000:1800]) + reference[1800:]
    first_breakpoint_reads = [
        (strain[start : start + 100], "ACGT") for start in (940, 950, 960)
    ]
    duplicate_reads = [
        (None, read)
        for read in (strain[1750:1850], other_strand(strain[1750:1850]).lower()) * 2
    ]
    sequences = [strain[:2500], strain[2500:3100] + strain[4400:]]
    checks_df = job.check_with_reads(
        contigs(
            R_1=sequences,
            R_2=sequences,
            R_3=sequences,
            R_4=[strain[:499]],
            R_5=sequences,
        ),
        read_pairs(
            R_1=generate_tiling_read_pairs(strain, 9),
            R_2=first_breakpoint_reads + duplicate_reads,
            R_4=duplicate_reads,
        ),
        *make_single_reference_dfs(reference, "R_1", "R_2", "R_3", "R_4"),
        str(tmp_path),
    )
    assert collect_sorted_tuples(
        checks_df,
        "sample_id",
        "kind",
        "reads",
        "n_structural_variations",
        "n_misassemblies",
    ) == [
        ("R_1", "assembly", 1058, 2, 1),
        ("R_1", "assembly_r2", 529, 2, 1),
        ("R_2", "assembly", 7, 1, 2),
        ("R_2", "assembly_r2", 4, 0, 3),
    ]
    expected_rejects = [
        ("R_3", "NO_READS"),
        ("R_4", "NO_LONG_CONTIG"),
        ("R_5", "NO_REFERENCE"),
    ]
    assert (
        collect_sorted_tuples(StoredTable(spark, f"{tmp_path}/rejects").read())
        == expected_rejects
    )
    stored_row = collect_by_key(StoredTable(spark, f"{tmp_path}/assembly").read())[
        "R_1"
    ]
    assert (
        len(stored_row) == 42
        and None not in stored_row.values()
        and stored_row["reference_mapped_pct"] == "100.0"
    )


def test_gene_completeness_is_based_on_aligned_bases(tmp_path):
    rng = random.Random(11)
    gene = random_dna(rng, 1000)
    assemblies_df = contigs(
        R_diverged=[substitute_bases(gene, *range(5, 1000, 18))],
        R_hollow=[gene[:40] + random_dna(rng, 920) + gene[-40:]],
        R_masked=[gene[:40] + "N" * 920 + gene[-40:]],
    )
    completeness_df = job.report_completeness(
        assemblies_df,
        create_df(schemas.MARKER_GENES, [(1, "gene", gene)]),
        str(tmp_path),
    )
    expected = [("R_diverged", 1, 0), ("R_hollow", 0, 1), ("R_masked", 0, 1)]
    assert (
        collect_sorted_tuples(
            completeness_df, "sample_id", "complete_count", "missing_count"
        )
        == expected
    )


def test_assembly_metrics_detect_injected_errors(storage, tmp_path):
    rng = random.Random(5)
    repeat = random_dna(rng, 600)
    plasmid = random_dna(rng, 1000)
    chromosome = (
        random_dna(rng, 6000)
        + repeat
        + random_dna(rng, 900)
        + repeat
        + random_dna(rng, 900)
    )
    mutated = (
        substitute_bases(chromosome[:1000], 3, 400, 405)
        + chromosome[1004:1500]
        + "ACCGT"
        + chromosome[1500:2000]
    )
    samples = {
        "R_whole": [
            chromosome,
            chromosome,
            other_strand(plasmid).lower(),
            chromosome[:499],
        ],
        "R_edited": [mutated],
        "R_mirrored": [other_strand(mutated)],
        "R_misjoined": [
            chromosome[:1000] + chromosome[3000:3600],
            chromosome[1000:2000] + other_strand(chromosome[2000:2700]) + plasmid[:500],
        ],
        "R_doubled": [
            chromosome[:1000],
            chromosome[:500] + "N" * 30 + chromosome[530:1000],
            random_dna(rng, 700),
        ],
        "R_repeat": [repeat],
        "R_foreign": [random_dna(rng, 800)],
    }
    expected = {
        "R_whole": {
            "n_contigs": 2,
            "genome_fraction_pct": 100,
            "duplication_ratio": 1,
            "nga50": 9000,
            "n_misassemblies": 0,
        },
        "R_edited": {
            "n_mismatches_per_100_kbp": 3e5 / 2001,
            "n_indels_per_100_kbp": 2e5 / 2001,
            "genome_fraction_pct": 20,
        },
        "R_misjoined": {
            "n_misassemblies": 3,
            "n_misassembled_contigs": 2,
            "misassembled_contigs_length": 3800,
            "la50": 2,
        },
        "R_doubled": {
            "duplication_ratio": 1.97,
            "unaligned_length": 730,
            "n_mismatches_per_100_kbp": 0,
            "nga50": None,
        },
        "R_repeat": {"total_aligned_length": 600, "n_misassemblies": 0},
        "R_foreign": {
            "genome_fraction_pct": 0,
            "unaligned_length": 800,
            "na50": None,
            "n50": 800,
        },
    }
    expected["R_mirrored"] = expected["R_edited"]
    metrics_df = job.report_assembly_metrics(
        contigs(**samples, R_unlabelled=[chromosome]),
        create_df(
            "sample_id string, assembly string", [(sample, "A1") for sample in samples]
        ),
        create_df(
            schemas.GENOMES,
            [
                ("main", "myco", 1, "A1", chromosome),
                ("plasmid", "myco", 1, "A1", plasmid),
            ],
        ),
        str(tmp_path),
    )
    actual = collect_by_key(metrics_df)
    assert actual.keys() == expected.keys()
    for sample, expected_metrics in expected.items():
        assert {
            name: actual[sample][name] for name in expected_metrics
        } == pytest.approx(expected_metrics), sample
    loaded_df = assembly.get_first_valid_reports(
        read_report_folder(storage, f"{tmp_path}/metrics_reports", assembly.PAIRED)
    )
    assert collect_sorted_tuples(
        loaded_df, "sample_id", "nga50"
    ) == collect_sorted_tuples(metrics_df, "sample_id", "coalesce(string(nga50), '-')")


def test_scaffolding_restores_order_strand_and_spacing(spark, tmp_path):
    rng = random.Random(7)
    chromosome = random_dna(rng, 4000)
    unrelated_contig = random_dna(rng, 600)
    layout_df = job.scaffold_assemblies(
        contigs(
            R_1=[
                chromosome[2400:],
                unrelated_contig,
                other_strand(chromosome[960:2000]),
                chromosome[:800],
                chromosome[:800],
            ],
            R_2=[chromosome],
        ),
        create_df("sample_id string, assembly string", [("R_1", "A1")]),
        create_df(schemas.GENOMES, [("main", "myco", 1, "A1", chromosome)]),
        str(tmp_path),
    )
    assert collect_sorted_tuples(
        layout_df, "contig_id", "place", "is_reverse", "reference_pos", "gap_after"
    ) == [
        (0, 3, False, 2401, None),
        (1, None, None, None, None),
        (2, 2, True, 961, 400),
        (3, 1, False, 1, 160),
    ]
    scaffold = (
        chromosome[:800]
        + "N" * 160
        + chromosome[960:2000]
        + "N" * 400
        + chromosome[2400:]
    )
    scaffolds_df = read_assemblies(spark, f"{tmp_path}/scaffolds")
    assert collect_sorted_tuples(scaffolds_df, "header", "bases") == [
        ("main", scaffold),
        ("piece", unrelated_contig),
    ]


def test_marker_genes_are_counted_as_single_multiple_fragmented_or_missing(
    storage, tmp_path
):
    rng = random.Random(6)
    genes = [random_dna(rng, 400) for _ in range(5)]
    variant = substitute_bases(genes[1], *range(0, 400, 10))
    markers = [
        *((f"gene{i}", bases) for i, bases in enumerate(genes)),
        ("gene1", variant),
    ]
    gene_with_deletion = substitute_bases(genes[0][:200], 90) + genes[0][206:]
    chromosome = (
        gene_with_deletion
        + random_dna(rng, 200)
        + other_strand(variant)
        + genes[2]
        + random_dna(rng, 100)
        + genes[2]
    )
    assemblies_df = contigs(
        R_1=[chromosome, chromosome, genes[3][:200], genes[3][200:], genes[4][:60]],
        R_2=[None, "N" * 99],
    )
    completeness_df = job.report_completeness(
        assemblies_df, create_df("marker string, bases string", markers), str(tmp_path)
    )
    count_columns = [f"{name}_count" for name in completeness.MARKER_CLASSES]
    assert collect_sorted_tuples(
        completeness_df, "sample_id", "complete_pct", *count_columns
    ) == [
        ("R_1", 60.0, 3, 2, 1, 1, 1),
        ("R_2", 0.0, 0, 0, 0, 0, 5),
    ]
    loaded_df = completeness.first_reports(
        read_report_folder(storage, f"{tmp_path}/markers_reports", completeness.KIND)
    )
    assert collect_sorted_tuples(loaded_df) == sort_rows(
        collect_sorted_tuples(completeness_df.drop("n_markers"))
    )


def test_diverged_marker_genes_are_found_without_long_exact_matches():
    # The genes and their mutated copies are synthetic.
    rng = random.Random(7)
    genes = [random_dna(rng, 200) for _ in range(40)]
    diverged = substitute_bases(genes[0], *range(9, 195, 10), *range(10, 195, 10))
    assemblies_df = contigs(
        R_1=[random_dna(rng, 4000) + diverged + random_dna(rng, 300)],
        R_2=[other_strand(diverged)],
        R_3=[substitute_bases(genes[0][:90], *range(9, 85, 10)), genes[1][:60]],
        R_4=[random_dna(rng, 200_000)],
    )
    markers_df = create_df(
        "marker string, bases string",
        [(f"gene{i}", bases) for i, bases in enumerate(genes)],
    )
    counts = collect_sorted_tuples(
        marker_completeness(assemblies_df, markers_df),
        "sample_id",
        "single_copy_count",
        "fragmented_count",
    )
    assert counts == [("R_1", 1, 0), ("R_2", 1, 0), ("R_3", 0, 1), ("R_4", 0, 0)]
