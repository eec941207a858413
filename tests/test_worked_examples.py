"""Query edge-case tests using small synthetic datasets and hand-calculated expected results."""

import json
import math
import random
from fractions import Fraction

import pyarrow.parquet as pq
import pytest

from strainlens import schemas
from strainlens.plans.registry import discover_queries
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    at,
    random_dna,
    other_strand,
    substitute_bases,
    collect_sorted_tuples,
)

REFERENCES = [
    ("Aa_bb", 1, "A1", None, None),
    ("Aa_cc", 2, "A2", None, None),
    ("Dd_ee", 3, "A3", None, None),
]
GENOME = "ACGTTGCAAGGCTATCCGAT"


@pytest.fixture
def expect(spark, tmp_path):
    """Return a helper that runs a query and asserts its output rows. Omitted input tables are empty."""

    def assert_query_result(query_name, expected, columns="*", **tables):
        for table, schema in schemas.TABLES.items():
            pq.write_table(
                create_arrow_table(schema, tables.get(table, [])),
                tmp_path / f"{table}.parquet",
            )
        assert_same_rows(
            collect_sorted_tuples(
                discover_queries()[query_name](spark, str(tmp_path)), *columns.split()
            ),
            expected,
        )

    return assert_query_result


def report(sample, db, *lines, day=0.0, folder="a", distinct=50):
    """Build report_lines rows from (clade reads, direct reads, rank, indented name) tuples."""
    path = f"/{folder}/{sample}_{db}.kreport"
    return [
        (
            sample,
            db,
            path,
            line_number,
            "1.0",
            clade_reads,
            direct_reads,
            99,
            distinct,
            rank,
            1,
            name,
            at(day),
        )
        for line_number, (clade_reads, direct_reads, rank, name) in enumerate(lines, 1)
    ]


def species(sample, db="myco", day=0.0, folder="a", distinct=50, **read_counts):
    lines = [
        (count, count, "S", name.replace("_", " "))
        for name, count in read_counts.items()
    ]
    return report(sample, db, *lines, day=day, folder=folder, distinct=distinct)


def make_screening_reports(sample, human=0, day=0.0):
    """Build the human and fungi contaminant reports for a 100-read sample."""
    lines = report(
        sample,
        "human",
        (100 - human, 100 - human, "U", "none"),
        (human, human, "R", "root"),
        day=day,
    )
    return lines + report(sample, "fungi", (0, 0, "R", "root"))


def labels(**labels_by_sample):
    return [
        (index, sample, "isolates", label)
        for index, (sample, label) in enumerate(labels_by_sample.items())
    ]


def quality_reports(*reports):
    """Build quality_reports rows from (sample, kind, metrics keyed by header) tuples."""

    def serialize_metrics(kind, metrics):
        if kind == "completeness":
            return json.dumps({"results": metrics})
        return "\t".join(metrics) + "\n" + "\t".join(metrics.values())

    return [
        (index, sample, kind, at(), serialize_metrics(kind, metrics))
        for index, (sample, kind, metrics) in enumerate(reports)
    ]


def listing(*paths, size=1):
    return [(path, size, at()) for path in paths]


def test_sample_selection_prioritizes_exclusions_and_matches_exact_ids(expect):
    reports = [
        (f"/in/{sample}_myco.kreport", at(), "")
        for sample in ("A_1", "A_11", "A_2", "A_3", "B_1")
    ]
    selection_files = [
        ("/x/A.include", "A_1,\r\nA_2, A_3"),
        ("/y/A.exclude", "A_2,a_1,B_1"),
        ("/B.include", ",\n"),
    ]
    decisions = {
        "A_1": "SELECTED",
        "A_11": "NOT_INCLUDED",
        "A_2": "EXCLUDED",
        "A_3": "NOT_INCLUDED",
        "B_1": "SELECTED",
    }
    expected = [(sample, sample[0], decision) for sample, decision in decisions.items()]
    expect(
        "sample_selection",
        expected,
        inbox_files=reports + [(path, at(), text) for path, text in selection_files],
    )


def test_reanalysis_worklist_reports_first_matching_reason_per_database(expect):
    lines = report("R_1", "human", (0, 0, "U", "none")) + report(
        "R_1", "human", (5, 5, "R", "root"), folder="b"
    )
    lines += report("R_1", "fungi", (-1, 5, "R", "root")) + report(
        "R_1", "16S", (5, 5, "S1", "sub")
    )
    lines += (
        make_screening_reports("R_2", human=1)
        + report("R_2", "myco", (5, 5, "S1", "sub"))
        + species("R_2", "16S", a=1)
    )
    expected = [
        ("R_1", "human", "NO_ROOT", 1, "/lab/fq/R_1_1.fq.gz"),
        ("R_1", "fungi", "EMPTY_REPORT", 0, "/lab/fq/R_1_1.fq.gz"),
        ("R_1", "myco", "MISSING_REPORT", 0, "/lab/fq/R_1_1.fq.gz"),
        ("R_1", "16S", "NO_TAXA", 0, "/lab/fq/R_1_1.fq.gz"),
        ("R_2", "fungi", "NO_READS", 0, None),
    ]
    files = listing("/lab/fq/R_1_1.fq.gz", "/lab/fq/R_1_2.fq.gz", "/lab/fq/R_2_1.fq.gz")
    expect("reanalysis_worklist", expected, report_lines=lines, file_listing=files)


def test_clade_audit_uses_reported_counts_of_direct_children(expect):
    tree = [
        (10, 1, "R", "root"),
        (7, 1, "G", "  g"),
        (3, 3, "S", "    a"),
        (None, 9, "S", "    cut"),
    ]
    lines = report("R_1", "myco", *tree, (2, 2, "S", "    b"), (2, 3, "G", "  h"))
    expected = [("g", 6, 2, 1), ("h", 3, 0, -1)]
    expect(
        "clade_count_audit",
        expected,
        "taxon expected children difference",
        report_lines=lines * 2,
    )


def test_read_redistribution_runs_exactly_twenty_iterations(expect):
    tree = [
        (0, 9000, "R", "root"),
        (0, 30, "G", "  g"),
        (1, 0, "S", "    a"),
        (1, 1, "S", "      nested"),
    ]
    lines = report(
        "R_1",
        "myco",
        *tree,
        (0, 0, "S", "    none"),
        (50, 50, "S", "  b"),
        (7, 7, "G", "  bare"),
    )
    reads_a, reads_b = 1, 50
    for _ in range(20):
        reads_a, reads_b = 1 + 30 + Fraction(
            9000 * reads_a, reads_a + reads_b
        ), 50 + Fraction(9000 * reads_b, reads_a + reads_b)
    expected = [
        ("a", float(reads_a), float(reads_a / 9081)),
        ("b", float(reads_b), float(reads_b / 9081)),
    ]
    expect(
        "species_read_redistribution",
        expected,
        "taxon estimated_reads share",
        report_lines=lines,
    )


def test_weak_hits_require_at_least_ten_reads_and_under_ten_distinct_minimizers(expect):
    hits = {
        "R_1": (10, 9),
        "R_2": (30, 0),
        "R_3": (30, 9),
        "R_4": (99, 10),
        "R_5": (9, 1),
        "R_6": (99, None),
    }
    lines = [
        line
        for sample, (reads, distinct) in hits.items()
        for line in species(sample, distinct=distinct, a=reads)
    ]
    expect(
        "weak_minimizer_hits",
        [("myco", "a", 4, 3, 0.75, 70, "R_2")],
        report_lines=lines + species("R_7", b=50),
    )


def test_prevalence_counts_samples_without_the_taxon_as_zero(expect):
    lines = (
        make_screening_reports("R_1")
        + species("R_1", a=3, b=1)
        + species("R_2", b=5, a=5)
        + species("R_3", a=0)
    )
    expected = [
        ("myco", "S", "a", 2, 1, 8, 2 / 3, 0.755 / 3),
        ("myco", "S", "b", 2, 1, 6, 2 / 3, 0.255 / 3),
    ]
    expect("taxon_prevalence", expected, report_lines=lines)


def test_run_summary_interpolates_median_and_uses_strict_isolate_thresholds(expect):
    lines = (
        make_screening_reports("R_1")
        + species("R_1", a=95, b=5)
        + species("R_1", "16S", a=1)
    )
    lines += (
        make_screening_reports("R_2", 1)
        + species("R_2", a=9)
        + make_screening_reports("R_3", 4)
        + make_screening_reports("R_4", 40)
    )
    lines += species("R_5", b=9) + species("lone", b=9)
    expected = [
        ("R", 5, 409, 4, 1, 2, 2, 2.5, 40.0),
        ("lone", 1, 9, 1, 0, 0, 1, None, None),
    ]
    expect("run_qc_summary", expected, report_lines=lines)


def test_run_top_taxa_returns_top_five_with_ties_in_code_point_order(expect):
    lines = species("R_1", a=5, b=2, C=2, d=2, e=1, f=1, g=0) + species("R_2", a=7, e=0)
    top_taxa = [("a", 12, 2), ("C", 2, 1), ("b", 2, 1), ("d", 2, 1), ("e", 1, 1)]
    expected = [
        ("R", "myco", rank, *taxon_stats, taxon_stats[1] / 20)
        for rank, taxon_stats in enumerate(top_taxa, 1)
    ]
    expect("run_top_taxa", expected, report_lines=lines)


def test_carryover_requires_ten_reads_under_one_percent_and_same_run_donor(expect):
    lines = (
        species("R_1", a=991, b=10)
        + species("R_2", a=990, b=10)
        + species("R_3", a=5000, b=9, c=10)
    )
    lines += (
        species("R_5", b=70)
        + species("R_4", b=70)
        + species("R_6", b=20)
        + species("S_1", c=900)
    )
    expect("run_carryover", [("R_1", "b", 10, 3, "R_4", 70)], report_lines=lines)


def test_contamination_trend_uses_27_day_lookback_and_equal_sample_weights(expect):
    lines = (
        make_screening_reports("R_1", 10)
        + make_screening_reports("R_2", 20, 0.99)
        + make_screening_reports("R_3", 60, 27)
        + make_screening_reports("R_4", 2, 28)
    )
    expected = [
        (at().date(), 2, 15.0, 2, 15.0),
        (at(27).date(), 1, 60.0, 3, 30.0),
        (at(28).date(), 1, 2.0, 2, 31.0),
    ]
    expect(
        "contamination_trend",
        expected,
        report_lines=lines + make_screening_reports("R_5", 99)[:2],
    )


def test_drift_compares_against_previous_report_with_reads(expect):
    lines = species("R_1", folder="z", a=3, b=1) + species(
        "R_1", day=1, folder="y", a=0
    )
    lines += species("R_1", day=2, folder="b", a=1, b=1, c=8) + species(
        "R_1", day=2, folder="c", a=2, b=2, c=16
    )
    expected = [(10, 4, 0.2), (20, 10, 1.0)]
    expect(
        "repeated_report_drift",
        expected,
        "reads previous_reads overlap",
        report_lines=lines,
    )


def test_ninety_percent_label_threshold_is_inclusive(expect):
    lines = (
        make_screening_reports("R_1")
        + species("R_1", Aa_bb=90, x=10)
        + make_screening_reports("R_2")
        + species("R_2", Aa_bb=89, x=11)
    )
    lines += (
        make_screening_reports("R_3")
        + species("R_3", aa_bb_c=5)
        + species("R_4", Aa_bb=5)
    )
    expected = [("R_1", "Aa_bb", 90.0, "A1"), ("R_3", "aa_bb_c", 100.0, None)]
    expect(
        "labels_from_classification",
        expected,
        report_lines=lines,
        species_refs=REFERENCES,
    )


def test_concordance_uses_latest_label_and_is_case_sensitive(expect):
    lines = (
        species("R_1", Aa_bb=5)
        + species("R_1", "16S", Aa_bb=5)
        + species("R_2", Aa_bb=5)
    )
    lines += (
        species("R_2", "16S", x=5, Aa_bb=5)
        + species("R_3", aa_bb=5)
        + species("R_4", Aa_bb=5)
    )
    label_rows = [
        (-1, "R_1", "isolates", "old"),
        *labels(R_1="Aa_bb", R_2="Aa_bb", R_3="Aa_bb", R_4=None),
    ]
    expected = [
        ("Aa_bb", "Aa_bb", 2, 2 / 3, True, 1),
        ("Aa_bb", "aa_bb", 1, 1 / 3, False, 0),
    ]
    expect("label_concordance", expected, report_lines=lines, sample_labels=label_rows)


def test_five_percent_major_taxon_threshold_is_inclusive(expect):
    shannon = -sum(share * math.log(share) for share in (0.05, 0.86, 0.05, 0.04))
    lines = species("R_1", z=5, a=86, b=5, c=4) + species("R_2", a=96, b=4)
    expect(
        "mixed_cultures",
        [("R_1", 3, "a", 0.86, "z", 0.05, shannon)],
        report_lines=lines,
    )


def test_sample_dossier_joins_three_sources_on_exact_sample_id(expect):
    reports = quality_reports(
        (
            "R_1",
            "completeness",
            {"Complete percentage": 97.5, "Multi copy percentage": 1},
        ),
        (
            "R_11",
            "assembly",
            {"# contigs": "12", "N50": "1e3", "Genome fraction (%)": "99.50"},
        ),
        ("R_2", "assembly_r2", {"N50": "5"}),
    )
    expected = [
        (
            "R_1",
            True,
            True,
            False,
            "x",
            100,
            5.0,
            "a",
            True,
            97.5,
            1.0,
            None,
            None,
            None,
        ),
        ("R_11", False, False, True, *[None] * 7, 12.0, None, 99.5),
    ]
    lines = make_screening_reports("R_1", 5) + species("R_1", a=9)
    label_rows = labels(R_1="x", R_3="y")
    expect(
        "sample_dossier",
        expected,
        report_lines=lines,
        quality_reports=reports,
        sample_labels=label_rows,
    )


def test_assembly_metrics_roll_up_to_genus_and_overall_levels(expect):
    sizes = {"R_1": "10", "R_2": "20", "R_3": "90", "R_4": "-", "R_5": "1000"}
    reports = [
        (sample, "assembly", {"N50": size, "Genome fraction (%)": size})
        for sample, size in sizes.items()
    ]
    expected = [
        ("SPECIES", "Aa_bb", 2, 15.0, None, 15.0, 80.0),
        ("SPECIES", "Aa_cc", 1, 90.0, None, 90.0, None),
        ("SPECIES", "Dd_ee", 1, None, None, None, None),
        ("GENUS", "Aa", 3, 20.0, None, 40.0, 80.0),
        ("GENUS", "Dd", 1, None, None, None, None),
        ("ALL", "all", 4, 20.0, None, 40.0, 80.0),
    ]
    expect(
        "species_assembly_summary",
        expected,
        quality_reports=quality_reports(
            *reports, ("R_1", "completeness", {"Complete percentage": 80})
        ),
        sample_labels=labels(
            R_1="Aa_bb", R_2="Aa_bb", R_3="Aa_cc", R_4="Dd_ee", R_5="unlisted"
        ),
        species_refs=REFERENCES,
    )


def test_paired_and_r2_assembly_metrics_are_compared_numerically(expect):
    n50_by_sample = {
        "R_1": ("1", "1.0"),
        "R_2": ("9", "10"),
        "R_3": ("8", "1"),
        "R_4": ("2", "4"),
        "R_5": ("7", "-"),
    }
    kinds = ("assembly", "assembly_r2")
    reports = [
        (sample, kinds[i], {"N50": values[i]})
        for sample, values in n50_by_sample.items()
        for i in (0, 1)
    ]
    expect(
        "paired_vs_r2_assembly",
        [("n50", 4, 5.0, 4.0, 2, 1, 1)],
        quality_reports=quality_reports(*reports),
    )


def test_outliers_must_exceed_five_median_absolute_deviations(expect):
    gc_by_species = {
        "Aa_bb": "59.8 60.2 60.2 60.3 60.3 60.4 60.4 60.800001",
        "Aa_cc": "1 2 3 999",
        "Dd_ee": "5 5 5 6 999",
    }
    samples = {
        f"{name}{i}": (name, gc)
        for name, gc_values in gc_by_species.items()
        for i, gc in enumerate(gc_values.split())
    }
    expect(
        "assembly_outliers",
        [("Aa_bb7", "gc_pct", "Aa_bb", 60.800001, 60.3, 0.1, 5.00001)],
        quality_reports=quality_reports(
            *((name, "assembly", {"GC (%)": gc}) for name, (_, gc) in samples.items())
        ),
        sample_labels=labels(**{sample: name for sample, (name, _) in samples.items()}),
        species_refs=REFERENCES,
    )


def test_file_search_matches_literal_suffixes_and_respects_directory_depth(expect):
    searches_by_path = {
        "/lab/fq/.R1.fq.gz": ["reads_flat", "reads_tree"],
        "/lab/fq/R/x/a_1.fastq.gz": ["reads_tree"],
        "/lab/fasta/_a.fasta": ["assemblies"],
        "/ref/indexed/g.fa": ["genomes"],
        "/ref/indexed/g.fna.bwt": ["indexes"],
    }
    unmatched_paths = [
        "/lab/fq2/a_1.fq.gz",
        "/lab/fq/a_1xfq.gz",
        "/lab/fasta/old/a.fasta",
        "/ref/indexed/g.FNA",
    ]
    expected = [
        (search, path)
        for path, searches in searches_by_path.items()
        for search in searches
    ]
    expect(
        "files_by_suffix",
        expected,
        "search_name path",
        file_listing=listing(*searches_by_path, *unmatched_paths, size=0),
    )


def test_sample_progress_reports_first_missing_step(expect):
    files = listing(*(f"/lab/fq/{sample}_1.fq.gz" for sample in ("R_1", "R_11", "R_2")))
    files += listing("/lab/fasta/R_11_r2.fasta", "/lab/vcf/R_11_ploidy.vcf") + listing(
        "/lab/fasta/R_2.fasta", size=0
    )
    lines = [
        line
        for sample in ("R_11", "R_2")
        for line in make_screening_reports(sample) + species(sample, a=1)
    ] + make_screening_reports("R_1")
    expect(
        "sample_progress",
        [
            ("R_1", *[False] * 5, "primary"),
            ("R_11", *[True] * 5, None),
            ("R_2", True, True, *[False] * 3, "assembly"),
        ],
        file_listing=files,
        report_lines=lines,
        inbox_files=[
            (f"/in/{sample}_16S.kreport", at(), None) for sample in ("R_11", "R_2")
        ],
        quality_reports=quality_reports(("R_11", "assembly_r2", {"N50": "1"})),
    )


def aligned(read_name, flag, pos, bases, tlen=0, quality="I"):
    alignment_fields = ("c", pos, 60, f"{len(bases)}M", None, None, tlen)
    return (
        ord(read_name),
        "R_1",
        read_name,
        flag,
        *alignment_fields,
        bases,
        quality * len(bases),
    )


def test_kmer_completeness_counts_distinct_kmers_in_long_contigs(expect):
    genome = random_dna(random.Random(1), 1100)
    contigs = [
        substitute_bases(genome[:600], 300),
        other_strand(genome[400:900]).lower(),
        genome[601:],
    ]
    expect(
        "assembly_kmer_completeness",
        [("R_1", "A1", 1000, 800 - 101, 101, 69.9)],
        contigs=[(index, "R_1", "piece", bases) for index, bases in enumerate(contigs)],
        genomes=[("c", "myco", 1, "A1", genome)],
        sample_labels=labels(R_1="Aa_bb"),
        species_refs=REFERENCES,
    )
