"""End-to-end CLI tests in which each command consumes the output of earlier commands."""

import random

import pyarrow.parquet as pq
import pytest

from strainlens import schemas
from strainlens.cli import main
from strainlens.jobs.quality_tables import get_sheet_headers
from strainlens.sources.stored import StoredTable
from tests.support import (
    create_arrow_table,
    at,
    random_dna,
    make_fastq_files,
    substitute_bases,
    generate_tiling_read_pairs,
    collect_sorted_tuples,
    write_files,
)

LIST_FILE_ARGS = "--labels labels.yaml --references refs.yaml"


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Provide a function that runs a CLI command and returns selected columns of an output table.

    Commands run in a temporary directory with small input files. A leading @ in an argument expands to that
    directory's absolute path.
    """
    genome = random_dna(random.Random(1), 1200)
    files = {
        "labels.yaml": "R_1: Aa_bb\n",
        "refs.yaml": "Aa_bb:\n- A1\n",
        "ref/A1.fna": f">c the chromosome\r\n{genome[:70].lower()}\r\n{genome[70:]}\r\n",
        "old/a.qc.csv": "id,x\nH_1,7",
    }
    write_files(
        tmp_path, files | {"genes.fna": f">gene1 variant 1\n{genome[100:400]}\n"}
    )
    write_files(
        tmp_path / "fq" / "R",
        make_fastq_files(
            "R_1", generate_tiling_read_pairs(substitute_bases(genome, 600), 10)
        ),
    )
    tables = {
        "genomes": [
            ("c", "myco", 2, "A1", genome),
            ("gene", "16S", 2, None, genome[:300]),
        ],
        "taxa": [(1, 1, "R", "root"), (2, 1, "S", "Aa bb")],
        "attr_updates": [(1, "R_1", at(), [("stage", "done")])],
    }
    for name, rows in tables.items():
        pq.write_to_dataset(
            create_arrow_table(schemas.TABLES[name], rows), tmp_path / f"{name}.parquet"
        )
    monkeypatch.chdir(tmp_path)

    def run_command(command, table, *columns):
        name, *args = command.split()
        main(
            [
                name,
                *(
                    f"{tmp_path}/{arg[1:]}" if arg.startswith("@") else arg
                    for arg in args
                ),
            ]
        )
        output_table = StoredTable(spark, f"{tmp_path}/{table}")
        return collect_sorted_tuples(
            (
                output_table.read()
                if output_table.folders()
                else spark.read.parquet(output_table.location)
            ),
            *columns,
        )

    return run_command


def test_bookkeeping_commands(run):
    assert run(
        f"resolve-references ref @a {LIST_FILE_ARGS}",
        "a/sample_references",
        "assembly",
        "fasta_count",
    ) == [("A1", 1)]
    assert run("check-genomes ref ref @b --references refs.yaml", "b", "action") == [
        ("INDEX",)
    ]
    assert run(
        "find-accessions ref @j --labels labels.yaml", "j/accessions", "found"
    ) == [(False,)]
    assert run(
        "read-manifest fq @c --subfolders --exclude R_2,R_3", "c/manifest", "paired"
    ) == [(True,)]
    assert run(
        f"variant-manifest fq/R ref @d {LIST_FILE_ARGS}", "d/manifest", "vcf_name"
    ) == [("R_1_ploidy.vcf",)]
    assert run("merge-labels @e --labels labels.yaml", "e", "species", "outcome") == [
        ("Aa_bb", "INSERTED")
    ]
    assert run("append-sheets old @f", "f", "id", "x") == [("H_1", "7")]
    assert run("merge-attributes @attr_updates.parquet @g", "g", "name", "value") == [
        ("stage", "done")
    ]
    assert run(
        "stream attributes @attr_updates.parquet @h --finish", "h/activity", "updates"
    ) == [(1,)]
    assert run("query taxon_lineages @ @i", "i", "ancestors") == [([1, 2],), ([1],)]


def test_screening_commands(run):
    assert (
        run("read-quality fq/R @a", "a/read_quality", "valid_reads", "mean_quality")
        == [(96, 37.0)] * 2
    )
    source_args = "--genomes @genomes.parquet --taxa @taxa.parquet"
    assert run(
        f"build-databases @db {source_args}", "db/shelves", "sum(size(kmers))"
    ) == [(1440,)]
    assert run("screen fq/R @db @b --only myco", "b/myco_lines", "max(depth)") == [(1,)]
    assert run(
        "classification-qc b/reports @c", "c/classification_qc", "main_taxon_s"
    ) == [("Aa bb",)]
    assert run("audit-reports b/reports @d", "d", "reason") == []


def test_variant_commands(run, tmp_path):
    assert run(
        f"reads-to-variants fq/R @a --genomes @ref {LIST_FILE_ARGS}",
        "a/calls",
        "sample_id",
        "pos",
    ) == [("R_1", 601)]
    assert (
        (tmp_path / "a/vcf/R_1_ploidy.vcf")
        .read_text()
        .splitlines()[-1]
        .startswith("c\t601\t")
    )
    assert run(
        "call-variants @a/sam @b --genomes @a/genomes", "b/calls", "sample_id", "pos"
    ) == [("R_1", 601)]
    assert run(
        "recalibrate @a/sam @c --genomes @genomes.parquet",
        "c/alignments",
        "min(changed)",
    ) == [(100,)]


def test_assembly_commands(run):
    assert run("assemble fq/R @a", "a/contigs", "length") == [(1200,)]
    assert run(
        f"assembly-manifest a/fasta fq ref @b {LIST_FILE_ARGS}", "b/manifest", "status"
    ) == [("READY",)]
    assert run(
        f"compare-assemblies @a/fasta @c --genomes @genomes.parquet {LIST_FILE_ARGS}",
        "c/metrics",
        "nga50",
    ) == [(1200,)]
    assert run(
        f"assembly-qc c/metrics_reports @d {LIST_FILE_ARGS}",
        "d/assembly",
        "species",
        "n50",
    ) == [("Aa_bb", "1200")]
    assert run(
        f"scaffold @a/fasta @g --genomes @genomes.parquet {LIST_FILE_ARGS}",
        "g/layout",
        "place",
    ) == [(1,)]
    assert run(
        "find-markers @a/fasta @genes.fna @e", "e/markers", "single_copy_count"
    ) == [(1,)]
    assert run(
        "completeness-qc e/markers_reports @f", "f/completeness", "complete_pct"
    ) == [(100.0,)]


def test_correction_and_finishing_commands(run, tmp_path):
    genome = random_dna(random.Random(1), 1200)
    gapped_fasta = f">one\n{genome[:400]}NN{genome[450:700]}\n>two\n{genome[720:]}\n"
    write_files(
        tmp_path / "fasta", {"R_1.fasta": gapped_fasta, "R_1_r2.fasta": gapped_fasta}
    )
    assert run(
        "correct-reads fq/R @a", "a/correction_summary", "mates", "changed_mates"
    ) == [(192, 0)]
    assert run(
        "link-contigs @fasta a/corrected_fastq @b", "b/chains", "place", "gap_before"
    ) == [(1, None), (2, 20)]
    assert run("close-gaps @fasta fq/R @c", "c/assembly_r2_gaps", "fill") == [
        (genome[400:450],)
    ]
    assert run(
        "find-proteins @fasta @genes.fna @d",
        "d/protein_hits",
        "contig_start",
        "contig_end",
    ) == [(101, 400)]
    assert run(
        "polish @c/closed_fasta fq/R @e --second-mate-only", "e/r2/corrections", "pos"
    ) == [(601,)]
    assert [path.name for path in (tmp_path / "e/r2/polished_fasta").iterdir()] == [
        "R_1_r2.fasta"
    ]
    assert (
        run(
            f"structural-variants fq/R @f --genomes @genomes.parquet {LIST_FILE_ARGS}",
            "f/structural_variants",
        )
        == []
    )


def test_assembly_qc_from_raw_reads(run):
    command = (
        f"reads-to-assembly-qc fq/R @a --genomes @genomes.parquet {LIST_FILE_ARGS}"
    )
    metric_columns = (
        "reference_properly_paired_pct",
        "genome_fraction_pct",
        "n_mismatches_per_100_kbp",
    )
    assert run(command, "a/assembly", *metric_columns) == [("100.0", "100.0", "83.333")]


def test_genomes_are_loaded_once_and_only_from_a_single_file(run, tmp_path):
    references_yaml = "".join(f"S{n}:\n- A{n}\n" for n in range(1, 5))
    write_files(
        tmp_path,
        {"refs.yaml": references_yaml, "ref/A2.fna": ">x\nA", "ref/_A22.fna": ">y\nC"},
    )
    assert run("load-genomes ref @g --references refs.yaml", "g_rejects") == [
        ("A2", 2),
        ("A3", 0),
        ("A4", 0),
    ]
    write_files(
        tmp_path,
        {"ref/A1.fna": ">changed\nT", "ref/v[A3].fna": ">c\nac gt\nN\n>p 1\n>c\nTT\n"},
    )
    stored_rows = run(
        "load-genomes ref @g --references refs.yaml",
        "g",
        "assembly",
        "contig",
        "length(bases)",
    )
    assert stored_rows == [("A1", "c", 1200), ("A3", "A3|c", 5), ("A3", "p", 0)]


def test_reports_with_the_same_file_name_load_as_separate_samples(run, spark, tmp_path):
    names = [
        "R_1/transposed_report",
        "R_2/transposed_report",
        "old/R_3",
        "report",
        "R_4/my_copy",
        "R_5/my_copy",
    ]
    write_files(
        tmp_path,
        {f"reports/{name}.tsv": f"N50\n{n50}" for n50, name in enumerate(names, 1)},
    )
    expected = [("R_1", "1"), ("R_2", "2"), ("R_3", "3"), ("R_4", "5"), ("R_9", "4")]
    assert (
        run(
            f"assembly-qc reports @a {LIST_FILE_ARGS}", "a/assembly", "sample_id", "n50"
        )
        == expected[:3]
    )
    assert StoredTable(spark, f"{tmp_path}/a/quarantine").read().count() == 3
    write_files(tmp_path, {"listed.tsv": f"R_4\t{tmp_path}/reports/R_4/my_copy.tsv\n"})
    assert (
        run(
            f"assembly-qc listed.tsv @a --listed {LIST_FILE_ARGS}",
            "a/assembly",
            "sample_id",
            "n50",
        )
        == expected[:4]
    )
    assert (
        run(
            f"assembly-qc reports/report.tsv @a --sample R_9 {LIST_FILE_ARGS}",
            "a/assembly",
            "sample_id",
            "n50",
        )
        == expected
    )


@pytest.mark.parametrize(
    ("kind", "column", "cell", "value", "load"),
    [
        ("completeness", "complete_count", "124.0", 124, "completeness-qc reports @a"),
        (
            "assembly_r2",
            "n50",
            "1.50",
            "1.50",
            f"assembly-qc reports @a --second-mate-only {LIST_FILE_ARGS}",
        ),
    ],
)
def test_later_loads_skip_samples_imported_from_a_sheet(
    run, tmp_path, kind, column, cell, value, load
):
    headers = dict(reversed(get_sheet_headers(kind).items()))
    rows = [
        {"sample_id": "R_1", column: cell},
        {"sample_id": "R_2"},
        {"sample_id": "R_1", column: "9"},
        {column: "9"},
    ]
    lines = [
        ";".join(row.get(name, "") for name in headers) for row in (headers, *rows)
    ]
    reports = {"json": '{"results": {"Complete BUSCOs": 7}}', "tsv": "N50\n7"}
    files = {
        f"reports/R_{n}.{extension}": text
        for n in (1, 2, 3)
        for extension, text in reports.items()
    }
    write_files(tmp_path, files | {"sheet.csv": "\r\n".join(lines)})
    for _ in range(2):
        unnamed_rows = run(
            f"import-quality-sheet @sheet.csv {kind} @a --separator ;",
            f"a/{kind}_unnamed_rows",
            column,
        )
        assert unnamed_rows == [("9",)]
    assert run(load, f"a/{kind}", "sample_id", column) == [
        ("R_1", value),
        ("R_2", None),
        ("R_3", type(value)(7)),
    ]
