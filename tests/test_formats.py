"""Tests for FASTQ, FASTA and SAM file I/O."""

import gzip
import random

import pytest
from pyspark.errors import PySparkException

from strainlens import schemas
from strainlens.sources import fasta, fastq
from strainlens.sources.sam import read_sam, write_sam
from tests.support import (
    random_dna,
    make_fastq_files,
    create_df,
    sort_rows,
    collect_sorted_tuples,
    write_files,
)


def test_fastq_mates_are_paired_in_file_order(storage, tmp_path):
    rng = random.Random(1)
    mates = [
        (random_dna(rng, 20), random_dna(rng, rng.randrange(3))) for _ in range(10_050)
    ]
    files = make_fastq_files("R_1", mates) | {
        "R_2_1.fastq.gz": gzip.compress(
            b"@a 1:N\r\nAC\r\n+\r\n@F\r\n@b\r\nG\r\n+b\r\n+"
        ),
        "R_2_2.fastq.gz": gzip.compress(b"@a 2:N\nT\n+\n#\n\n"),
        "R_3_1.fq.gz": gzip.compress(b"@lone/1\nA\n+\nF\n"),
        "R_4_1.fq.gz": b"",
    }
    pairs_df = fastq.read_fastq_pairs(
        fastq.find_read_files(storage, write_files(tmp_path, files))
    )
    assert pairs_df.dtypes == create_df(schemas.READ_PAIRS, []).dtypes
    assert pairs_df.select("pair_id").distinct().count() == len(mates) + 3
    assert collect_sorted_tuples(
        pairs_df.filter("sample_id = 'R_1'"), "read_name", "bases1", "bases2"
    ) == sort_rows((f"read{index}", *pair) for index, pair in enumerate(mates))
    assert collect_sorted_tuples(
        pairs_df.filter("sample_id != 'R_1'").drop("pair_id")
    ) == [
        ("R_2", "a", "AC", "@F", "T", "#"),
        ("R_2", "b", "G", "+", None, None),
        ("R_3", "lone", "A", "F", None, None),
    ]


def test_truncated_fastq_raises_instead_of_dropping_reads(storage, tmp_path):
    input_dir = write_files(
        tmp_path, {"R_1_1.fq.gz": gzip.compress(b"@a\nAC\n+\nFF\n@b\nAC\n")}
    )
    with pytest.raises(PySparkException, match="middle of a record"):
        fastq.read_fastq_pairs(fastq.find_read_files(storage, input_dir))


def test_fasta_round_trip_with_wrapped_lines(spark, tmp_path):
    rng = random.Random(2)
    rows = [
        ("R+1 %_2", n, f"piece {n} a>b", random_dna(rng, length))
        for n, length in enumerate([160, 0, 81, 5000])
    ]
    fasta.write_assemblies(
        create_df("sample_id string, contig_no int, header string, bases string", rows),
        str(tmp_path),
    )
    assert (
        max(map(len, (tmp_path / "R+1 %_2.fasta").read_text().splitlines()))
        == fasta.LINE_WIDTH
    )
    write_files(
        tmp_path,
        {"R_3.v2.fasta": "\n>x\r\nac\r\n\r\nGT\r\n>y", "R_3_r2.fasta": ">z\nA\n"},
    )
    contigs_df = fasta.read_assemblies(spark, str(tmp_path))
    assert contigs_df.dtypes == create_df(schemas.CONTIGS, []).dtypes
    expected = [
        *((sample, header, bases) for sample, _, header, bases in rows),
        ("R_3", "x", "acGT"),
        ("R_3", "y", ""),
    ]
    assert collect_sorted_tuples(contigs_df.drop("contig_id")) == sort_rows(expected)
    second_mate_df = fasta.read_assemblies(spark, str(tmp_path), second_mate_only=True)
    assert collect_sorted_tuples(second_mate_df, "sample_id", "header") == [
        ("R_3", "z")
    ]


def test_rewriting_sam_with_more_part_files_does_not_duplicate_records(spark, tmp_path):
    rows = [
        (
            n,
            "R_1",
            f"r{n // 2}",
            99,
            "c1",
            5,
            60,
            "2M",
            ("c1", "c2")[n % 2],
            9,
            -4,
            "AC",
            "F@",
        )
        for n in range(60)
    ]
    rows.append(
        (60, "R_2", "lost", 77, None, None, 0, None, None, None, 0, "ACG", None)
    )
    alignments_df = create_df(schemas.ALIGNMENTS, rows)
    contigs_df = create_df(
        "sample_id string, contig string, contig_length int",
        [("R_1", "c1", 50), ("R_1", "c2", 20)],
    )
    assert (
        write_sam(
            alignments_df.filter("aln_id < 30"),
            contigs_df,
            str(tmp_path),
            records_per_file=30,
        )
        == 1
    )
    assert write_sam(alignments_df, contigs_df, str(tmp_path), records_per_file=30) == 3
    _, second_part = (tmp_path / "R_1.sam.list").read_text().splitlines()
    assert (tmp_path / second_part).read_text().splitlines()[1:4] == [
        "@SQ\tSN:c1\tLN:50",
        "@SQ\tSN:c2\tLN:20",
        "@RG\tID:R_1\tLB:R\tPL:MGI\tPM:G50\tSM:R_1",
    ]
    actual_df = read_sam(spark, str(tmp_path))
    assert actual_df.dtypes == alignments_df.dtypes
    assert collect_sorted_tuples(actual_df.drop("aln_id")) == collect_sorted_tuples(
        alignments_df.drop("aln_id")
    )


def test_sam_without_read_groups_takes_the_sample_from_the_file_name(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"R_7.sam": "@HD\tVN:1.6\nr\t4\t*\t0\t0\t*\t*\t0\t0\t*\t*\n"}
    )
    assert collect_sorted_tuples(
        read_sam(spark, input_dir), "sample_id", "flag", "pos", "bases"
    ) == [("R_7", 4, None, None)]
