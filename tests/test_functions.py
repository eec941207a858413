"""Tests comparing scalar expressions and k-mer extraction with Python reference implementations."""

import random
import sys

import numpy as np
import pytest

from strainlens.functions import dna, numbers, paths, text
from strainlens.operators import sequences
from tests import support
from tests.support import canonical_kmers, create_df, sort_rows, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("spark")


def evaluate(expression, data_type, values):
    result_df = create_df(f"n int, x {data_type}", enumerate(values)).selectExpr(
        "n", expression
    )
    return [value for _, value in sorted(result_df.collect())]


def test_literals_round_trip_through_the_sql_parser(spark):
    values = [
        "it's",
        "back\\slash\\",
        "${spark.app.name}",
        "100%_\\%",
        "line\nfeed",
        "菌",
    ]
    assert (
        spark.range(1).selectExpr(f"array({text.sql_literals(values)})").first()[0]
        == values
    )


def test_trim_removes_only_whitespace():
    separators = "\x1c\x1d\x1e\x1f"
    spaces = [
        chr(code)
        for code in range(sys.maxunicode)
        if chr(code).isspace() and chr(code) not in separators
    ]
    unchanged = [f"{char}a" for char in (*separators, chr(0x200B), chr(0xFEFF), "\x00")]
    trimmed = evaluate(
        text.trim_whitespace("x"),
        "string",
        [f" {space} a{space}b{space}" for space in spaces] + unchanged,
    )
    assert trimmed == [f"a{space}b" for space in spaces] + unchanged


def test_rounding_matches_numpy():
    values = [n / 1000 for n in range(5, 20000, 10)]
    assert evaluate(numbers.round_half_even("x", 2), "double", values) == list(
        np.round(values, 2)
    )


def test_decimals_are_formatted_without_scientific_notation():
    formatted = evaluate(
        numbers.format_decimal("x", 4),
        "double",
        [12.0, 0.0007, 1.4, 100.0, 1e9, -0.25, 12.300000000000001],
    )
    assert formatted == [
        "12.0",
        "0.0007",
        "1.4",
        "100.0",
        "1000000000.0",
        "-0.25",
        "12.3",
    ]


def test_parse_number_accepts_only_plain_unsigned_decimals():
    parsed = evaluate(
        numbers.parse_number("x"),
        "string",
        ["1", "01.50", "1.", ".5", "1e3", "-1", "1\n", "٣", "", None],
    )
    assert parsed == [1.0, 1.5, *[None] * 8]


def test_derives_ids_and_names_from_a_read_file_path():
    name_expr = paths.file_name("x")
    expressions = [
        paths.stem(name_expr),
        paths.strip_extension(name_expr),
        paths.run_id(name_expr),
        paths.sample_id(name_expr),
    ]
    expressions += [paths.second_mate_path(name_expr), paths.mate_pair_glob("x")]
    assert evaluate(
        f"array({', '.join(expressions)})", "string", ["/in/RUN1/RUN1_10_1.fq.gz"]
    ) == [
        [
            "RUN1_10_1",
            "RUN1_10_1.fq",
            "RUN1",
            "RUN1_10",
            "RUN1_10_2.fq.gz",
            "/in/RUN1/RUN1_10*",
        ]
    ]


def make_edge_case_sequences():
    rng = random.Random(3)
    long_sequence = support.random_dna(rng, 9000)
    return [
        long_sequence,
        support.other_strand(long_sequence[:300]).lower(),
        f"{long_sequence[:150]}N🧫{long_sequence[200:420]}",
        "ACGT" * 40,
        "AC",
        "",
        None,
    ]


@pytest.mark.parametrize("k", [21, 32, 33, 64, 101])
def test_packed_kmers_map_one_to_one_to_canonical_kmers(k):
    rows = list(enumerate(make_edge_case_sequences()))
    kmer_rows = sequences.kmers(create_df("n int, bases string", rows), k).collect()
    expected_kmers = [kmer for _, bases in rows for kmer in canonical_kmers(bases, k)]
    packed_kmers = [str(row.kmer) for row in kmer_rows]
    assert (
        len(set(zip(expected_kmers, packed_kmers, strict=True)))
        == len(set(expected_kmers))
        == len(set(packed_kmers))
    )


def test_positioned_kmers_have_correct_sequence_offset_and_strand():
    rows = list(enumerate(make_edge_case_sequences()))
    expected = [
        (n, start, kmer, kmer != bases[start : start + 21].upper())
        for n, bases in rows
        for start in range(len(bases or ""))
        for kmer in canonical_kmers(bases[start : start + 21], 21)
    ]
    kmers_df = sequences.extract_positioned_kmers(
        create_df("n int, bases string", rows), 21
    )
    assert collect_sorted_tuples(
        kmers_df, "n", "start", dna.decode_kmer("kmer", 21), "flipped"
    ) == sort_rows(expected)
