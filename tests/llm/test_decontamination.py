"""Test benchmark matching against the full edit-distance matrix. All items and their edited copies are synthetic."""

import random
import re

import numpy as np
import pytest

from corpus_pipeline import drop_benchmark_leaks
from strainlens.llm.arrays import lengths_to_offsets
from strainlens.llm.decontamination import (
    find_benchmark_matches,
    build_contamination_report,
)
from strainlens.llm.edit_distance import Searches, find_closest_substrings
from tests.llm.corpora import EDGE_CASE_TEXTS, TEXTS_SCHEMA, documents, generate_text
from tests.support import create_df

ITEMS_SCHEMA = "item_id bigint, text string"


def compute_reference_edit_distance(pattern, text) -> tuple[int, int]:
    column = list(range(len(pattern) + 1))
    best_match = (len(pattern), 0)
    for end, symbol in enumerate(text, 1):
        previous, column = column, [0]
        for row, pattern_symbol in enumerate(pattern):
            column.append(
                min(
                    previous[row] + (pattern_symbol != symbol),
                    previous[row + 1] + 1,
                    column[row] + 1,
                )
            )
        best_match = min(best_match, (column[-1], end))
    return best_match


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = ["other"] * rng.randrange(2)
    return " ".join(words)


@pytest.mark.parametrize("symbols_per_pass", [1 << 18, 500])
def test_bit_parallel_distance_matches_reference_implementation(
    monkeypatch, symbols_per_pass
):
    monkeypatch.setattr(
        "strainlens.llm.edit_distance._SYMBOLS_PER_PASS", symbols_per_pass
    )
    rng = random.Random(0)
    lengths = [1, 63, 64, 65, 128, 129, *(rng.randint(1, 90) for _ in range(294))]
    patterns = [rng.choices(range(3), k=length) for length in lengths]
    pattern_ids = [*range(len(patterns)), *rng.choices(range(6), k=60)]
    texts = [rng.choices(range(4), k=rng.randint(0, 90)) for _ in pattern_ids]
    offsets = lengths_to_offsets([len(text) for text in texts])
    pattern_symbols, text_symbols = (
        np.array([symbol for row in rows for symbol in row], np.uint64)
        for rows in (patterns, texts)
    )
    searches = Searches(np.array(pattern_ids), offsets[:-1], offsets[1:])
    distances, ends = find_closest_substrings(
        pattern_symbols, lengths_to_offsets(lengths), text_symbols, searches
    )
    expected = [
        compute_reference_edit_distance(patterns[pattern_id], text)
        for pattern_id, text in zip(pattern_ids, texts, strict=True)
    ]
    assert list(zip(distances, ends - offsets[:-1], strict=True)) == expected


@pytest.mark.parametrize("index_bytes", [1 << 20, 900])
def test_matches_equal_brute_force(spark, index_bytes):
    rng = random.Random(2)
    items = [
        generate_text(seed, size)
        for seed, size in enumerate([4, 5, 9, 10, 14, 15, 29, 70])
    ] + ["again " * 12, "", None]
    texts = [
        *EDGE_CASE_TEXTS,
        items[6][:90],
        items[6][90:],
        items[5].upper().replace(" ", " — "),
        f"{items[4]} " * 3,
    ]
    for seed in range(150):
        edited_item = apply_random_edits(rng.choice(items[:8]), rng.randrange(14), rng)
        texts.append(
            f"{generate_text(100 + seed, rng.randrange(6))} {edited_item}. {generate_text(300 + seed, rng.randrange(6))}"
        )

    expected = []
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            pattern, words = (
                re.findall(r"[^\W_]+", (raw_text or "").lower())
                for raw_text in (item, text)
            )
            if (
                pattern
                and (best_match := compute_reference_edit_distance(pattern, words))[0]
                <= len(pattern) // 5
            ):
                is_distinctive = len(pattern) >= 5 or len(" ".join(pattern)) >= 20
                expected.append(
                    (doc_id, item_id, len(pattern), *best_match, is_distinctive)
                )
    benchmark_df = create_df(
        ITEMS_SCHEMA, [*enumerate(items), (7, items[7]), (None, items[3])]
    )
    assert (
        sorted(
            find_benchmark_matches(
                documents(texts), benchmark_df, index_bytes=index_bytes
            ).collect()
        )
        == expected
    )
    assert 40 < len(expected) < 130


def test_report_has_one_row_per_input_row_with_non_null_id(spark):
    item = generate_text(1, 20)
    docs_df = create_df(
        TEXTS_SCHEMA,
        [
            (1, item),
            (1, item),
            (2, None),
            (3, generate_text(2, 50_000) + " " + item),
            (None, item),
        ],
    )
    report_df = build_contamination_report(
        docs_df,
        find_benchmark_matches(
            docs_df, create_df(ITEMS_SCHEMA, [(8, item), (7, f"{item} more")])
        ),
    )
    contaminated = (True, 2, 8, 0)
    assert sorted(report_df.collect()) == [
        (1, *contaminated),
        (1, *contaminated),
        (2, False, 0, None, None),
        (3, *contaminated),
    ]


def test_short_items_match_but_only_distinctive_items_count_as_contamination(
    spark, tmp_path
):
    # The questions are synthetic.
    question = "哪一座城市的河流在冬天也不会结冰"
    benchmark_df = create_df(
        ITEMS_SCHEMA,
        enumerate(["Define mitochondrial heteroplasmy.", f"{question}？", "Yes", "?!"]),
    )
    docs_df = documents(
        [
            "Yes: define mitochondrial heteroplasmy",
            f"请问{question}呢",
            "oh yes",
            "define eyes?!",
        ]
    )
    assert sorted(
        build_contamination_report(
            docs_df, find_benchmark_matches(docs_df, benchmark_df)
        ).collect()
    ) == [
        (0, True, 1, 0, 0),
        (1, True, 1, 1, 0),
        (2, False, 0, 2, 0),
        (3, False, 0, None, None),
    ]
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    assert sorted(
        row["doc_id"]
        for row in drop_benchmark_leaks(spark, docs_df, str(tmp_path)).collect()
    ) == [2, 3]


def test_items_without_spaces_match_by_character_at_any_length(spark):
    rng, texts = random.Random(5), {}
    for num_clauses in (9, 10, 60):
        texts[num_clauses] = "，".join(
            "".join(map(chr, rng.sample(range(0x4E00, 0x9000), 12)))
            for _ in range(num_clauses)
        )
    edited_texts = [
        f"前{text[:3]}甲{text[4:30]}乙{text[31:70]}丙{text[71:]}后"
        for text in texts.values()
    ]
    docs_df = documents(
        [*edited_texts, *(text.replace("，", "") for text in texts.values())]
    )
    matches_df = find_benchmark_matches(
        docs_df, create_df(ITEMS_SCHEMA, texts.items())
    ).select("doc_id", "item_id", "distance")
    assert sorted(matches_df.collect()) == [
        (0, 9, 3),
        (1, 10, 3),
        (2, 60, 3),
        (3, 9, 0),
        (4, 10, 0),
        (5, 60, 0),
    ]


def test_zero_distinctive_words_counts_all_matches_and_ties_break_by_lowest_item_id(
    spark,
):
    docs_df = documents(["oh yes and no"])
    benchmark_df = create_df(ITEMS_SCHEMA, [(5, "Yes"), (3, "no"), (4, "oh")])
    report_df = build_contamination_report(
        docs_df, find_benchmark_matches(docs_df, benchmark_df, distinctive_words=0)
    )
    assert report_df.collect() == [(0, True, 3, 3, 0)]


def test_large_benchmark_returns_same_matches_in_two_document_scans(spark):
    items = [
        *(generate_text(seed, 20) for seed in range(12)),
        generate_text(0, 20),
        "哪一座城市的河流在冬天也不会结冰",
        "one",
        "",
    ]
    benchmark_df = create_df(ITEMS_SCHEMA, [*enumerate(items), (1, items[2])])
    rows = [
        *enumerate(items),
        (0, items[0]),
        (1, items[5]),
        (50, f"请问{items[13]}呢"),
        (51, " ".join(items)),
    ]
    docs_df = create_df(TEXTS_SCHEMA, rows)
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    word_matches_df = find_benchmark_matches(
        docs_df.mapInArrow(count_rows, TEXTS_SCHEMA),
        benchmark_df.filter("item_id != 13"),
        index_bytes=500,
    )
    assert rows_scanned.value == 2 * len(rows)
    char_matches_df = find_benchmark_matches(
        docs_df, benchmark_df.filter("item_id = 13"), index_bytes=50
    )
    assert sorted(word_matches_df.union(char_matches_df).collect()) == sorted(
        find_benchmark_matches(docs_df, benchmark_df).collect()
    )
    assert char_matches_df.count() == 3


@pytest.mark.parametrize("index_bytes", [1 << 20, 500])
def test_finds_all_matches_when_items_and_documents_share_prefix(
    spark, cluster_plans, index_bytes
):
    prefix = "which of the following is true"
    items = [f"{prefix} {generate_text(seed, 19)}" for seed in range(20)]
    texts = [
        f"{prefix} {generate_text(100 + seed, 30)} {'' if seed % 3 else items[0]}"
        for seed in range(300)
    ]
    docs_df = documents([*texts, f"{prefix} " * 5000 + items[7]])
    matches_df = find_benchmark_matches(
        docs_df, create_df(ITEMS_SCHEMA, enumerate(items)), index_bytes=index_bytes
    )
    expected = [
        *((doc_id, 0, 0, 61) for doc_id in range(0, 300, 3)),
        (300, 7, 0, 30_025),
    ]
    assert (
        sorted(matches_df.select("doc_id", "item_id", "distance", "end_word").collect())
        == expected
    )


def test_empty_inputs_produce_no_matches(spark):
    assert find_benchmark_matches(
        documents([generate_text(1, 9)]), create_df(ITEMS_SCHEMA, [(1, "?!")])
    ).isEmpty()
    assert find_benchmark_matches(
        documents([]), create_df(ITEMS_SCHEMA, [(1, generate_text(1, 9))])
    ).isEmpty()
    assert find_benchmark_matches(
        documents([generate_text(1, 9)]), create_df(ITEMS_SCHEMA, [])
    ).isEmpty()
