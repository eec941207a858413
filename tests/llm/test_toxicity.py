"""Test the block-max index against a dense matrix product and scores against held-out labels. Toxic terms are synthetic."""

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from strainlens.llm.arrays import matrix_to_list_array, lengths_to_offsets
from strainlens.llm.block_max import BlockMaxIndex, SparseRows
from strainlens.llm.queries import nearest_example_toxicity
from strainlens.llm.tables import read_corpus_table
from strainlens.llm.toxicity import (
    _find_neighbours_by_words,
    _pack_word_examples,
    score_toxicity,
)
from strainlens.llm.word_index import WordIndex
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support import create_df, collect_by_key

LABELS_SCHEMA = "doc_id bigint, toxic int"


def generate_normalized_rows(
    seed: int, num_rows: int, idf: np.ndarray
) -> tuple[SparseRows, np.ndarray]:
    counts = np.random.default_rng(seed).poisson(
        0.8 / np.arange(1, len(idf) + 1), (num_rows, len(idf))
    )
    sparse = SparseRows(
        lengths_to_offsets((counts > 0).sum(1)), counts.nonzero()[1], counts[counts > 0]
    ).tf_idf(idf)
    dense = np.where(counts > 0, 1 + np.log(np.maximum(counts, 1)), 0) * idf
    return sparse, dense / np.maximum(
        np.linalg.norm(dense, axis=1, keepdims=True), 1e-300
    )


@pytest.mark.parametrize("count", [1, 10])
def test_block_max_index_returns_exact_nearest_neighbours(count):
    idf = np.linspace(1, 6, 60)
    (examples, dense_examples), (queries, dense_queries) = generate_normalized_rows(
        1, 1500, idf
    ), generate_normalized_rows(2, 2000, idf)
    neighbours, cosines = BlockMaxIndex.of(examples, len(idf)).nearest(queries, count)
    similarities = (dense_queries @ dense_examples.T).round(12)
    top_k = np.argsort(-similarities, axis=1, kind="stable")[:, :count]
    assert cosines == pytest.approx(
        np.take_along_axis(similarities, top_k, 1), abs=1e-11
    )
    assert (neighbours == np.where(cosines > 0, top_k, -1)).all()


def test_block_max_index_prunes_blocks_without_candidates(monkeypatch):
    idf = np.linspace(1, 6, 60)
    calls = []
    block_cosines = BlockMaxIndex._block_cosines
    index = BlockMaxIndex.of(generate_normalized_rows(1, 5000, idf)[0], len(idf))
    monkeypatch.setattr(
        BlockMaxIndex,
        "_block_cosines",
        lambda *args: calls.append(1) or block_cosines(*args),
    )
    index.nearest(SparseRows(np.array([0, 1]), np.array([40]), np.array([1.0])), 3)
    assert 1 <= len(calls) <= 3 < index.maxima.shape[1]


@pytest.mark.parametrize("long_lists", [0, 8, 256])
@pytest.mark.parametrize("examples, count", [(20, 10), (3000, 1), (3000, 10)])
def test_word_index_returns_exact_nearest_neighbours(examples, count, long_lists):
    idf = np.linspace(1, 6, 200)
    (vectors, dense_examples), (queries, dense_queries) = generate_normalized_rows(
        1, examples, idf
    ), generate_normalized_rows(2, 700, idf)
    neighbours, cosines = WordIndex.of(vectors, len(idf), long_lists).nearest(
        queries, count
    )
    similarities = (dense_queries @ dense_examples.T).round(12)
    top_k = np.argsort(-similarities, axis=1, kind="stable")[:, :count]
    assert cosines == pytest.approx(
        np.take_along_axis(similarities, top_k, 1), abs=1e-11
    )
    assert (neighbours == np.where(cosines > 0, top_k, -1)).all()


def test_word_index_prunes_blocks_with_low_upper_bounds(monkeypatch):
    angles = np.linspace(0.1, 1.5, 5000)
    calls = []
    block_cosines = WordIndex._block_cosines
    weights = np.column_stack([np.cos(angles), np.sin(angles)]).ravel()
    index = WordIndex.of(
        SparseRows(2 * np.arange(5001), np.tile([0, 1], 5000), weights), 2, long_lists=1
    )
    monkeypatch.setattr(
        WordIndex,
        "_block_cosines",
        lambda *args: calls.append(1) or block_cosines(*args),
    )
    neighbours, _ = index.nearest(
        SparseRows(np.array([0, 2]), np.array([0, 1]), np.array([0.05, 0.9975**0.5])), 3
    )
    assert neighbours.tolist() == [[4999, 4998, 4997]] and 1 <= len(calls) <= 4 < len(
        index.blocks
    )


def test_detects_unseen_inflections_with_matching_evidence(spark):
    rng = random.Random(1)
    texts = [
        generate_text(seed, 60) + f" Grumbl{generate_text(seed, 1)}!" * (seed % 8 == 0)
        for seed in range(400)
    ]
    unlabelled = [
        *EDGE_CASE_TEXTS,
        generate_text(900, 40_000) + " GRUMBLING",
        "grumbles",
        generate_text(901, 80),
    ]
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(400)] + [
        (0, 0),
        (400, None),
        (None, 1),
        (9999, 1),
    ]
    rng.shuffle(labels)
    scores = collect_by_key(
        score_toxicity(
            documents(texts + unlabelled),
            create_df(LABELS_SCHEMA, labels),
            max_examples=300,
        ),
        "doc_id",
    )
    for doc_id, text in enumerate(texts + unlabelled):
        if "grumbl" in (text or "").lower():
            assert scores[doc_id]["score"] > 0.9 and scores[doc_id][
                "matched_terms"
            ] == ["gru*"]
            assert [
                (neighbour["example_id"] % 8, neighbour["toxic"])
                for neighbour in scores[doc_id]["evidence"]
            ] == [(0, True)] * 10
        else:
            assert (
                0 < scores[doc_id]["score"] < 0.05
                and scores[doc_id]["matched_terms"] == []
            )
            assert len(scores[doc_id]["evidence"]) == (
                0 if text in EDGE_CASE_TEXTS else 10
            )


def test_learns_toxic_term_prefixed_by_another_toxic_term(spark):
    suffixes = ["zor"] * 80 + ["zorhead"] * 60 + ["zorbic", ""] * 430
    docs = documents(
        [
            f"{generate_text(seed, 30)} {suffix}"
            for seed, suffix in enumerate([*suffixes, "zorhead"])
        ]
    )
    scores = collect_by_key(
        score_toxicity(
            docs,
            create_df(
                LABELS_SCHEMA, [(doc_id, int(doc_id < 140)) for doc_id in range(1000)]
            ),
        ),
        "doc_id",
    )
    assert [doc_id for doc_id in range(1001) if scores[doc_id]["score"] > 0.5] == [
        *range(140),
        1000,
    ]


def test_neighbours_and_votes_match_brute_force(spark):
    rng = random.Random(2)
    toxic_terms = ["ax", "oy", "uz", "ew", "iq"]
    term_counts = [
        Counter(rng.choices(toxic_terms, k=rng.randint(1, 6) * (seed % 3 == 0)))
        for seed in range(600)
    ]
    texts = [
        " ".join([generate_text(seed, 20), *counts.elements()])
        for seed, counts in enumerate(term_counts)
    ]
    is_toxic = [
        bool(counts) and seed % 30 > 0 for seed, counts in enumerate(term_counts)
    ]
    scores = collect_by_key(
        score_toxicity(
            documents(texts), create_df(LABELS_SCHEMA, enumerate(map(int, is_toxic)))
        ),
        "doc_id",
    )

    matched, unmatched = (
        {
            doc_id: row
            for doc_id, row in scores.items()
            if bool(term_counts[doc_id]) == has_terms
        }
        for has_terms in (True, False)
    )
    assert (len(matched), len(unmatched)) == (200, 400)
    assert verify_evidence_and_calibration(matched, term_counts, is_toxic)[1] > 0
    _, toxic_slope, clean_slope = verify_evidence_and_calibration(
        unmatched, [Counter(text.split()) for text in texts], is_toxic
    )
    assert toxic_slope > -1e-9 and clean_slope < 1e-9


def verify_evidence_and_calibration(
    scores: dict, term_counts: list[Counter], is_toxic: list[bool]
) -> np.ndarray:
    """Check the evidence against brute-force TF-IDF cosine similarities computed from ``term_counts``.

    Also check that a single logistic curve maps neighbour votes to scores, and return its coefficients.
    """
    doc_frequencies = Counter(word for counts in term_counts for word in counts)
    idf = {
        word: 1 + math.log((1 + len(term_counts)) / (1 + count))
        for word, count in doc_frequencies.items()
    }
    vectors = np.array(
        [
            [(1 + math.log(counts[w])) * idf[w] if w in counts else 0 for w in idf]
            for counts in term_counts
        ]
    )
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
    votes, log_odds = [], []
    for doc_id, row in scores.items():
        cosines, neighbour_ids = vectors @ vectors[doc_id], [
            example["example_id"] for example in row["evidence"]
        ]
        assert list(cosines[neighbour_ids]) == pytest.approx(
            sorted(cosines[cosines > 0], reverse=True)[:10]
        )
        weights = (
            sum(100 * cosines[i] ** 2 for i in neighbour_ids if is_toxic[i] == label)
            for label in (True, False)
        )
        votes.append([1, *map(math.log1p, weights)])
        log_odds.append(math.log(row["score"] / (1 - row["score"])))
    coefficients = np.linalg.lstsq(votes, log_odds)[0]
    assert list(votes @ coefficients) == pytest.approx(log_odds)
    return coefficients


def test_detects_near_duplicate_of_toxic_example_without_matched_terms(spark):
    rng = random.Random(3)
    originals = [
        " ".join("".join(rng.choices("bcdfghklmnprstvw", k=8)) for _ in range(12))
        for _ in range(200)
    ]
    texts = [
        replace_random_words(text, 200 * copy + i, 1)
        for copy in range(3)
        for i, text in enumerate(originals)
    ]
    labels = create_df(
        LABELS_SCHEMA, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    )
    scores = collect_by_key(score_toxicity(documents(texts), labels), "doc_id")
    unmatched_ids = [
        doc_id for doc_id in range(400, 600) if not scores[doc_id]["matched_terms"]
    ]
    assert len(unmatched_ids) > 180
    assert [doc_id for doc_id in unmatched_ids if scores[doc_id]["score"] > 0.5] == [
        doc_id for doc_id in unmatched_ids if doc_id % 5 == 0
    ]


def test_respects_max_example_bytes_and_scores_all_documents(spark):
    texts = [
        generate_text(0, 5000),
        *(f"shared own{doc_id:03}" for doc_id in range(1, 60)),
    ]
    labels = create_df(LABELS_SCHEMA, [(doc_id, 0) for doc_id in range(60)])
    scores = score_toxicity(
        documents(texts), labels, max_example_bytes=7 * len(texts[1])
    ).collect()
    assert (
        len(scores) == 60
        and len({neighbour.example_id for row in scores for neighbour in row.evidence})
        == 7
    )


def make_duplicate_heavy_corpus():
    """Build synthetic documents and labels.

    Of the 300 labelled texts, 100 are near-duplicates of one long toxic text and 40 contain a toxic term.
    """
    long_toxic_text = generate_text(
        5000, 8000, "ac ef ih oj up yq cw fx hz ja pe qi wo xu zy ca fe hi jo pu"
    )
    near_duplicates = [f"{long_toxic_text} copy{i}" for i in range(100)]
    distinct_texts = [
        generate_text(seed, 30) + " Grumblewort!" * (seed < 40) for seed in range(200)
    ]
    unlabelled = [generate_text(900, 30) + " grumblewort", generate_text(901, 30)]
    return documents(near_duplicates + distinct_texts + unlabelled), create_df(
        LABELS_SCHEMA, [(doc_id, int(doc_id < 140)) for doc_id in range(300)]
    )


def test_long_near_duplicates_do_not_mask_other_toxic_terms(spark):
    scores = collect_by_key(score_toxicity(*make_duplicate_heavy_corpus()), "doc_id")
    assert [doc_id for doc_id in range(302) if scores[doc_id]["score"] > 0.5] == [
        *range(140),
        300,
    ]
    assert [
        100 <= neighbour["example_id"] < 140 for neighbour in scores[300]["evidence"]
    ] == [True] * 10


def test_page_size_does_not_affect_scores(spark):
    single_page_df, multi_page_df = (
        score_toxicity(*make_duplicate_heavy_corpus(), page_postings=size)
        for size in (1 << 30, 400_000)
    )
    assert sorted(multi_page_df.collect()) == sorted(single_page_df.collect())


def test_held_out_documents_have_high_f1_and_calibrated_scores(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.1")
    held_out_df = nearest_example_toxicity(spark, corpus_dir).filter("held_out")
    labelled_df = held_out_df.join(
        read_corpus_table(spark, corpus_dir, "labels"), "doc_id"
    )
    f1, bias = labelled_df.selectExpr(
        "2 * sum(predicted * toxic) / sum(predicted + toxic)", "avg(score - toxic)"
    ).first()
    assert f1 > 0.9 and abs(bias) < 0.02


def test_handles_empty_labels_and_empty_documents(spark):
    docs = create_df(TEXTS_SCHEMA, [(1, "a"), (1, "a"), (2, None), (None, "b")])
    scores = score_toxicity(docs, create_df(LABELS_SCHEMA, [])).select(
        "doc_id", "score"
    )
    assert sorted(scores.collect()) == [(1, 0), (1, 0), (2, 0)]
    assert score_toxicity(documents([]), create_df(LABELS_SCHEMA, [(1, 1)])).isEmpty()


def test_float32_blocks_rank_near_ties_correctly():
    angles = 0.7 + 1e-10 * np.random.default_rng(1).permutation(3000)
    weights = np.column_stack([np.cos(angles), np.sin(angles)]).ravel()
    index = WordIndex.of(
        SparseRows(2 * np.arange(3001), np.tile([0, 1], 3000), weights), 2
    )
    neighbours, cosines = index.nearest(
        SparseRows(np.array([0, 1]), np.array([0]), np.array([1.0])), 10
    )
    assert (
        index.blocks.dtype == np.float32
        and neighbours[0].tolist() == np.argsort(angles)[:10].tolist()
    )
    assert cosines[0] == pytest.approx(np.cos(np.sort(angles)[:10]), abs=1e-12)


def test_worker_builds_word_index_with_bounded_peak_memory(spark):
    example_ids = np.arange(8000)
    vocab_size = 400_000
    terms_per_doc = 400
    rng = np.random.default_rng(4)
    terms = (
        1000 * np.arange(terms_per_doc)
        + rng.integers(1000, size=(len(example_ids), terms_per_doc))
    ).astype(np.int32)
    counts = np.ones_like(terms)
    counts[[4000, 7999], 0] = 300, 70_000
    table = pa.table(
        {
            "draw": example_ids,
            "terms": matrix_to_list_array(terms),
            "counts": matrix_to_list_array(counts),
        }
    )
    term_counts_df = spark.createDataFrame(table)
    vocabulary = pa.array(np.arange(vocab_size)).cast(pa.string())
    examples_broadcast = spark.sparkContext.broadcast(
        _pack_word_examples(
            term_counts_df,
            vocabulary,
            example_ids,
            example_ids % 2 == 0,
            np.ones(vocab_size),
        )
    )
    query_ids = np.array([0, 4000, 7999])
    queries = SparseRows(
        terms_per_doc * np.arange(4),
        terms[query_ids].ravel(),
        counts[query_ids].ravel(),
    )
    assert "index" not in examples_broadcast.value

    tracemalloc.start()
    try:
        neighbours, _, cosines = _find_neighbours_by_words(
            examples_broadcast, queries, 1
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert neighbours[:, 0].tolist() == query_ids.tolist() and cosines[
        :, 0
    ] == pytest.approx(1, abs=1e-11)
    assert peak_bytes < 24 * terms.size


@pytest.mark.parametrize("postings", [1, 700])
def test_word_index_build_batch_size_does_not_affect_neighbours(monkeypatch, postings):
    idf = np.linspace(1, 6, 200)
    vectors = generate_normalized_rows(1, 1500, idf)[0]
    queries = generate_normalized_rows(2, 300, idf)[0]
    single_pass_result = WordIndex.of(vectors, len(idf), 8).nearest(queries, 10)
    monkeypatch.setattr("strainlens.llm.word_index._POSTINGS_PER_PASS", postings)
    assert np.array_equal(
        WordIndex.of(vectors, len(idf), 8).nearest(queries, 10), single_pass_result
    )
