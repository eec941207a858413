"""Tests for substring, MinHash and embedding deduplication against brute-force references."""

import random
from collections import Counter
from itertools import combinations, combinations_with_replacement, product

import numpy as np
import pyarrow as pa
import pytest

from strainlens.llm import embedding_dedup, minhash
from strainlens.llm.components import LINKS_SCHEMA, find_connected_components
from strainlens.llm.embedding_dedup import find_near_duplicate_vectors
from strainlens.llm.minhash import find_near_duplicates
from strainlens.llm.signatures import MinHashScheme, shingle_sets
from strainlens.llm.stable_hashing import StableHashing
from strainlens.llm.substring_dedup import (
    find_longest_repeats,
    remove_duplicate_substrings,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    components,
    documents,
    replace_random_words,
    generate_text,
    add_conflicting_columns,
    words_of,
)
from tests.support import create_df, collect_by_key

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def make_texts_with_duplicates() -> list[str | None]:
    rng = random.Random(3)
    shared_words = generate_text(1000, 200).split()
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(shared_words[:10]),
        " ".join(shared_words[10:20]),
    ]
    for seed in range(120):
        start = rng.randrange(100)
        size = rng.choice([4, 9, 10, 19, 20, 21, 39, 90])
        passage = "  ".join(shared_words[start : start + size])
        texts.append(
            f"{generate_text(seed, rng.randrange(9))}\n{passage}\t{generate_text(-seed, 3)}"
        )
    low_entropy_texts = [" ".join(rng.choices("ab", k=300)) for _ in range(10)]
    return [
        *texts,
        *low_entropy_texts,
        *[generate_text(2000, 30)] * 60,
        generate_text(2000, 30).upper(),
    ]


def remove_duplicate_spans(texts, window: int) -> list[list[str]]:
    seen, deduplicated = set(), []
    for words in map(words_of, texts):
        removed = set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        deduplicated.append([word for i, word in enumerate(words) if i not in removed])
    return deduplicated


@pytest.mark.parametrize(("window", "shortest"), [(20, 5), (13, 3), (1, 5)])
def test_substring_dedup_matches_brute_force(spark, window, shortest):
    texts = make_texts_with_duplicates()
    rows = collect_by_key(
        remove_duplicate_substrings(
            documents(texts, -5), window, shortest, chunk_bytes=10_000
        ),
        "doc_id",
    )
    for doc_id, (text, expected) in enumerate(
        zip(texts, remove_duplicate_spans(texts, window), strict=True), -5
    ):
        row, words = rows[doc_id], words_of(text)
        assert (words_of(row["text"]), row["n_words"], row["n_removed"]) == (
            expected,
            len(words),
            len(words) - len(expected),
        )
        for span in reversed(row["removed_spans"]):
            del words[span["start"] : span["start"] + span["words"]]
        assert words == expected and (row["n_removed"] or row["text"] == (text or ""))
        assert all(
            row[name] == name for name in CONFLICTING_COLUMN_NAMES if name != "n_words"
        )


def test_substring_dedup_keeps_one_copy_and_preserves_whitespace(spark):
    docs = create_df(
        TEXTS_SCHEMA,
        [(1, "a b c"), (1, "a b c"), (2, " x\n\na b c\ty "), (None, "a b c")],
    )
    cleaned = remove_duplicate_substrings(docs, 3).select("doc_id", "text")
    assert sorted(cleaned.collect()) == [(1, ""), (1, "a b c"), (2, " x\n\ny ")]


def test_longest_repeats_doubles_window_until_no_duplicates_remain(spark):
    texts, expected = make_texts_with_duplicates(), {}
    for length in (20, 40, 80, 160, 320, 640):
        doc_ngrams = [
            [tuple(w[i : i + length]) for i in range(len(w) - length + 1)]
            for w in map(words_of, texts)
        ]
        counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
        expected |= {
            doc_id: length
            for doc_id, ngrams in enumerate(doc_ngrams)
            if any(counts[g] > 1 for g in ngrams)
        }
    assert (
        dict(
            find_longest_repeats(
                documents(texts), shortest=20, chunk_bytes=30_000
            ).collect()
        )
        == expected
    )


def get_shingles(text: str | None, width: int) -> set:
    words = [word.encode().lower() for word in words_of(text)]
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, min(len(words), 1)))
    }


def make_texts_with_near_duplicates() -> list[str | None]:
    base = generate_text(1, 130)
    chain = [generate_text(2, 100)]
    for step in range(25):
        chain.append(replace_random_words(chain[-1], step, 2))
    borderline = [replace_random_words(base, seed, 1 + seed % 4) for seed in range(150)]
    shared_prefix = [
        f"{generate_text(3, 80)} {generate_text(seed, 25)}" for seed in range(100, 160)
    ]
    at_threshold = [
        " ".join(generate_text(4, 103).split()[:size]) for size in (103, 83)
    ]
    below_threshold = [
        " ".join(generate_text(5, 103).split()[:size]) for size in (103, 82)
    ]
    short_and_long = [
        "A b",
        "a  B",
        "a b c",
        "É",
        "é",
        generate_text(6, 5000),
        replace_random_words(generate_text(6, 5000), 0, 40),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        *borderline,
        *chain,
        *shared_prefix,
        *at_threshold,
        *below_threshold,
        *short_and_long,
    ]
    texts += [generate_text(7, 40)] * 100
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("block_size", "planning"), [(512, "spark"), (8, "cluster_plans")]
)
def test_minhash_components_match_brute_force(spark, request, block_size, planning):
    request.getfixturevalue(planning)
    texts = make_texts_with_near_duplicates()
    doc_shingles = [get_shingles(text, 4) for text in texts]
    pairs = combinations(
        [
            (doc_id, shingles)
            for doc_id, shingles in enumerate(doc_shingles)
            if shingles
        ],
        2,
    )
    roots = components(
        range(len(doc_shingles)),
        [(i, j) for (i, a), (j, b) in pairs if 100 * len(a & b) >= 80 * len(a | b)],
    )
    result = find_near_duplicates(
        documents(texts), shingle_words=4, block_size=block_size
    )
    assert sorted(result.collect()) == [
        (i, len(doc_shingles[i]), root, i == root) for i, root in roots.items()
    ]


def test_rows_with_same_id_share_a_component(spark):
    docs = create_df(
        TEXTS_SCHEMA,
        [
            (1, "a"),
            (5, "a"),
            (5, "b"),
            (5, "b"),
            (9, "b"),
            (None, "a"),
            (3, None),
            (3, None),
        ],
    )
    result = find_near_duplicates(docs).select("doc_id", "component_id")
    assert sorted(result.collect()) == [
        (1, 1),
        (3, 3),
        (3, 3),
        (5, 1),
        (5, 1),
        (5, 1),
        (9, 1),
    ]


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize("shared", [0, 100, 160])
def test_corrected_jaccard_estimate_is_unbiased(bits, shared):
    scheme = MinHashScheme(bits=bits)
    n_unique = (200 - shared) // 2
    left = [
        " ".join(f"w{pair}x{i}" for i in range(shared + n_unique))
        for pair in range(200)
    ]
    right = [
        " ".join(f"w{pair}x{i}" for i in range(n_unique, 200)) for pair in range(200)
    ]
    signatures = [
        scheme.packed(scheme.minima_of(*shingle_sets(pa.array(texts), 1)))
        for texts in (left, right)
    ]
    estimates = scheme.similarities(*signatures).diagonal()
    assert estimates.mean() == pytest.approx(shared / 200, abs=0.015)
    assert estimates.min() > scheme.lowest_estimate(shared / 200)


def test_connected_components_are_independent_of_partitioning(spark):
    rng = random.Random(1)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)]
    expected = {
        node: root
        for node, root in components(range(300), links).items()
        if node != root
    }
    for links_per_task in (1000, 60):
        assert (
            dict(
                find_connected_components(
                    create_df(LINKS_SCHEMA, links), links_per_task
                ).collect()
            )
            == expected
        )


@pytest.mark.parametrize("planning", ["spark", "cluster_plans"])
def test_vector_links_match_brute_force(spark, request, planning):
    request.getfixturevalue(planning)
    rng = np.random.default_rng(5)
    centroid = rng.standard_normal(32)
    others = rng.standard_normal((200, 32))
    cluster = centroid + np.repeat([0.3, 0.02], 150)[:, None] * rng.standard_normal(
        (300, 32)
    )
    valid = np.vstack(
        [
            others,
            cluster,
            7 * others[:20],
            others[[30] * 40],
            others[40:60] + 0.1 * others[60:80],
        ]
    )
    unit_vectors = valid / np.linalg.norm(valid, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    roots = components(range(len(unit_vectors)), np.argwhere(adjacency).tolist())
    expected = [
        (i, int(adjacency[i].sum()), root, i == root) for i, root in roots.items()
    ]

    edge_cases = [
        None,
        None,
        [],
        [0.0] * 32,
        [0.0] * 32,
        [1.0, None],
        [1.0, None],
        [np.nan, 1.0],
        [np.inf, 1.0],
        [1.0],
    ]
    extremes = [
        (-3, [1e300, 2e300]),
        (-2, [1e-300, 2e-300]),
        (-2, [1e-300, 2e-300]),
        (None, [1.0, 2.0]),
    ]
    expected += [(i, 0, i, True) for i in range(1000, 1000 + len(edge_cases))] + [
        (-3, 1, -3, True),
        (-2, 1, -3, False),
    ]
    vectors = add_conflicting_columns(
        create_df(
            VECTORS_SCHEMA,
            [*enumerate(valid.tolist()), *enumerate(edge_cases, 1000), *extremes],
        )
    )
    assert sorted(
        find_near_duplicate_vectors(vectors, miss_rate=1e-7, block_size=64).collect()
    ) == sorted(expected)


def test_shared_template_alone_does_not_produce_candidates(spark, monkeypatch):
    candidate_counts = []
    original_confirmed_links = minhash._confirmed_links

    def counting_spy(candidates, *args):
        candidate_counts.append(
            candidates.selectExpr("coalesce(sum(size(ids)), 0)").first()[0]
        )
        return original_confirmed_links(candidates, *args)

    monkeypatch.setattr(minhash, "_confirmed_links", counting_spy)
    monkeypatch.setattr(minhash, "_hub_links", lambda *_: create_df(LINKS_SCHEMA, []))
    template = generate_text(1, 168)
    suffix_lengths = [35] * 1500 + [60] * 500
    texts = [
        f"{template} {generate_text(seed, n_words)}"
        for seed, n_words in enumerate(suffix_lengths, 10)
    ]
    result = find_near_duplicates(documents(texts), shingle_words=4)
    assert result.filter("NOT kept").isEmpty() and candidate_counts == [0]

    texts = [
        *texts[:60],
        *texts[-60:],
        f"{texts[-1]} more",
        f"{template} {generate_text(2, 6)}",
        f"{template} {generate_text(3, 36)}",
    ]
    pairs = combinations(enumerate(get_shingles(text, 4) for text in texts), 2)
    roots = components(
        range(len(texts)),
        [(i, j) for (i, a), (j, b) in pairs if 100 * len(a & b) >= 80 * len(a | b)],
    )
    result = find_near_duplicates(
        documents(texts).union(documents(texts)), shingle_words=4, block_size=32
    )
    assert (
        dict(result.select("doc_id", "component_id").collect()) == roots
        and len(set(roots.values())) == 62
    )


def test_cosine_threshold_is_inclusive(spark):
    vectors = create_df(
        VECTORS_SCHEMA,
        enumerate([[1.0, 0, 0, 0], [1.0, 1, 1, 1], [1, -1, -1, -1.000001]]),
    )
    result = find_near_duplicate_vectors(vectors, min_cosine=0.5, miss_rate=1e-9)
    assert sorted(result.select("vec_id", "component_id").collect()) == [
        (0, 0),
        (1, 0),
        (2, 2),
    ]


def record_input_row_counts(func_name: str, monkeypatch) -> list[int]:
    """Patch an `embedding_dedup` function to record the input row count of each call."""
    counts = []
    original_func = getattr(embedding_dedup, func_name)

    def counting_spy(tiles, *args):
        counts.append(tiles.count())
        return original_func(tiles, *args)

    monkeypatch.setattr(embedding_dedup, func_name, counting_spy)
    return counts


def test_dense_cluster_links_are_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    rng = np.random.default_rng(6)
    row_counts = record_input_row_counts("_with_candidates", monkeypatch)
    cluster = rng.standard_normal(16) + 1e-3 * rng.standard_normal((3000, 16))
    result = find_near_duplicate_vectors(
        create_df(VECTORS_SCHEMA, enumerate(cluster.tolist())), block_size=16
    )
    assert (
        result.select("n_links", "component_id").distinct().collect() == [(2999, 0)]
        and sum(row_counts) < 300
    )


def test_fetches_only_candidate_vectors_without_refetching_per_hash_table(
    spark, monkeypatch
):
    rng = np.random.default_rng(7)
    row_counts = record_input_row_counts("_compare", monkeypatch)
    vectors = rng.standard_normal((3000, 64))
    vectors[:100] = vectors[100:200] + 0.2 * vectors[:100]
    duplicates = find_near_duplicate_vectors(
        create_df(VECTORS_SCHEMA, enumerate(vectors.tolist()))
    ).filter("NOT kept")
    assert dict(duplicates.select("vec_id", "component_id").collect()) == {
        100 + i: i for i in range(100)
    }
    assert 0 < sum(row_counts) <= 210


def collect_candidate_pairs(
    lsh: StableHashing, sketches: np.ndarray, cliques: np.ndarray, n_blocks: int = 1
) -> list[tuple]:
    """Return the sorted candidate pairs from every tile of every LSH bucket, including duplicates."""
    pairs = []
    block_ids = np.arange(len(sketches)) % n_blocks
    for family, mask in enumerate(lsh.shared_masks):
        buckets = np.unique(sketches & mask, axis=0, return_inverse=True)[1]
        for bucket, (low, high) in product(
            set(buckets), combinations_with_replacement(range(n_blocks), 2)
        ):
            rows = np.flatnonzero((buckets == bucket) & np.isin(block_ids, [low, high]))
            sides = np.sign(2 * block_ids[rows] - low - high)
            for pair_indices in (
                lsh.candidates(sketches[rows], cliques[rows], sides, family)
                if len(rows)
                else ()
            ):
                pairs += map(
                    tuple, np.sort(rows[np.column_stack(pair_indices)]).tolist()
                )
    return sorted(pairs)


@pytest.mark.parametrize("blocks", [1, 2])
def test_lsh_candidates_match_brute_force_without_duplicates(blocks):
    rng = np.random.default_rng(3)
    lsh = StableHashing.sized_for(20_000, 0.9, miss_rate=0.2)
    vectors = rng.standard_normal((300, 24))
    vectors[:150] = vectors[0] + 0.4 * vectors[:150]
    vectors[150:200] = vectors[200:250] + 0.5 * vectors[150:200]
    sketches = lsh.sketches(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
    cliques = np.maximum(np.arange(300), 30)
    table_masks = lsh.shared_masks[:, None] | lsh.own_masks
    expected = [
        (left, right)
        for left, right in combinations(range(300), 2)
        if cliques[left] != cliques[right]
        and np.bitwise_count(diff_bits := sketches[left] ^ sketches[right]).sum()
        <= lsh.most_differences
        and (table_masks & diff_bits == 0).all(2).any()
    ]
    assert (
        collect_candidate_pairs(lsh, sketches, cliques, blocks) == expected
        and len(expected) > 1000
    )


@pytest.mark.parametrize("vectors", [1000, 10**6])
def test_lsh_meets_recall_target_at_threshold(vectors):
    bases = np.linalg.qr(np.random.default_rng(1).standard_normal((4000, 64, 2)))[0]
    first = bases[..., 0]
    second = bases @ [0.9, 0.19**0.5]
    lsh = StableHashing.sized_for(vectors, 0.9, miss_rate=0.01)
    pairs = collect_candidate_pairs(
        lsh, lsh.sketches(np.vstack([first, second])), np.arange(8000)
    )
    assert sum(right - left == 4000 for left, right in pairs) / 4000 > 0.98


def test_empty_input_returns_empty_result(spark):
    assert remove_duplicate_substrings(documents([])).isEmpty()
    assert find_longest_repeats(documents([])).isEmpty()
    assert find_near_duplicates(documents([])).isEmpty()
    assert find_near_duplicate_vectors(create_df(VECTORS_SCHEMA, [])).isEmpty()
