"""Tests for token files, prefix counts and packing, using full-text tokenizer output as the reference."""

import io
import json
import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from strainlens.llm.packing import pack_balanced_pieces, pack_documents, training_cost
from strainlens.llm.seekable import (
    FRAME_TOKENS,
    CorruptTokenFileError,
    TokenFileReader,
    TokenFileWriter,
)
from strainlens.llm.token_counts import (
    _PrefixCounter,
    longest_prefix_within,
    build_prefix_tables,
    tokens_in_prefix,
)
from strainlens.llm.token_files import read_token_files, write_token_files
from strainlens.llm.tokenizing import SharedTokenizer, tokenizer_file
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    documents,
    encode_token_ids,
    load_reference_tokenizer,
    generate_text,
    add_conflicting_columns,
)
from tests.support import create_df, collect_by_key, collect_dicts

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"


def generate_edge_case_texts(count: int) -> list[str]:
    """Generate synthetic texts from characters that trigger pre-tokenization edge cases."""
    parts = [
        *"   \n\n\t.,'!aAsltrve7é  ́漢😀",
        "<|endoftext|>",
        "the",
        "'ll",
        "<|",
        "ing",
    ]
    rng = random.Random(1)
    return ["".join(rng.choices(parts, k=rng.randint(0, 24))) for _ in range(count)]


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_fragment_encoding_matches_full_text_encoding(spark, name):
    texts = [text or "" for text in EDGE_CASE_TEXTS] + generate_edge_case_texts(5000)
    reference = load_reference_tokenizer(name)
    ids, offsets = SharedTokenizer(spark, tokenizer_file(name)).encode(
        pa.array(texts), 1
    )
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        [*encode_token_ids(reference, text), 1] for text in texts
    ]


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(spark, tmp_path):
    config = json.loads(tokenizer_file(BYTE_BPE).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(config))
    tokenizer = SharedTokenizer(spark, tmp_path / "prefixed.json")
    assert tokenizer.encode(pa.array(["one,\ntwo."]), 1)[0].tolist() == [
        *encode_token_ids(tokenizer.library, "one,\ntwo."),
        1,
    ]


def test_prefix_counts_match_encoding_each_prefix(spark):
    texts = [
        text and text[:300] for text in EDGE_CASE_TEXTS
    ] + generate_edge_case_texts(2000)
    reference = load_reference_tokenizer(BYTE_BPE)
    tables = collect_by_key(
        build_prefix_tables(documents(texts), tokenizer_file(BYTE_BPE)), "doc_id"
    )
    for doc_id, text in enumerate(text or "" for text in texts):
        counts = [0, *np.frombuffer(tables[doc_id]["steps"], "<i2").cumsum()]
        assert counts == [
            len(encode_token_ids(reference, text[:end])) for end in range(len(text) + 1)
        ], repr(text)
        assert (tables[doc_id]["n_bytes"], tables[doc_id]["n_tokens"]) == (
            len(text.encode()),
            counts[-1],
        )


def test_token_counts_handle_long_texts_and_duplicate_rows(spark):
    rows = [
        (1, generate_text(1, 60_000)),
        (2, "ab" * 50_000),
        (3, "twice"),
        (3, "twice"),
        (None, "no id"),
    ]
    token_counts = (
        build_prefix_tables(create_df(TEXTS_SCHEMA, rows), tokenizer_file(BYTE_BPE))
        .select("doc_id", "n_tokens")
        .collect()
    )
    reference = load_reference_tokenizer(BYTE_BPE)
    assert sorted(token_counts) == [
        (doc_id, len(encode_token_ids(reference, text))) for doc_id, text in rows[:-1]
    ]


def test_stored_prefix_tables_support_token_budget_queries_without_text(
    spark, tmp_path
):
    text = "An internationalisation, misunderstood"
    reference = load_reference_tokenizer(BYTE_BPE)
    counts = [
        len(encode_token_ids(reference, text[:end])) for end in range(len(text) + 1)
    ]
    assert counts != sorted(counts)
    build_prefix_tables(documents([text]), tokenizer_file(BYTE_BPE)).write.parquet(
        str(tmp_path / "tables")
    )
    stored_df = spark.read.parquet(str(tmp_path / "tables"))
    queries_df = stored_df.selectExpr(
        "steps", "explode(array(-1, 0, 2, 3, 11, 99, NULL))"
    )
    result_df = queries_df.select(
        "col",
        tokens_in_prefix("steps", queries_df.col),
        longest_prefix_within("steps", queries_df.col),
    )
    for limit, token_count, prefix_length in result_df.collect():
        if limit is None:
            assert (token_count, prefix_length) == (None, None)
        else:
            assert token_count == len(
                encode_token_ids(reference, text[: max(limit, 0)])
            )
            assert prefix_length == max(
                end for end, count in enumerate(counts) if count <= max(limit, 0)
            )


def test_prefix_counts_reject_normalizing_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        build_prefix_tables(documents(["text"]), tokenizer_file(WORD_BPE))


def test_token_files_round_trip_with_optional_doc_id_filter(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 30_000),
        *(generate_text(seed, 40) for seed in range(1, 200)),
    ]
    rows = [
        *((7 * i - 20, text) for i, text in enumerate(texts)),
        (701, "b"),
        (701, "a"),
        (701, "a"),
    ]
    output_dir = str(tmp_path / "tokens")
    reference = load_reference_tokenizer(WORD_BPE)
    docs = add_conflicting_columns(
        create_df(TEXTS_SCHEMA, [*rows, (None, "no id")]).repartition(4)
    )
    write_token_files(
        docs, output_dir, tokenizer_file(WORD_BPE), end_id=1, file_tokens=1000
    )
    encoded_docs = [
        (doc_id, [*encode_token_ids(reference, text), 1])
        for doc_id, text in sorted(rows)
    ]
    starts = accumulate((len(ids) for _, ids in encoded_docs), initial=0)
    expected = [
        (doc_id, start, len(ids), ids)
        for (doc_id, ids), start in zip(encoded_docs, starts, strict=False)
    ]

    def read_sorted_rows(doc_ids_df=None):
        token_rows = read_token_files(spark, output_dir, doc_ids_df).collect()
        return sorted(
            (*row[:3], np.frombuffer(row.ids, "<u4").tolist()) for row in token_rows
        )

    assert (
        read_sorted_rows() == expected
        and len(list((tmp_path / "tokens").glob("*.zst"))) > 10
    )
    doc_ids_df = create_df(
        "doc_id bigint", [(-20,), (701,), (701,), (64,), (2,), (10**9,), (None,)]
    )
    assert read_sorted_rows(doc_ids_df) == [
        row for row in expected if row[0] in (-20, 64, 701)
    ]
    with pytest.raises(FileExistsError):
        write_token_files(docs, output_dir, tokenizer_file(WORD_BPE), end_id=1)


@pytest.mark.parametrize("id_bytes", [2, 4])
def test_corruption_is_detected_and_other_documents_remain_readable(id_bytes):
    token_arrays = [
        np.arange(5),
        np.arange(2 * FRAME_TOKENS + 3) % 60_000,
        np.array([9, 9]),
    ]
    stream = io.BytesIO()
    writer = TokenFileWriter(stream, id_bytes)
    for doc_id, ids in enumerate(token_arrays):
        writer.add(doc_id, ids)
    writer.finish()
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(stream.getvalue(), read_across_frames=True)
        .read()
    )
    assert (
        decompressed == np.concatenate(token_arrays).astype(f"<u{id_bytes}").tobytes()
    )

    # Simulate corruption by flipping a bit, then by truncating the file.
    corrupted = bytearray(stream.getvalue())
    corrupted[12] ^= 1
    reader = TokenFileReader(io.BytesIO(corrupted))
    assert [reader.ids_at(position).tolist() for position in (1, 2)] == [
        ids.tolist() for ids in token_arrays[1:]
    ]
    with pytest.raises(CorruptTokenFileError):
        reader.ids_at(0)
    with pytest.raises(CorruptTokenFileError):
        TokenFileReader(io.BytesIO(corrupted[:-1]))


def test_packing_assigns_each_token_once_with_little_padding(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 1 + seed * 7 % 90) for seed in range(300)),
    ]

    def pack(docs):
        pieces = collect_dicts(
            pack_documents(
                docs, tokenizer_file(WORD_BPE), 1, capacity=128, chunk_bytes=40_000
            )
        )
        return sorted(pieces, key=lambda piece: (piece["doc_id"], piece["start"]))

    pieces = pack(documents(texts))
    reference = load_reference_tokenizer(WORD_BPE)
    tokens_by_doc = defaultdict(list)
    sequence_lengths = defaultdict(int)
    for piece in pieces:
        assert (
            piece["start"] == len(tokens_by_doc[piece["doc_id"]])
            and len(piece["ids"]) == 4 * piece["length"]
        )
        tokens_by_doc[piece["doc_id"]] += np.frombuffer(piece["ids"], "<u4").tolist()
    assert tokens_by_doc == {
        doc_id: [*encode_token_ids(reference, text), 1]
        for doc_id, text in enumerate(texts)
    }
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert (piece["offset"], piece["doc_tokens"]) == (
            sequence_lengths[piece["sequence_id"]],
            len(tokens_by_doc[piece["doc_id"]]),
        )
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert (
        max(sequence_lengths.values()) == 128
        and sum(128 - length for length in sequence_lengths.values()) < 3 * 128
    )
    assert pack(documents(texts).repartition(5)) == pieces


def test_duplicate_rows_are_packed_as_separate_documents(spark):
    docs = create_df(TEXTS_SCHEMA, [(1, "one"), (1, "one"), (None, "no id")])
    assert pack_documents(docs, tokenizer_file(WORD_BPE), 1).select(
        "doc_id", "offset"
    ).collect() == [(1, 0), (1, 2)]


def test_packing_prefers_lowest_cost_sequence_over_fewest_tokens():
    assignments = pack_balanced_pieces(
        np.array([10, 6, 5, 3]), capacity=16, attention_parity=1
    )
    assert assignments.tolist() == [
        [0, 0, 10, 0, 0],
        [1, 0, 6, 1, 0],
        [2, 0, 5, 1, 6],
        [3, 0, 3, 1, 11],
    ]


def test_balanced_packing_has_lower_cost_variance_than_concatenation():
    lengths = np.random.default_rng(0).integers(10, 900, 2000)
    _, _, piece_lengths, sequence_ids, _ = pack_balanced_pieces(lengths, 2048, 512).T
    boundaries = np.union1d(np.cumsum(lengths), np.arange(0, lengths.sum(), 2048))
    baseline_costs = np.bincount(
        boundaries[:-1] // 2048, training_cost(np.diff(boundaries), 512)
    )[:-1]
    assert (
        np.bincount(sequence_ids, training_cost(piece_lengths, 512)).std()
        < baseline_costs.std() / 3
    )


def test_empty_input_returns_empty_results(spark, tmp_path):
    write_token_files(documents([]), str(tmp_path), tokenizer_file(WORD_BPE), 1)
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    assert read_token_files(
        spark, str(tmp_path), create_df("doc_id bigint", [(1,)])
    ).isEmpty()
    assert build_prefix_tables(documents([]), tokenizer_file(BYTE_BPE)).isEmpty()
    assert pack_documents(documents([]), tokenizer_file(WORD_BPE), 1).isEmpty()


def test_piece_assignments_match_brute_force():
    rng = random.Random(9)
    for _ in range(200):
        lengths = [
            rng.choice([1, 5, 16, rng.randint(1, 50)])
            for _ in range(rng.randint(1, 30))
        ]
        free_slots, pending = [16] * -(-sum(lengths) // 16), [
            (length, doc, 0) for doc, length in enumerate(lengths)
        ]
        costs, expected = [0.0] * len(free_slots), []
        while pending:
            pending.sort(key=lambda piece: (-piece[0], *piece[1:]))
            length, doc, start = pending.pop(0)
            piece_length = min(length, max(free_slots))
            _, sequence = min(
                (costs[i], i)
                for i, available in enumerate(free_slots)
                if available >= piece_length
            )
            expected.append(
                [doc, start, piece_length, sequence, 16 - free_slots[sequence]]
            )
            free_slots[sequence], costs[sequence] = (
                free_slots[sequence] - piece_length,
                costs[sequence] + piece_length + piece_length * piece_length / 8,
            )
            pending += [(length - piece_length, doc, start + piece_length)] * (
                piece_length < length
            )
        assert sorted(
            pack_balanced_pieces(np.array(lengths), 16, 8).tolist()
        ) == sorted(expected)


def test_vectorized_prefix_counts_match_reference_for_alphabetic_words(monkeypatch):
    reference = load_reference_tokenizer(BYTE_BPE)
    rng = random.Random(2)
    parts = [*"abcdeinorstAÉéßÿ", "the", "ing", "tion", "ation"]
    words = [
        " " * (n % 2) + "".join(rng.choices(parts, k=rng.randint(1, 7)))
        for n in range(2000)
    ]
    monkeypatch.delattr(_PrefixCounter, "_word_counts")
    counter = _PrefixCounter(reference)
    assert len(counter.steps_of([])) == 0
    for word, steps in zip(words, counter.steps_of(words).to_pylist(), strict=True):
        counts = [
            len(reference.encode(word[: end + 1], add_special_tokens=False))
            for end in range(len(word))
        ]
        assert np.frombuffer(steps, "<i2").cumsum().tolist() == counts
