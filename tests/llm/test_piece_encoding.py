"""Tests for token IDs, byte spans and decoding against the sentencepiece library. All texts are synthetic."""

import hashlib
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from sentencepiece import (
    SentencePieceProcessor,
    sentencepiece_model_pb2,
    sentencepiece_pb2,
)

from strainlens.llm.piece_encoding import decode_pieces, encode_pieces
from strainlens.llm.piece_model import PieceModel
from strainlens.llm.queries import PIECE_MODEL, sentencepiece_round_trip
from strainlens.llm.tokenizing import tokenizer_file
from tests.llm.corpora import EDGE_CASE_TEXTS, TEXTS_SCHEMA, documents, generate_text
from tests.support import create_df, collect_by_key, collect_sorted_tuples

# Characters that normalization removes, expands, composes or maps to whitespace, plus some that need byte fallback.
EDGE_CASE_CHARS = [
    *"aeA t.\n\t\r\x00\x01▁ﬁ①㍿ﷺ¨ｶﾞ😀𓀀é",
    "  ",
    "́",
    "̣",
    "　",
    "​",
    "ᄀ",
    "ᅡ",
    "ᆨ",
]


def generate_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(count)
    return [
        "".join(rng.choices(EDGE_CASE_CHARS, k=rng.randrange(12))) for _ in range(count)
    ]


def load_precompiled_charsmap(rules: str) -> bytes:
    return (
        Path(sentencepiece.__file__).with_name("package_data") / f"{rules}.bin"
    ).read_bytes()


def build_model_proto(
    rules="",
    *,
    bytes_for_unknown=True,
    algorithm="BPE",
    symbols=(),
    blanks_trail=False,
    decoding_rules="",
    **settings,
) -> bytes:
    """Serialize the published model with the given settings overridden, without retraining."""
    model = sentencepiece_model_pb2.ModelProto.FromString(
        tokenizer_file(PIECE_MODEL).read_bytes()
    )
    if rules:
        settings["precompiled_charsmap"] = load_precompiled_charsmap(rules)
    model.normalizer_spec.MergeFrom(sentencepiece_model_pb2.NormalizerSpec(**settings))
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = (
        algorithm,
        bytes_for_unknown,
    )
    if not bytes_for_unknown:
        del model.pieces[3:259]
    if blanks_trail:
        model.trainer_spec.treat_whitespace_as_suffix = True
        for piece in model.pieces:
            piece.piece = piece.piece.lstrip("▁").ljust(len(piece.piece), "▁")
    for symbol in symbols:
        model.pieces.add(piece=symbol, type="USER_DEFINED")
    if decoding_rules:
        denormalizer = model.denormalizer_spec
        denormalizer.add_dummy_prefix = denormalizer.remove_extra_whitespaces = (
            denormalizer.escape_whitespaces
        ) = False
        denormalizer.precompiled_charsmap = load_precompiled_charsmap(decoding_rules)
    return model.SerializeToString()


def encode_reference_pieces(
    reference: SentencePieceProcessor, text: str | None
) -> list[tuple[int, int, int]]:
    encoded = sentencepiece_pb2.SentencePieceText.FromString(
        reference.encode(text or "", out_type="serialized_proto")
    )
    return [(piece.id, piece.begin, piece.end) for piece in encoded.pieces]


# Symbols that normalization would change, that are prefixes of other symbols, or that end inside a composable sequence.
USER_DEFINED_SYMBOLS = ["㍿", "㍿A", "Aｶ", "\t\n", "ﬁ①", "가"]

MODEL_CONFIGS = {
    "as published": {},
    "rules": {"rules": "nfkc"},
    "rules and squeezed blanks": {
        "rules": "nmt_nfkc_cf",
        "remove_extra_whitespaces": True,
    },
    "no leading blank": {
        "rules": "nmt_nfkc",
        "remove_extra_whitespaces": True,
        "add_dummy_prefix": False,
    },
    "blanks untouched": {"add_dummy_prefix": False},
    "unknown pieces": {"bytes_for_unknown": False, "remove_extra_whitespaces": True},
    "unigram": {"algorithm": "UNIGRAM", "rules": "nmt_nfkc"},
    "symbols that bypass rules": {
        "rules": "nmt_nfkc_cf",
        "symbols": USER_DEFINED_SYMBOLS,
        "remove_extra_whitespaces": True,
    },
    "unigram with symbols": {
        "algorithm": "UNIGRAM",
        "rules": "nfkc",
        "symbols": USER_DEFINED_SYMBOLS,
    },
    "trailing blanks": {"blanks_trail": True},
    "trailing blanks, squeezed": {
        "blanks_trail": True,
        "rules": "nmt_nfkc",
        "remove_extra_whitespaces": True,
    },
    "rules for decoding": {"decoding_rules": "nmt_nfkc_cf"},
}


@pytest.mark.parametrize("name", MODEL_CONFIGS)
def test_ids_spans_and_decoding_match_sentencepiece(name):
    model_proto = build_model_proto(**MODEL_CONFIGS[name])
    texts = [*generate_edge_case_texts(4000), *filter(None, EDGE_CASE_TEXTS)]
    reference = SentencePieceProcessor(model_proto=model_proto)
    model = PieceModel(model_proto)
    for batch in (texts, ["plain"], [""]):
        offsets, *columns = model.encode(pa.array(["skipped", *batch])[1:])
        pieces = list(zip(*(column.tolist() for column in columns), strict=True))
        for i, text in enumerate(batch):
            assert pieces[offsets[i] : offsets[i + 1]] == encode_reference_pieces(
                reference, text
            ), repr(text)

    rng = random.Random(2)
    id_pool = [0, 1, 2, *reference.piece_to_id(["▁", "▁▁", "▁a"]), *range(3, 400, 9)]
    id_lists = pa.array(
        [
            rng.choices(id_pool[: rng.choice([6, 99])], k=rng.randrange(6))
            for _ in range(3000)
        ]
    )
    decoded = model.decode(id_lists.values.to_numpy(), id_lists.offsets.to_numpy())
    assert decoded.to_pylist() == [
        reference.decode(ids) for ids in id_lists.to_pylist()
    ]


def test_edge_case_documents_match_sentencepiece_and_round_trip(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_edge_case_texts(300),
        generate_text(1, 400_000),
    ]
    path = tokenizer_file(PIECE_MODEL)
    reference = SentencePieceProcessor(model_file=str(path))
    encoded = encode_pieces(documents(texts), path)
    pieces = collect_by_key(encoded, "doc_id")
    decoded = collect_by_key(
        decode_pieces(encoded.selectExpr("*", "1 AS text"), path), "doc_id"
    )
    for doc_id, text in enumerate(texts):
        row = pieces[doc_id]
        assert list(
            zip(row["ids"], row["begins"], row["ends"], strict=True)
        ) == encode_reference_pieces(reference, text)
        assert decoded[doc_id]["text"] == (text or "").replace("▁", " ")


def test_handles_duplicates_nulls_empty_input_and_invalid_token_ids(spark):
    path = tokenizer_file(PIECE_MODEL)
    encoded = encode_pieces(
        create_df(TEXTS_SCHEMA, [(1, "a"), (1, "a"), (None, "b")]),
        path,
        with_decoded=True,
    )
    assert collect_sorted_tuples(encoded, "doc_id", "decoded") == [(1, "a")] * 2
    assert encode_pieces(documents([]), path).isEmpty()
    invalid_ids = create_df(
        "doc_id bigint, ids array<bigint>",
        [(1, None), (2, [None]), (3, [-1, 2**40]), (None, [5])],
    )
    assert collect_sorted_tuples(decode_pieces(invalid_ids, path)) == [
        (1, ""),
        (2, " ⁇ "),
        (3, " ⁇  ⁇ "),
    ]


def test_rejects_model_without_whitespace_piece():
    with pytest.raises(ValueError, match="no piece for a blank"):
        PieceModel(build_model_proto(escape_whitespaces=False))


def test_round_trip_query_digests_match_sentencepiece(spark, data_dir):
    reference = SentencePieceProcessor(model_file=str(tokenizer_file(PIECE_MODEL)))
    expected = []
    for row in pq.read_table(data_dir / "sf0.01" / "documents.parquet").to_pylist():
        ids = reference.encode(row["text"] or "")
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), reference.decode(ids))
        )
        expected.append(
            (row["doc_id"], len(ids), *digests, len((row["text"] or "").encode()))
        )
    assert sorted(
        sentencepiece_round_trip(spark, str(data_dir / "sf0.01")).collect()
    ) == sorted(expected)
