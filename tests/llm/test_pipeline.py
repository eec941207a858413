"""Tests that each pipeline stage changes only the documents it targets. All texts are synthetic."""

import numpy as np
import pytest

import corpus_pipeline
from strainlens.llm.filtering import deduplicate_by_doc_id
from strainlens.llm.queries import END_ID, TRAINING_TOKENIZER
from strainlens.llm.tables import SCHEMAS
from strainlens.workspace import checkpointed
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    replace_random_words,
    encode_token_ids,
    load_reference_tokenizer,
    generate_text,
    add_conflicting_columns,
)
from tests.support import create_df, collect_by_key

ITEM = generate_text(500, 30)
PASSAGE = generate_text(501, 60)
CLEAN_DOCS = {doc_id: generate_text(doc_id, 150) for doc_id in range(29)} | {
    29: generate_text(29, 120_000)
}
BAD_DOCS = {
    40: None,
    41: "#### 1234 !!!",
    50: CLEAN_DOCS[3],
    51: replace_random_words(CLEAN_DOCS[4], 1, 1),
    60: f"{generate_text(60, 100)}\n{PASSAGE}",
    61: f"{PASSAGE}\n{generate_text(61, 100)}",
    62: PASSAGE,
    70: f"{generate_text(70, 50)} {replace_random_words(ITEM, 1, 4)}",
}


def write_tables(folder, texts: dict) -> str:
    rows = [
        (doc_id, text, "xx" if doc_id != 7 else None, None, text and len(text))
        for doc_id, text in texts.items()
    ]
    create_df(SCHEMAS["documents"], rows + rows[:2]).write.parquet(
        f"{folder}/documents.parquet"
    )
    create_df(SCHEMAS["benchmark"], [(1, ITEM)]).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_changes_only_targeted_documents(spark, tmp_path):
    folder = write_tables(
        tmp_path, CLEAN_DOCS | BAD_DOCS | {None: generate_text(80, 50)}
    )
    docs = add_conflicting_columns(spark.read.parquet(f"{folder}/documents.parquet"))
    input_dtypes = docs.dtypes
    expected_ids = set(CLEAN_DOCS | BAD_DOCS)
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{40, 41}, {50, 51}, {62}, {70}], strict=False
    ):
        docs, expected_ids = (
            checkpointed(stage(spark, docs, folder)),
            expected_ids - dropped_ids,
        )
        assert (
            docs.dtypes == input_dtypes
            and {row.doc_id for row in docs.collect()} == expected_ids
        )
    result = collect_by_key(docs, "doc_id")
    assert {doc_id: row["text"] for doc_id, row in result.items()} == CLEAN_DOCS | {
        60: BAD_DOCS[60],
        61: generate_text(61, 100),
    }
    assert all(
        row["n_chars"] == len(row["text"]) and row[name] == name
        for row in result.values()
        for name in CONFLICTING_COLUMN_NAMES
    )
    assert {
        segment.doc_id
        for segment in corpus_pipeline.pack_sequences(spark, docs, folder).collect()
    } == expected_ids


def test_deduplicate_by_doc_id_breaks_ties_by_greatest_row(spark):
    rows = [(1, "same", lang, None, 4) for lang in ("de", "fr", None, "en")]
    assert deduplicate_by_doc_id(
        create_df(SCHEMAS["documents"], rows[:2]).repartition(2)
    ).collect() == [rows[1]]
    assert (
        len(
            {
                deduplicate_by_doc_id(create_df(SCHEMAS["documents"], ordering)).first()
                for ordering in (rows, rows[::-1])
            }
        )
        == 1
    )


@pytest.mark.parametrize("texts", [CLEAN_DOCS, {}])
def test_pipeline_packs_all_tokens_of_retained_documents(spark, tmp_path, texts):
    packed = {}
    tokenizer = load_reference_tokenizer(TRAINING_TOKENIZER)
    for segment in (
        corpus_pipeline.run(spark, write_tables(tmp_path, texts))
        .orderBy("start")
        .collect()
    ):
        packed.setdefault(segment.doc_id, []).extend(
            np.frombuffer(segment.ids, "<u4").tolist()
        )
    assert packed == {
        doc_id: [*encode_token_ids(tokenizer, text), END_ID]
        for doc_id, text in texts.items()
    }
