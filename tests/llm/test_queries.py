"""Tests for the corpus queries at the smallest scale factor, against reference SQL or the reference tokenizer."""

import zlib
from collections import Counter
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from strainlens.llm import queries
from strainlens.llm.statements import get_statement
from strainlens.llm.tables import SCHEMAS
from tests.llm.corpora import encode_token_ids, load_reference_tokenizer


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="module")
def texts(folder):
    rows = pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


@pytest.fixture(scope="module")
def token_ids(texts):
    tokenizer = load_reference_tokenizer(queries.TRAINING_TOKENIZER)
    return {
        doc_id: np.array([*encode_token_ids(tokenizer, text), 1], "<u4")
        for doc_id, text in texts.items()
    }


@pytest.mark.parametrize(
    "name",
    ["repeated_passages", "minhash_near_duplicates", "embedding_near_duplicates"],
)
def test_query_matches_reference_sql(spark, folder, name):
    result = getattr(queries, name)(spark, folder)
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'"
            )
        expected = connection.sql(get_statement(name))
        assert (result.columns, sorted(result.collect())) == (
            expected.columns,
            sorted(expected.fetchall()),
        )


def test_token_file_checksums(spark, folder, token_ids):
    offsets = accumulate(map(len, token_ids.values()), initial=0)
    expected = [
        (doc_id, next(offsets), len(ids), zlib.crc32(ids))
        for doc_id, ids in token_ids.items()
    ]
    assert sorted(queries.seekable_token_files(spark, folder).collect()) == expected


def test_packing_checksums(spark, folder, token_ids):
    segments = queries.cost_balanced_packing(spark, folder).collect()
    n_tokens = sum(map(len, token_ids.values()))
    assert all(
        row.ids_crc32 == zlib.crc32(token_ids[row.doc_id][row.start :][: row.length])
        for row in segments
    )
    assert (
        sum(row.length for row in segments)
        == n_tokens
        > 2048 * (len({row.sequence_id for row in segments}) - 1)
    )


def test_token_counts(spark, folder, texts):
    tokenizer = load_reference_tokenizer(queries.COUNTING_TOKENIZER)
    counts = {
        doc_id: len(encode_token_ids(tokenizer, text)) for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, len(texts[doc_id].encode()), count, count > 1024)
        for doc_id, count in counts.items()
    ]
    assert sorted(queries.prefix_token_counts(spark, folder).collect()) == expected


def test_shard_checksums(spark, folder, texts):
    rows = sorted(queries.hilbert_shards(spark, folder).collect())
    assert [row[:3] for row in rows] == [
        (i, len(t.encode()) + 16, zlib.crc32(t.encode())) for i, t in texts.items()
    ]
    sizes = Counter(row.shard for row in rows)
    assert (
        sorted(sizes) == list(range(40))
        and max(sizes.values()) - min(sizes.values()) <= 1
    )
    assert {(row.shard, row.slot) for row in rows} == {
        (shard, slot) for shard in sizes for slot in range(sizes[shard])
    }


def test_language_id_coverage_and_accuracy(spark, folder):
    predictions = queries.fused_languages(spark, folder).collect()
    docs, pages = (
        pq.read_table(f"{folder}/{name}.parquet").to_pylist()
        for name in ("documents", "pages")
    )
    labels = {(row["doc_id"], None): row["lang"] for row in docs}
    labels |= {
        (None, row["page_id"]): row["html"].partition('lang="')[2][:2] for row in pages
    }
    assert (
        len(predictions) == len(labels)
        and np.mean([labels[row[:2]] == row.language for row in predictions]) > 0.9
    )
