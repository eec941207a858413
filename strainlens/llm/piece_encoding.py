"""Encode a corpus as SentencePiece ids with byte spans into the original text, and decode ids back to text.

Spans allow labels, masks and redactions on the raw text to be mapped to tokens. Neither encoding nor decoding
requires a shuffle. The model file, whose size is bounded by its vocabulary, is broadcast.
"""

from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from strainlens.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    chunk_row_ranges,
    slice_text_batches,
)
from strainlens.llm.frames import select_texts_with_id
from strainlens.llm.piece_model import PieceModel

_ENCODED_SCHEMA = "doc_id bigint, ids array<int>, begins array<int>, ends array<int>"
_SLICE_BYTES, _SLICE_IDS = 2 << 20, 1 << 20


def encode_pieces(
    docs: DataFrame, model_path: str | Path, *, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``ids``, ``begins`` and ``ends``.

    The ids match the sentencepiece library's output. Piece i spans the UTF-8 bytes from ``begins[i]`` up to
    ``ends[i]``, and spans are contiguous. When one character or rule produces several pieces, the last gets the span
    and the others get empty spans, as does a dummy prefix space. No BOS or EOS ids are added, and sampling is
    disabled. ``with_decoded`` adds ``decoded``, the round-tripped text, which shows where the model is lossy.

    Null or empty texts produce no pieces, texts are never truncated, and duplicate rows are preserved.
    """
    load_model = _broadcast_model(docs.sparkSession, model_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            model = load_model()
            offsets, *values = pieces = model.encode(batch["text"])
            columns = {
                name: to_list_array(flat, offsets)
                for name, flat in zip(pieces._fields[1:], values, strict=True)
            }
            if with_decoded:
                columns["decoded"] = model.decode(pieces.ids, offsets)
            yield pa.record_batch({"doc_id": batch["doc_id"], **columns})
        pa.default_memory_pool().release_unused()

    return select_texts_with_id(docs).mapInArrow(
        encode_batches,
        f"{_ENCODED_SCHEMA}, decoded string" if with_decoded else _ENCODED_SCHEMA,
    )


def decode_pieces(encoded: DataFrame, model_path: str | Path) -> DataFrame:
    """Decode ``ids`` for each row with a non-null ``doc_id``, returning ``doc_id`` and ``text``.

    The text matches the sentencepiece library's output. Control ids produce no text, and each invalid UTF-8 byte
    becomes U+FFFD. A null list is treated as empty, and null or out-of-vocabulary ids map to the unknown piece.
    """
    load_model = _broadcast_model(encoded.sparkSession, model_path)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"].flatten().cast(pa.int64()).fill_null(-1).to_numpy()
            offsets = lengths_to_offsets(
                pc.list_value_length(batch["ids"])
                .fill_null(0)
                .to_numpy()
                .astype(np.int64)
            )
            for start, end in chunk_row_ranges(offsets, _SLICE_IDS):
                chunk_offsets = offsets[start : end + 1]
                texts = load_model().decode(
                    ids[chunk_offsets[0] : chunk_offsets[-1]],
                    chunk_offsets - chunk_offsets[0],
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][start:end], "text": texts}
                )

    valid_rows = encoded.filter("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id", "ids"
    )
    return valid_rows.mapInArrow(decode_batches, "doc_id bigint, text string")


def _broadcast_model(spark: SparkSession, path: str | Path) -> Callable[[], PieceModel]:
    """Broadcast the model file and return a loader for tasks to call.

    The parsed model is cached in the broadcast value, so each worker loads it only once.
    """
    model_bytes = Path(path).read_bytes()
    PieceModel(model_bytes)
    broadcast = spark.sparkContext.broadcast({"file": model_bytes})

    def load_model() -> PieceModel:
        if "model" not in broadcast.value:
            broadcast.value["model"] = PieceModel(broadcast.value["file"])
        return broadcast.value["model"]

    return load_model
