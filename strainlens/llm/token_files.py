"""Write and read a tokenised corpus as a folder of seekable Zstandard files, with I/O on the executors."""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import suppress
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from strainlens.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    chunk_row_ranges,
    slice_text_batches,
)
from strainlens.llm.frames import (
    select_texts_with_id,
    stage_lookup_table,
    with_running_total,
)
from strainlens.llm.seekable import TokenFileReader, TokenFileWriter
from strainlens.llm.tokenizing import SLICE_BYTES, TOKEN_ID_DTYPE, SharedTokenizer
from strainlens.operators.relational import add_columns, summarise
from strainlens.sources import filesystem
from strainlens.sources.filesystem import TaskFileSystems
from strainlens.workspace import repartition_by_keys, staged

_MANIFEST_SCHEMA = "file string, first_id bigint, last_id bigint, ordinal bigint, documents bigint, tokens bigint"
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
_TOKENS_PER_BATCH = 1 << 20
_IDS_PER_REQUEST = 1 << 16


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | Path,
    end_id: int,
    file_tokens: int = 1 << 27,
) -> None:
    """Encode each text, append ``end_id``, and write files of about ``file_tokens`` tokens, sorted by ``doc_id``.

    The texts are shuffled once. Each task attempt uses unique file names, and the ``manifest`` table, written
    last, lists only files from successful attempts. Raises ``FileExistsError`` if a manifest already exists.
    An empty text is stored as just ``end_id``. Rows with duplicate ids are all stored, ordered by text.
    """
    spark = docs.sparkSession
    if filesystem.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds a tokenised corpus")
    tokenizer = SharedTokenizer(spark, tokenizer_path)
    destination = filesystem.to_absolute_location(spark, folder)
    filesystems = TaskFileSystems.of(spark)

    def encode_documents(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        for batch in slice_text_batches(batches, SLICE_BYTES):
            token_ids, offsets = tokenizer.encode(batch["text"], end_id)
            yield from zip(
                batch["doc_id"].to_pylist(),
                np.split(token_ids, offsets[1:-1]),
                strict=True,
            )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = encode_documents(batches)
        for ordinal, first_doc in enumerate(documents):
            id_bytes = (
                2
                if max(tokenizer.library.get_vocab_size() - 1, end_id) < 1 << 16
                else 4
            )
            manifest_entry = _write_file(
                *filesystems.resolve(destination),
                chain([first_doc], documents),
                id_bytes,
                file_tokens,
            )
            yield pa.RecordBatch.from_pylist(
                [{**manifest_entry, "ordinal": ordinal}]
            ).select(_column_names(_MANIFEST_SCHEMA))

    sorted_docs = (
        select_texts_with_id(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    manifest = with_running_total(
        staged(sorted_docs.mapInArrow(write_partition, _MANIFEST_SCHEMA)),
        ["first_id", "ordinal"],
        "tokens",
    )
    manifest.selectExpr(
        *_column_names(_MANIFEST_SCHEMA), "before AS start"
    ).write.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, requested_ids: DataFrame | None = None
) -> DataFrame:
    """Read all documents, or those whose ``doc_id`` is in ``requested_ids``, decompressing only the frames needed.

    Returns ``doc_id``, ``start`` (the token offset in the corpus), ``n_tokens``, and ``ids`` as little-endian
    unsigned 32-bit integers. Null, unknown and duplicate requested ids are ignored. Corrupt data fails the task.
    """
    source = filesystem.to_absolute_location(spark, folder)
    filesystems = TaskFileSystems.of(spark)
    manifest = spark.read.schema(f"{_MANIFEST_SCHEMA}, start bigint").parquet(
        f"{folder}/manifest"
    )
    requests = (
        add_columns(manifest, wanted="CAST(NULL AS array<bigint>)")
        if requested_ids is None
        else _route_ids_to_files(manifest, requested_ids)
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = filesystems.resolve(source)
        for request in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{root}/{request['file']}") as stream:
                yield from _documents(
                    TokenFileReader(stream), request["start"], request["wanted"]
                )

    return repartition_by_keys(
        requests.select("file", "start", "wanted"), "file"
    ).mapInArrow(read_partition, _DOCUMENT_SCHEMA)


def _column_names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(",")]


def _write_file(
    fs: FileSystem,
    root: str,
    documents: Iterable[tuple[int, np.ndarray]],
    id_bytes: int,
    file_tokens: int,
) -> dict:
    """Write documents until the file reaches ``file_tokens`` tokens, and return its manifest entry."""
    with suppress(FileExistsError):
        fs.create_dir(root)
    file_name = f"tokens-{uuid.uuid4().hex}.zst"
    doc_ids = []
    n_tokens = 0
    with fs.open_output_stream(
        f"{root}/{file_name}", compression=None, buffer_size=1 << 20
    ) as stream:
        writer = TokenFileWriter(stream, id_bytes)
        for doc_id, token_ids in documents:
            writer.add(doc_id, token_ids)
            doc_ids.append(doc_id)
            n_tokens += len(token_ids)
            if n_tokens >= file_tokens:
                break
        writer.finish()
    return {
        "file": file_name,
        "first_id": doc_ids[0],
        "last_id": doc_ids[-1],
        "documents": len(doc_ids),
        "tokens": n_tokens,
    }


def _route_ids_to_files(manifest: DataFrame, requested_ids: DataFrame) -> DataFrame:
    """Route ids to files by binary search. Like Spark's file listing, this holds one row per file on the driver."""
    id_ranges = (
        manifest.orderBy("first_id", "ordinal")
        .select("first_id", "last_id", "start")
        .toArrow()
    )
    broadcast_ranges = manifest.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in id_ranges.columns]
    )

    def route_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_ids, last_ids, starts = broadcast_ranges.value
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            first_file = np.searchsorted(last_ids, doc_ids)
            n_files = np.searchsorted(first_ids, doc_ids, "right") - first_file
            yield pa.record_batch(
                {
                    "doc_id": np.repeat(doc_ids, n_files),
                    "start": starts[concat_ranges(first_file, n_files)],
                }
            )

    non_null_ids = requested_ids.filter("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id"
    )
    routed = non_null_ids.mapInArrow(route_ids, "doc_id bigint, start bigint")
    grouped = summarise(
        routed,
        ["start", f"doc_id DIV {_IDS_PER_REQUEST}"],
        "collect_set(doc_id) AS wanted",
    )
    return grouped.join(stage_lookup_table(manifest.select("start", "file")), "start")


def _documents(
    reader: TokenFileReader, base_offset: int, requested_ids: list[int] | None
) -> Iterator[pa.RecordBatch]:
    indices = (
        np.arange(len(reader.doc_ids))
        if requested_ids is None
        else np.flatnonzero(np.isin(reader.doc_ids, requested_ids))
    )
    lengths = np.diff(reader.token_offsets)
    for start, end in chunk_row_ranges(
        lengths_to_offsets(lengths[indices]), _TOKENS_PER_BATCH
    ):
        batch_indices = indices[start:end]
        token_ids = np.concatenate(
            [reader.ids_at(index) for index in batch_indices], dtype=TOKEN_ID_DTYPE
        )
        yield pa.record_batch(
            {
                "doc_id": reader.doc_ids[batch_indices],
                "start": base_offset + reader.token_offsets[batch_indices],
                "n_tokens": lengths[batch_indices],
                "ids": to_binary_array(
                    token_ids, lengths_to_offsets(lengths[batch_indices])
                ),
            }
        )
