"""Pack documents into full training sequences with balanced compute cost.

With document-level attention masking, a segment of n tokens costs n + n * n / ``attention_parity``: a linear
term for the projections and feed-forward layers and a quadratic term for attention. Sequences of equal length
can therefore differ in cost, and each data-parallel training step waits for its most expensive sequence.
"""

from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strainlens.llm.arrays import to_binary_array, lengths_to_offsets
from strainlens.llm.frames import select_texts_with_id, assign_chunks
from strainlens.llm.tokenizing import SLICE_BYTES, SharedTokenizer
from strainlens.workspace import repartition_by_keys

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, cost double, ids binary"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | Path,
    eos_id: int,
    capacity: int = 2048,
    attention_parity: float = 6 * 1024,
    chunk_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, returning one row per document segment.

    The columns are ``doc_id``, ``start`` and ``length`` within its ``doc_tokens``, ``sequence_id``, ``offset``,
    ``cost``, and ``ids`` as little-endian unsigned 32-bit integers. ``attention_parity`` is the length at
    which the attention cost equals the linear cost, about six times the model's hidden size.

    Documents are partitioned by id into chunks of about ``chunk_bytes`` in one shuffle. Each chunk is tokenized
    and packed independently, with less than one sequence of padding. Sequence ids are interleaved across chunks,
    so the highest ids have gaps. The result does not depend on input order or partitioning. An empty text is
    packed as a single EOS token, and rows with duplicate ids are packed as separate documents.
    """
    tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_path)
    texts, num_chunks = assign_chunks(select_texts_with_id(docs), chunk_bytes)

    def pack_chunk(chunk: pa.Table) -> pa.Table:
        chunk = chunk.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        ids, offsets = tokenizer.encode(chunk["text"].combine_chunks(), eos_id)
        doc_index, start, length, seq_index, offset = pack_balanced_pieces(
            np.diff(offsets), capacity, attention_parity
        ).T
        segment_starts = offsets[doc_index] + start
        packed_ids = np.concatenate(
            [
                ids[begin:end]
                for begin, end in zip(
                    segment_starts, segment_starts + length, strict=True
                )
            ]
        )
        return pa.table(
            {
                "doc_id": chunk["doc_id"].take(doc_index),
                "start": start,
                "length": length,
                "doc_tokens": np.diff(offsets)[doc_index],
                "sequence_id": seq_index * num_chunks + chunk["chunk"][0].as_py(),
                "offset": offset,
                "cost": training_cost(length, attention_parity),
                "ids": to_binary_array(packed_ids, lengths_to_offsets(length)),
            }
        )

    return (
        repartition_by_keys(texts, "chunk")
        .groupBy("chunk")
        .applyInArrow(pack_chunk, _PIECE_SCHEMA)
    )


def training_cost(
    length: int | np.ndarray, attention_parity: float
) -> float | np.ndarray:
    """Return the training cost of a segment, in units of one token's linear cost."""
    return length + length * length / attention_parity


def pack_balanced_pieces(
    lengths: np.ndarray, capacity: int, attention_parity: float
) -> np.ndarray:
    """Pack documents into the fewest sequences, returning rows of (document, start, length, sequence, offset).

    The longest pending segment is assigned to the lowest-cost sequence that can hold it. If none can, it is split
    to fill the sequence with the most free space, and the remainder is requeued. Ties are broken by the lowest
    document index and the lowest sequence index.
    """
    segments = [
        (-length, doc_index, 0)
        for doc_index, length in enumerate(lengths.tolist())
        if length
    ]
    heapify(segments)
    candidates_by_cost: list[tuple[float, int, int]] = []
    deferred_by_space = [
        (-capacity, 0.0, seq_index)
        for seq_index in range(-(-int(lengths.sum()) // capacity))
    ]
    assignments = []
    while segments:
        neg_length, doc_index, start = heappop(segments)
        while deferred_by_space and (
            deferred_by_space[0][0] <= neg_length or not candidates_by_cost
        ):
            neg_free_space, cost, seq_index = heappop(deferred_by_space)
            heappush(candidates_by_cost, (cost, seq_index, -neg_free_space))
        cost, seq_index, free_space = heappop(candidates_by_cost)
        length = min(-neg_length, free_space)
        assignments.append((seq_index, capacity - free_space, doc_index, start, length))
        if length < free_space:
            heappush(
                deferred_by_space,
                (
                    length - free_space,
                    cost + training_cost(length, attention_parity),
                    seq_index,
                ),
            )
        if length < -neg_length:
            heappush(segments, (neg_length + length, doc_index, start + length))
    return np.array(sorted(assignments), np.int64).reshape(-1, 5)[:, [2, 3, 4, 0, 1]]
