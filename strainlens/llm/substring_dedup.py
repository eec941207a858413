"""Substring deduplication by repeatedly doubling the length of duplicate word windows.

A window can repeat only if both of its halves do. Short windows are counted over the whole corpus. Each later
level doubles the length and counts only the windows whose halves both repeat.

Documents are assigned to fixed chunks once. At each level, a chunk sends the packed hashes of its distinct
candidates to hash buckets as requests, and receives a one-bit response for each. This limits skew: a bucket
receives a window at most once per chunk, however often it is duplicated.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from strainlens.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_binary_array,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    run_offsets,
)
from strainlens.llm.frames import select_texts_with_id, assign_chunks, quoted
from strainlens.llm.words import Words, split_on_whitespace, window_hashes
from strainlens.operators.relational import summarise, union_all
from strainlens.workspace import checkpoint_with_aggregates, staged

# A message with a negative bucket holds a chunk's candidate bitmap and is passed back to that chunk unchanged.
_MESSAGE_SCHEMA = "chunk int, bucket int, content binary, doc_ids binary"
_STATS_SCHEMA = "n_words bigint, n_removed bigint, removed_spans array<struct<start: bigint, words: bigint>>"
_ADDED_COLUMNS = ("n_words", "n_removed", "removed_spans")

_CHUNK_BYTES = 4 << 20


def remove_duplicate_substrings(
    docs_df: DataFrame,
    window: int = 20,
    shortest: int = 5,
    chunk_bytes: int = _CHUNK_BYTES,
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by text for rows that share an id, then by start position.
    Words are split on ASCII whitespace. Doubling starts at about ``shortest`` words and stops at ``window``,
    since longer repeats cover no additional words. Later levels skip chunks with no candidates.

    Each span is removed with its trailing whitespace, and the rest of the text is unchanged. Adds ``n_words``,
    ``n_removed`` and ``removed_spans`` (zero-based start word and word count), replacing input columns with
    these names; all others pass through. Null texts become empty strings. The last level compares 64-bit hashes
    within buckets assigned by a second hash, with a false match about once in 10^13 windows.
    """
    passthrough_cols = [
        name
        for name in docs_df.columns
        if name.lower() not in ("doc_id", "text", *_ADDED_COLUMNS)
    ]
    aliases = {name: f"carried_{i}" for i, name in enumerate(passthrough_cols)}
    texts_df = select_texts_with_id(
        docs_df, *(f"{quoted(name)} AS {alias}" for name, alias in aliases.items())
    )
    chunks_df, num_buckets = assign_chunks(texts_df, chunk_bytes)
    lengths = [window]
    while max(shortest, 1) <= (half := (lengths[0] + 1) // 2) < lengths[0]:
        lengths.insert(0, half)
    responses_df, level = None, None
    for length in lengths:
        level = _Level(
            length,
            num_buckets,
            shorter=level,
            is_exact=length == window,
            spares_first=length == window,
        )
        responses_df = level.answers(chunks_df, responses_df)

    def deduplicate_chunk(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        chunk, words = _sort_and_split_chunk(chunk)
        return _remove_marked_windows(
            chunk.drop_columns("chunk"), words, level.flagged(words, responses), window
        )

    schema = f"{texts_df.schema.toNullable().toDDL()}, {_STATS_SCHEMA}"
    result_df = (
        chunks_df.groupBy("chunk")
        .cogroup(responses_df.groupBy("chunk"))
        .applyInArrow(deduplicate_chunk, schema)
    )
    retained_cols = [
        name for name in docs_df.columns if name.lower() not in _ADDED_COLUMNS
    ]
    return result_df.selectExpr(
        *(f"{aliases.get(name, name)} AS {quoted(name)}" for name in retained_cols),
        *_ADDED_COLUMNS,
    )


def find_longest_repeats(
    docs_df: DataFrame, shortest: int = 5, chunk_bytes: int = _CHUNK_BYTES
) -> DataFrame:
    """Measure repeat lengths by doubling until no candidates remain. Useful for choosing a deduplication window.

    Returns ``doc_id`` and ``words``, the largest ``shortest`` * 2^n for which some window of the document
    occurs at least twice in the corpus. Documents without such a window are omitted.
    """
    chunks_df, num_buckets = assign_chunks(select_texts_with_id(docs_df), chunk_bytes)
    level = _Level(shortest, num_buckets, is_exact=True)
    responses_df = None
    repeat_dfs = []
    while True:
        responses_df, (num_responses,) = checkpoint_with_aggregates(
            level.answers(chunks_df, responses_df), "count(*)", save=staged
        )
        repeat_dfs.append(level.repeating_documents(chunks_df, responses_df))
        if not num_responses:
            return summarise(union_all(repeat_dfs), ["doc_id"], "max(words) AS words")
        level = _Level(2 * level.length, num_buckets, shorter=level, is_exact=True)


@dataclass(frozen=True)
class _Level:
    """Duplicate detection pass for one window length.

    Unless ``is_exact`` is set, 32-bit hashes are compared, which can only add false positives. Every occurrence
    of a repeated window is flagged, except for the first when ``spares_first`` is set.
    """

    length: int
    buckets: int
    shorter: "_Level | None" = None
    is_exact: bool = False
    spares_first: bool = False

    def answers(
        self, chunks_df: DataFrame, prev_responses_df: DataFrame | None
    ) -> DataFrame:
        """Check each chunk's candidate windows for duplicates and return the response messages for this level."""

        def build_initial_requests(chunk: pa.Table) -> pa.Table:
            chunk, words = _sort_and_split_chunk(chunk)
            return self._questions(chunk, words, words.remaining >= self.length)

        def build_extended_requests(chunk: pa.Table, responses: pa.Table) -> pa.Table:
            if not len(responses):
                return _build_messages([], [], [], [])
            chunk, words = _sort_and_split_chunk(chunk)
            is_repeat_start = self.shorter.flagged(words, responses)
            both_halves_repeat = is_repeat_start & np.roll(
                is_repeat_start, self.shorter.length - self.length
            )
            return self._questions(
                chunk, words, both_halves_repeat & (words.remaining >= self.length)
            )

        def build_responses(requests: pa.Table) -> pa.Table:
            return (
                requests
                if requests["bucket"][0].as_py() < 0
                else self._replies(requests)
            )

        if prev_responses_df is None:
            requests_df = chunks_df.groupBy("chunk").applyInArrow(
                build_initial_requests, _MESSAGE_SCHEMA
            )
        else:
            requests_df = (
                chunks_df.groupBy("chunk")
                .cogroup(prev_responses_df.groupBy("chunk"))
                .applyInArrow(build_extended_requests, _MESSAGE_SCHEMA)
            )
        return requests_df.groupBy("bucket").applyInArrow(
            build_responses, _MESSAGE_SCHEMA
        )

    def flagged(self, words: Words, responses: pa.Table) -> np.ndarray:
        """Decode a chunk's responses into a boolean mask of the words that start a flagged window."""
        is_repeat_start = np.zeros(len(words), bool)
        if len(responses):
            packed, offsets = flatten_binary_array(
                responses.sort_by("bucket")["content"].combine_chunks()
            )
            bits = np.unpackbits(packed).view(bool)
            window_index = _WindowIndex(
                words, self.length, np.flatnonzero(bits[: len(words)]), self.buckets
            )
            flags = bits[
                concat_ranges(8 * offsets[1:-1], np.diff(window_index.bucket_offsets))
            ]
            is_repeat_start[window_index.places] = True
            is_repeat_start[window_index.firsts] = (
                flags
                if self.spares_first
                else flags | (np.diff(window_index.offsets) > 1)
            )
        return is_repeat_start

    def repeating_documents(
        self, chunks_df: DataFrame, responses_df: DataFrame
    ) -> DataFrame:
        """Return the documents that contain a flagged window, with this level's length as ``words``."""

        def find_flagged_docs(chunk: pa.Table, responses: pa.Table) -> pa.Table:
            chunk, words = _sort_and_split_chunk(chunk)
            doc_ids = chunk["doc_id"].take(
                np.unique(words.owners[self.flagged(words, responses)])
            )
            return pa.table(
                {"doc_id": doc_ids, "words": np.full(len(doc_ids), self.length)}
            )

        cogrouped = chunks_df.groupBy("chunk").cogroup(responses_df.groupBy("chunk"))
        return cogrouped.applyInArrow(find_flagged_docs, "doc_id bigint, words bigint")

    def _questions(
        self, chunk: pa.Table, words: Words, is_candidate: np.ndarray
    ) -> pa.Table:
        if not is_candidate.any():
            return _build_messages([], [], [], [])
        chunk_id = chunk["chunk"][0].as_py()
        window_index = _WindowIndex(
            words, self.length, np.flatnonzero(is_candidate), self.buckets
        )
        if self.is_exact:
            keys = window_hashes(splitmix64(~words.hashes), self.length)[
                window_index.firsts
            ]
        else:
            keys = window_index.distinct.astype(np.uint32)
        buckets = window_index.bucket_of[window_index.bucket_offsets[:-1]]
        doc_ids = None
        if self.spares_first:
            doc_ids = to_binary_array(
                chunk["doc_id"].to_numpy()[words.owners[window_index.firsts]],
                window_index.bucket_offsets,
            )
        requests = _build_messages(
            [chunk_id] * len(buckets),
            buckets,
            to_binary_array(keys, window_index.bucket_offsets),
            doc_ids,
        )
        return pa.concat_tables(
            [
                _build_messages(
                    [chunk_id], [-1 - chunk_id], [np.packbits(is_candidate).tobytes()]
                ),
                requests,
            ]
        )

    def _replies(self, requests: pa.Table) -> pa.Table:
        keys, offsets = flatten_binary_array(
            requests["content"].combine_chunks(),
            np.uint64 if self.is_exact else np.uint32,
        )
        order = np.argsort(keys)
        runs = run_offsets(keys[order])
        flags = np.zeros(len(keys), bool)
        if self.spares_first:
            doc_ids = flatten_binary_array(
                requests["doc_ids"].combine_chunks(), np.int64
            )[0][order]
            flags[order] = doc_ids > np.repeat(
                np.minimum.reduceat(doc_ids, runs[:-1]), np.diff(runs)
            )
        else:
            flags[order] = np.repeat(np.diff(runs) > 1, np.diff(runs))
        byte_offsets = lengths_to_offsets((np.diff(offsets) + 7) // 8)
        bits = np.zeros(8 * byte_offsets[-1], bool)
        bits[concat_ranges(8 * byte_offsets[:-1], np.diff(offsets))] = flags
        chunk_ids = requests["chunk"].to_numpy()
        buckets = requests["bucket"].to_numpy()
        return _build_messages(
            chunk_ids, buckets, to_binary_array(np.packbits(bits), byte_offsets)
        )


class _WindowIndex:
    """Index of a chunk's distinct candidate windows, sorted by hash and therefore also by bucket."""

    def __init__(
        self, words: Words, length: int, positions: np.ndarray, buckets: int
    ) -> None:
        hashes = window_hashes(words.hashes, length)[positions]
        order = np.argsort(hashes)
        self.places = positions
        self.offsets = run_offsets(hashes[order])
        self.distinct = hashes[order[self.offsets[:-1]]]
        self.firsts = np.minimum.reduceat(positions[order], self.offsets[:-1])
        self.bucket_of = ((self.distinct >> 32) * buckets) >> 32

    @cached_property
    def bucket_offsets(self) -> np.ndarray:
        """Offsets of the non-empty buckets in ``distinct``."""
        return run_offsets(self.bucket_of)


def _build_messages(chunk_ids, buckets, payloads, doc_ids=None) -> pa.Table:
    return pa.table(
        {
            "chunk": pa.array(chunk_ids, pa.int32()),
            "bucket": pa.array(buckets, pa.int32()),
            "content": pa.array(payloads, pa.binary()),
            "doc_ids": (
                pa.nulls(len(chunk_ids), pa.binary())
                if doc_ids is None
                else pa.array(doc_ids, pa.binary())
            ),
        }
    )


def _sort_and_split_chunk(chunk: pa.Table) -> tuple[pa.Table, Words]:
    """Return the sorted chunk and its words. Sorting keeps word indices consistent across levels."""
    chunk = chunk.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return chunk, split_on_whitespace(chunk["text"].combine_chunks())


def _remove_marked_windows(
    chunk: pa.Table, words: Words, is_repeat_start: np.ndarray, window: int
) -> pa.Table:
    """Remove the marked windows from the texts and append the removal statistics columns."""
    cumulative_starts = np.cumsum(is_repeat_start)
    is_removed = (
        cumulative_starts
        > np.append(np.zeros(window, np.int64), cumulative_starts)[
            : len(cumulative_starts)
        ]
    )
    runs = run_offsets(is_removed, words.owners)
    span_starts = runs[:-1][is_removed[runs[:-1]]]
    span_ends = runs[1:][is_removed[runs[:-1]]]
    row_indices = words.owners[span_starts]
    span_byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[span_ends],
        words.text_ends[row_indices],
    )
    bounds = np.sort(
        np.concatenate(
            [
                words.text_starts,
                words.starts[span_starts],
                span_byte_ends,
                words.text_ends,
            ]
        )
    )
    retained_bytes, segment_offsets = flatten_binary_array(
        to_binary_array(words.data, bounds).take(np.arange(0, len(bounds), 2))
    )
    span_offsets = np.searchsorted(row_indices, np.arange(len(chunk) + 1))
    texts = to_binary_array(
        retained_bytes, segment_offsets[span_offsets + np.arange(len(chunk) + 1)]
    )
    spans = pa.StructArray.from_arrays(
        [span_starts - words.offsets[row_indices], span_ends - span_starts],
        ["start", "words"],
    )
    stats = (
        np.diff(words.offsets),
        row_sums(is_removed, words.offsets),
        to_list_array(spans, span_offsets),
    )
    columns = dict(zip(chunk.column_names, chunk.columns, strict=True))
    return pa.table(
        {
            **columns,
            "text": pc.cast(texts, pa.string()),
            **dict(zip(_ADDED_COLUMNS, stats, strict=True)),
        }
    )
