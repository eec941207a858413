"""Benchmark decontamination: detect benchmark items in documents by approximate word-level matching.

An item that allows k word substitutions, deletions or insertions is split into k + 1 disjoint n-grams, so any match
contains at least one of them unchanged. Exact n-gram hits therefore locate every match, and Myers' bit-parallel
algorithm (JACM 1999) computes its edit distance. Matching ignores case and punctuation.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from strainlens.llm.arrays import (
    to_binary_array,
    flatten_binary_array,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    run_offsets,
    chunk_row_ranges,
    slice_text_batches,
)
from strainlens.llm.edit_distance import Searches, find_closest_substrings
from strainlens.llm.frames import VALID_TEXT, select_texts_with_id, stage_lookup_table
from strainlens.llm.hot_keys import skew_join
from strainlens.llm.words import Words, split_alphanumeric_words, window_hashes
from strainlens.operators.relational import disable_broadcast, summarise, union_all
from strainlens.workspace import checkpoint_with_aggregates, staged

_MATCHES_SCHEMA = "doc_id bigint, item_id bigint, item_words bigint, distance bigint, end_word bigint, distinctive boolean"
_HASHED_ITEMS_SCHEMA = (
    "item_id bigint, by_letter boolean, distinctive boolean, words binary"
)
_FILTER_BITS, _JOIN_FILTER_BITS = 22, 27
_HITS_PER_PASS = 1 << 18

# Matches one letter of a script written without spaces between words.
_UNSPACED_LETTER_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]\p{M}*"
)


def find_benchmark_matches(
    docs: DataFrame,
    items: DataFrame,
    error_percent: int = 20,
    index_bytes: int = 32 << 20,
    distinctive_words: int = 5,
    distinctive_characters: int = 20,
) -> DataFrame:
    """Return a row for each document and item (``item_id``, ``text``) it contains within the item's edit budget.

    The budget is ``error_percent`` of ``item_words``, rounded down. ``distance`` is the minimum word-level edit
    distance, and ``end_word`` is the exclusive end offset, in words, of the first match at that distance. Every item
    with an id and at least one word is searched. In scripts without spaces, each letter counts as a word. An item
    shorter than both ``distinctive_words`` and ``distinctive_characters`` could match by chance, so it is not marked
    ``distinctive``. Set either threshold to 0 to count every match.

    Items are hashed on the executors. If the result fits in ``index_bytes``, it is broadcast and no documents are
    shuffled. Otherwise items are joined to the documents, with hot n-grams and items spread across several tasks.
    Duplicate items count once; duplicate documents each produce their own rows.
    """
    if not 0 <= error_percent < 100:
        raise ValueError("error_percent must be at least 0 and under 100")

    def hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            yield from _hash_items(batch, distinctive_words, distinctive_characters)

    items = items.filter("item_id IS NOT NULL").selectExpr(
        "bigint(item_id) AS item_id", f"{VALID_TEXT} AS text"
    )
    size_exprs = (
        f"sum(if(by_letter = {by_letter}, octet_length(words) + 16L, 0))"
        for by_letter in (False, True)
    )
    hashed_items, sizes = checkpoint_with_aggregates(
        items.distinct().mapInArrow(hash_words, _HASHED_ITEMS_SCHEMA),
        *size_exprs,
        save=staged,
    )
    texts, match_dfs = select_texts_with_id(docs), []
    for by_letter, size in zip((False, True), sizes, strict=True):
        item_subset = hashed_items.filter(f"by_letter = {by_letter}")
        if size and size <= index_bytes:
            index = _build_ngram_index(
                pa.concat_batches(item_subset.toArrow().to_batches()), error_percent
            )
            match_dfs.append(_scan(texts, index, by_letter))
        elif size:
            match_dfs.append(
                _match_by_join(texts, item_subset, error_percent, by_letter)
            )
    return (
        union_all(match_dfs)
        if match_dfs
        else docs.sparkSession.createDataFrame([], _MATCHES_SCHEMA)
    )


def build_contamination_report(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the ``contaminated`` flag, item count, and closest item with its distance for each row of ``docs``.

    Only distinctive items count as contamination. A document with only non-distinctive matches still reports the
    closest of them. Ties are broken by the smallest item id.
    """
    count_expr = "count(DISTINCT if(distinctive, item_id, NULL))"
    closest_expr = "min(struct(NOT distinctive, distance, item_id))"
    match_stats = summarise(
        matches, ["doc_id"], f"{count_expr} AS n_items", f"{closest_expr} AS closest"
    )
    return (
        select_texts_with_id(docs)
        .join(stage_lookup_table(match_stats), "doc_id", "left")
        .selectExpr(
            "doc_id",
            "coalesce(n_items, 0) > 0 AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "closest.item_id AS closest_item",
            "closest.distance",
        )
    )


def _tokenize(texts: pa.Array, by_letter: bool) -> Words:
    """Split texts into words. With ``by_letter``, each letter of an unspaced script is a separate word."""
    return split_alphanumeric_words(
        pc.replace_substring_regex(texts, _UNSPACED_LETTER_PATTERN, r" \0 ")
        if by_letter
        else texts
    )


def _hash_items(
    items: pa.RecordBatch, min_words: int, min_characters: int
) -> Iterator[pa.RecordBatch]:
    """Yield the items with their hashed ``words``: word-tokenized items first, then letter-tokenized items."""
    is_unspaced = pc.match_substring_regex(
        items["text"], _UNSPACED_LETTER_PATTERN
    ).to_numpy(zero_copy_only=False)
    for by_letter in (False, True):
        subset = items.filter(is_unspaced == by_letter)
        words = _tokenize(subset["text"], by_letter)
        word_counts = np.diff(split_alphanumeric_words(subset["text"]).offsets)
        char_offsets = lengths_to_offsets(words.data & 0xC0 != 0x80)
        char_counts = (
            row_sums(
                char_offsets[words.ends] - char_offsets[words.starts] + 1, words.offsets
            )
            - 1
        )
        yield pa.record_batch(
            {
                "item_id": subset["item_id"],
                "by_letter": np.full(len(subset), by_letter),
                "distinctive": (word_counts >= min_words)
                | (char_counts >= min_characters),
                "words": to_binary_array(words.hashes, words.offsets),
            }
        )


def _build_ngram_index(items: pa.RecordBatch, error_percent: int) -> dict:
    """Build an index of the items' words and their n-grams, with the n-grams sorted by hash."""
    words, offsets = flatten_binary_array(items["words"], np.uint64)
    item_lengths = np.diff(offsets)
    budgets = item_lengths * error_percent // 100
    ngram_counts = np.minimum(budgets + 1, item_lengths)
    item_indices = np.repeat(np.arange(len(item_lengths)), ngram_counts)
    ngram_indices = concat_ranges(0, ngram_counts)
    starts, ends = (
        bound * item_lengths[item_indices] // ngram_counts[item_indices]
        for bound in (ngram_indices, ngram_indices + 1)
    )
    hashes = np.zeros(len(item_indices), np.uint64)
    ngram_lengths = np.unique(ends - starts).tolist()
    for length in ngram_lengths:
        mask = ends - starts == length
        hashes[mask] = window_hashes(words, length)[
            offsets[item_indices[mask]] + starts[mask]
        ]
    order = np.argsort(hashes)
    hash_filter = np.zeros(1 << _FILTER_BITS, bool)
    hash_filter[hashes >> (64 - _FILTER_BITS)] = True
    return {
        "item_ids": items["item_id"].to_numpy(),
        "distinctive": items["distinctive"].to_numpy(zero_copy_only=False),
        "words": words,
        "offsets": offsets,
        "budgets": budgets,
        "lengths": ngram_lengths,
        "piece_hashes": hashes[order],
        "piece_items": item_indices[order],
        "piece_starts": starts[order],
        "piece_lengths": (ends - starts)[order],
        "may_be_piece": hash_filter,
    }


def _scan(texts: DataFrame, index: dict, by_letter: bool) -> DataFrame:
    broadcast_index = texts.sparkSession.sparkContext.broadcast(index)

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            yield _build_match_batch(
                batch["doc_id"],
                broadcast_index.value,
                _verify_candidates(
                    _tokenize(batch["text"], by_letter), broadcast_index.value
                ),
            )

    matches = staged(texts.mapInArrow(match_batches, _MATCHES_SCHEMA))
    broadcast_index.destroy()
    return matches


def _match_by_join(
    texts: DataFrame, items: DataFrame, error_percent: int, by_letter: bool
) -> DataFrame:
    """Return the same rows as ``_scan`` for any number of items, by joining texts to items on shared n-grams."""

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            encoded_texts = batch["text"].dictionary_encode()
            item_codes = batch["words"].dictionary_encode().indices.to_numpy()
            distinct_items = batch.drop_columns("text").take(
                np.unique(item_codes, return_index=True)[1]
            )
            matches = _verify_candidates(
                _tokenize(encoded_texts.dictionary, by_letter),
                _build_ngram_index(distinct_items, error_percent),
            )
            pair_keys = (
                encoded_texts.indices.to_numpy().astype(np.int64) * len(distinct_items)
                + item_codes
            )
            matched_keys = matches[0] * len(distinct_items) + matches[1]
            matched_rows = np.flatnonzero(np.isin(pair_keys, matched_keys))
            row_matches = np.vstack(
                [
                    matched_rows,
                    matched_rows,
                    matches[2:, np.searchsorted(matched_keys, pair_keys[matched_rows])],
                ]
            )
            yield _build_match_batch(
                batch["doc_id"], _build_ngram_index(batch, error_percent), row_matches
            )

    ngrams = staged(_split_into_ngrams(items, error_percent))
    hits = skew_join(
        _hash_candidate_windows(texts, ngrams, by_letter),
        ngrams.drop("length").distinct(),
        ["hash"],
        "doc_id",
    )
    candidate_pairs = skew_join(
        hits.select("doc_id", "item_id").distinct(), items, ["item_id"], "doc_id"
    )
    return staged(
        texts.join(disable_broadcast(candidate_pairs), "doc_id").mapInArrow(
            match_batches, _MATCHES_SCHEMA
        )
    )


def _split_into_ngrams(items: DataFrame, error_percent: int) -> DataFrame:
    def extract_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            index = _build_ngram_index(batch, error_percent)
            item_ids = batch["item_id"].take(index["piece_items"])
            hashes = index["piece_hashes"].view(np.int64)
            yield pa.record_batch(
                {"item_id": item_ids, "hash": hashes, "length": index["piece_lengths"]}
            )

    return items.mapInArrow(
        extract_ngrams, "item_id bigint, hash bigint, length bigint"
    )


def _hash_candidate_windows(
    texts: DataFrame, ngrams: DataFrame, by_letter: bool
) -> DataFrame:
    """Return each text's distinct window hashes, prefiltered by a fixed-size bitmap of the items' n-gram hashes."""
    ngram_lengths = [
        length for (length,) in ngrams.select("length").distinct().collect()
    ]
    slots = ngrams.selectExpr(
        f"shiftrightunsigned(hash, {64 - _JOIN_FILTER_BITS}) AS slot"
    )
    cells = summarise(
        slots, ["slot DIV 64 AS cell"], "bit_or(shiftleft(1L, int(slot % 64))) AS bits"
    ).toArrow()
    bitmap = np.zeros((1 << _JOIN_FILTER_BITS) // 64, np.uint64)
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy().view(np.uint64)
    broadcast_bitmap = texts.sparkSession.sparkContext.broadcast(bitmap)

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = _tokenize(batch["text"], by_letter)
            for length in ngram_lengths:
                hashes = window_hashes(words.hashes, length)
                cell, bit = np.divmod(hashes >> (64 - _JOIN_FILTER_BITS), 64)
                positions = np.flatnonzero(
                    (broadcast_bitmap.value[cell] >> bit & 1).astype(bool)
                    & (words.remaining >= length)
                )
                positions = positions[
                    np.lexsort((hashes[positions], words.owners[positions]))
                ]
                positions = positions[
                    run_offsets(words.owners[positions], hashes[positions])[:-1]
                ]
                doc_ids = batch["doc_id"].take(words.owners[positions])
                yield pa.record_batch(
                    {"doc_id": doc_ids, "hash": hashes[positions].view(np.int64)}
                )

    return texts.mapInArrow(hash_windows, "doc_id bigint, hash bigint")


def _build_match_batch(
    doc_ids: pa.Array, index: dict, matches: np.ndarray
) -> pa.RecordBatch:
    text_indices, item_indices, distances, ends = matches
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(text_indices),
            "item_id": index["item_ids"][item_indices],
            "item_words": index["offsets"][item_indices + 1]
            - index["offsets"][item_indices],
            "distance": distances,
            "end_word": ends,
            "distinctive": index["distinctive"][item_indices],
        }
    )


def _verify_candidates(words: Words, index: dict) -> np.ndarray:
    """Return the best match within the edit budget for each (text, item) pair, sorted by text and item.

    The four rows of the result hold text indices, item indices, distances and end offsets.
    """
    best_matches = [np.zeros((4, 0), np.int64)]
    for text_indices, regions in _iter_candidate_regions(words, index):
        distances, ends = find_closest_substrings(
            index["words"], index["offsets"], words.hashes, regions
        )
        candidates = np.stack(
            [
                text_indices,
                regions.patterns,
                distances,
                ends - words.offsets[text_indices],
            ]
        )
        best_matches.append(
            _select_best_matches(
                candidates[:, distances <= index["budgets"][regions.patterns]]
            )
        )
    return _select_best_matches(np.hstack(best_matches))


def _select_best_matches(matches: np.ndarray) -> np.ndarray:
    matches = matches[:, np.lexsort(matches[::-1])]
    return matches[:, run_offsets(*matches[:2])[:-1]]


def _iter_candidate_regions(
    words: Words, index: dict
) -> Iterator[tuple[np.ndarray, Searches]]:
    """Yield text indices and search regions around n-gram hits, processing a bounded number of hits at a time."""
    hits_by_length = (
        _find_ngram_hits(words, index, length) for length in index["lengths"]
    )
    text_indices, positions, first_ngrams, counts = np.hstack(
        [np.zeros((4, 0), np.int64), *hits_by_length]
    )
    for chunk in (
        slice(*bounds)
        for bounds in chunk_row_ranges(lengths_to_offsets(counts), _HITS_PER_PASS)
    ):
        ngram_indices = concat_ranges(first_ngrams[chunk], counts[chunk])
        starts = (
            np.repeat(positions[chunk], counts[chunk])
            - index["piece_starts"][ngram_indices]
        )
        yield _merge_regions(
            words,
            index,
            np.repeat(text_indices[chunk], counts[chunk]),
            index["piece_items"][ngram_indices],
            starts,
        )


def _find_ngram_hits(words: Words, index: dict, length: int) -> np.ndarray:
    """Find windows of ``length`` words that match an indexed n-gram.

    Return each hit's text index, word position, first matching index entry and number of matching entries.
    """
    hashes = window_hashes(words.hashes, length)
    positions = np.flatnonzero(
        index["may_be_piece"][(hashes >> (64 - _FILTER_BITS)).view(np.int64)]
    )
    text_indices = np.searchsorted(words.offsets, positions, "right") - 1
    first_ngrams = np.searchsorted(index["piece_hashes"], hashes[positions])
    counts = (
        np.searchsorted(index["piece_hashes"], hashes[positions], "right")
        - first_ngrams
    )
    return np.stack([text_indices, positions, first_ngrams, counts])[
        :, (counts > 0) & (positions + length <= words.offsets[text_indices + 1])
    ]


def _merge_regions(
    words: Words,
    index: dict,
    text_indices: np.ndarray,
    item_indices: np.ndarray,
    starts: np.ndarray,
) -> tuple[np.ndarray, Searches]:
    """Merge an item's overlapping regions only if they start in the same item-length interval, to bound their size."""
    order = np.lexsort((starts, item_indices, text_indices))
    text_indices = text_indices[order]
    item_indices = item_indices[order]
    starts = starts[order]
    budgets = index["budgets"][item_indices]
    item_lengths = index["offsets"][item_indices + 1] - index["offsets"][item_indices]
    region_starts = np.maximum(starts - budgets, words.offsets[text_indices])
    region_ends = np.minimum(
        starts + item_lengths + budgets, words.offsets[text_indices + 1]
    )
    runs = run_offsets(
        text_indices,
        item_indices,
        np.cumsum(region_starts > np.roll(region_ends, 1)),
        starts // item_lengths,
    )
    return text_indices[runs[:-1]], Searches(
        item_indices[runs[:-1]], region_starts[runs[:-1]], region_ends[runs[1:] - 1]
    )
