"""Compute the exact token count of every prefix of every text, for byte-level BPE.

A token sequence is a valid BPE encoding if and only if every adjacent pair is unchanged when re-encoded on its
own (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Of the tokens ending at a given byte, one is
therefore compatible with the last token of the preceding prefix, and the count is that prefix's count plus one.
The counts are stored, so truncation and token budget queries need neither the tokenizer nor the text.
"""

import json
from array import array
from collections.abc import Callable, Container, Iterator
from functools import lru_cache
from itertools import accumulate, compress
from operator import sub
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strainlens.llm.arrays import (
    to_binary_array,
    flatten_binary_array,
    splitmix64,
    lengths_to_offsets,
    row_sums,
    chunk_row_ranges,
    slice_text_batches,
)
from strainlens.llm.frames import select_texts_with_id
from strainlens.llm.tokenizing import (
    PLAIN_WORD,
    SLICE_BYTES,
    SharedTokenizer,
    build_plain_char_map,
)

_DELTA_DTYPE = np.dtype("<i2")
_DELTAS_PER_PASS = 1 << 18

# Longer words are too rare to justify a round of NumPy calls per byte.
_MAX_VECTORISED_LENGTH = 40

# Contractions that pre-tokenize as two words when truncated to their first two characters.
_LONG_CONTRACTIONS = ("'re", "'ve", "'ll")
_WHITE_SPACE = regex.compile(r"\p{White_Space}+")


def build_prefix_tables(docs: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and the prefix table ``steps`` per document, without a shuffle.

    ``steps`` holds one 16-bit delta per character; the first n sum to the token count of the first n characters.
    A delta can be negative, because one more character may complete a long token. Special tokens count as one
    token each. An empty text has no tokens, and duplicate rows are preserved.
    """
    _require_byte_level_bpe(
        json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
    )
    tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_path)

    def count_prefix_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, SLICE_BYTES):
            counter = tokenizer.per_worker(
                "counter", lambda: _PrefixCounter(tokenizer.library)
            )
            deltas = tokenizer.map_fragments(batch["text"], "steps", counter.steps_of)
            n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
            n_tokens = row_sums(*flatten_binary_array(deltas, _DELTA_DTYPE))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": n_bytes,
                    "n_tokens": n_tokens,
                    "steps": deltas,
                }
            )

    return select_texts_with_id(docs).mapInArrow(
        count_prefix_tokens,
        "doc_id bigint, n_bytes bigint, n_tokens bigint, steps binary",
    )


def tokens_in_prefix(steps: Column | str, n_chars: Column | int) -> Column:
    """Return the token count of the first ``n_chars`` characters, or null if either argument is null."""
    return _query_prefix_table(steps, n_chars, _token_count_at)


def longest_prefix_within(steps: Column | str, budget: Column | int) -> Column:
    """Return the character length of the longest prefix within ``budget`` tokens, or null if either argument is null."""
    return _query_prefix_table(steps, budget, _max_prefix_within_budget)


def _token_count_at(
    totals: np.ndarray, offsets: np.ndarray, n_chars: np.ndarray
) -> np.ndarray:
    return (
        totals[offsets[:-1] + np.minimum(n_chars, np.diff(offsets))]
        - totals[offsets[:-1]]
    )


def _max_prefix_within_budget(
    totals: np.ndarray, offsets: np.ndarray, budgets: np.ndarray
) -> np.ndarray:
    limits = totals[offsets[:-1]] + np.minimum(budgets, totals.max())
    within_budget = np.flatnonzero(
        np.append(True, totals[1:] <= np.repeat(limits, np.diff(offsets)))
    )
    return np.maximum(
        within_budget[np.searchsorted(within_budget, offsets[1:], "right") - 1]
        - offsets[:-1],
        0,
    )


def _query_prefix_table(
    steps: Column | str, limit: Column | int, query_fn: Callable[..., np.ndarray]
) -> Column:
    """Apply ``query_fn`` to the running totals of a chunk of tables, their offsets and their limits (floored at 0)."""

    @F.arrow_udf("bigint")
    def query_tables(tables: pa.Array, limits: pa.Array) -> pa.Array:
        (deltas, offsets), results = flatten_binary_array(
            tables.fill_null(b""), _DELTA_DTYPE
        ), np.zeros(len(tables), np.int64)
        clamped_limits = np.maximum(limits.fill_null(0).to_numpy(), 0)
        for start, end in chunk_row_ranges(offsets, _DELTAS_PER_PASS):
            totals = lengths_to_offsets(deltas[offsets[start] : offsets[end]])
            results[start:end] = query_fn(
                totals,
                offsets[start : end + 1] - offsets[start],
                clamped_limits[start:end],
            )
        return pc.if_else(pc.and_(tables.is_valid(), limits.is_valid()), results, None)

    return query_tables(steps, F.lit(limit).cast("bigint"))


def _require_byte_level_bpe(config: dict) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
    )
    has_boundary_rules = any(
        token["lstrip"] or token["rstrip"] or token["single_word"]
        for token in config["added_tokens"]
    )
    if (
        config["model"]["type"] != "BPE"
        or config["normalizer"]
        or has_boundary_rules
        or not is_byte_level
    ):
        raise ValueError(
            "Prefix counts need a byte-level BPE tokenizer that does not normalise or strip its input"
        )


def _counts_per_character(per_byte: list[int], text: str) -> list[int]:
    """Select the per-byte counts that fall on character boundaries of ``text``."""
    if text.isascii():
        return per_byte
    return [
        per_byte[offset]
        for offset in accumulate(map(len, map(str.encode, text)), initial=0)
    ]


class _PairCache:
    """Vectorised direct-mapped cache for a function of two small integers. Each slot holds its latest result."""

    def __init__(self, compute: Callable[[int, int], int], bits: int = 20) -> None:
        self._answer, self._shift = compute, 64 - bits
        self._questions = np.full(1 << bits, -1)
        self._answers = np.zeros(1 << bits, np.int32)

    def __call__(self, firsts: np.ndarray, seconds: np.ndarray) -> np.ndarray:
        keys = firsts.astype(np.int64) << 32 | seconds
        slots = (splitmix64(keys.view(np.uint64)) >> self._shift).view(np.int64)
        results = self._answers[slots]
        misses = np.flatnonzero(self._questions[slots] != keys)
        if len(misses):
            unique_keys, inverse = np.unique(keys[misses], return_inverse=True)
            results[misses] = np.array(
                [self._answer(*divmod(key, 1 << 32)) for key in unique_keys.tolist()]
            )[inverse]
            to_cache = misses[np.unique(slots[misses], return_index=True)[1]]
            self._questions[slots[to_cache]], self._answers[slots[to_cache]] = (
                keys[to_cache],
                results[to_cache],
            )
        return results


class _PrefixCounter:
    """Count prefix tokens by dynamic programming: vectorised across plain words, one at a time for other fragments."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._model = tokenizer.model
        self._splitter = tokenizer.pre_tokenizer
        self._tokens = {
            token: token for token in tokenizer.get_vocab(with_added_tokens=False)
        }
        stems = sorted(
            {token[:end] for token in self._tokens for end in range(len(token) + 1)}
        )
        self._stems = {stem: stem_id for stem_id, stem in enumerate(stems)}
        special_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._special = regex.compile(
            "|".join(map(regex.escape, sorted(special_tokens, key=len, reverse=True)))
            or "(?!)"
        )
        self._spelling = build_plain_char_map(tokenizer)
        self._has_plain_specials = any(map(PLAIN_WORD.fullmatch, special_tokens))
        self._endings = lru_cache(1 << 17)(self._find_endings)
        self._may_follow = lru_cache(1 << 18)(self._stay_apart)
        self._sizes = np.array([len(stem) for stem in stems])
        # Per stem (token prefix): its longest suffix and longest proper suffix that are tokens, or 0 (the empty stem).
        self._longest = np.array(
            [self._ending_among(self._tokens, stem) for stem in stems]
        )
        self._shorter = np.array(
            [self._ending_among(self._tokens, stem[1:]) for stem in stems]
        )
        byte_to_symbol = dict(
            zip(
                "".join(map(chr, self._spelling)).encode(),
                "".join(self._spelling.values()),
                strict=True,
            )
        )
        self._next_stems = _PairCache(
            lambda stem_id, byte: self._ending_among(
                self._stems, stems[stem_id] + byte_to_symbol[byte]
            )
        )
        self._can_follow = _PairCache(
            lambda left, right: self._stay_apart(stems[left], stems[right])
        )

    def steps_of(self, fragments: list[str]) -> pa.Array:
        """Return the per-character token count deltas of each fragment."""
        is_plain = np.array(
            [
                len(text) <= _MAX_VECTORISED_LENGTH and bool(PLAIN_WORD.fullmatch(text))
                for text in fragments
            ]
        )
        is_plain = np.logical_and(is_plain, not self._has_plain_specials)
        fallback_counts = map(self._counts, compress(fragments, ~is_plain))
        fallback_deltas = pa.array(
            [
                array("h", map(sub, counts[1:], counts)).tobytes()
                for counts in fallback_counts
            ],
            pa.binary(),
        )
        deltas = pa.concat_arrays(
            [fallback_deltas, self._plain_steps(list(compress(fragments, is_plain)))]
        )
        return deltas.take(
            np.where(
                is_plain,
                len(fallback_deltas) + np.cumsum(is_plain),
                np.cumsum(~is_plain),
            )
            - 1
        )

    def _plain_steps(self, words: list[str]) -> pa.Array:
        """Compute ``_word_counts`` as deltas for a batch of plain words. A newline before each holds its initial state."""
        data = np.frombuffer("\n".join(["", *words, ""]).encode(), np.uint8)
        is_word_byte, (counts, last_tokens) = data != ord("\n"), np.zeros(
            (2, len(data)), np.int32
        )
        positions = np.flatnonzero(~is_word_byte)[:-1] + 1
        stem_ids = np.zeros(len(words), np.int32)
        while len(positions):
            stem_ids = self._next_stems(stem_ids, data[positions])
            tokens = self._longest[stem_ids]
            pending = np.arange(len(positions))
            while len(pending := pending[self._shorter[tokens[pending]] > 0]):
                candidates = tokens[pending]
                pending = pending[
                    self._can_follow(
                        last_tokens[positions[pending] - self._sizes[candidates]],
                        candidates,
                    )
                    == 0
                ]
                tokens[pending] = self._shorter[tokens[pending]]
            counts[positions], last_tokens[positions] = (
                counts[positions - self._sizes[tokens]] + 1,
                tokens,
            )
            positions, stem_ids = (
                positions[is_word_byte[positions + 1]] + 1,
                stem_ids[is_word_byte[positions + 1]],
            )
        # Characters in plain words are either one byte, or two bytes with a lead byte of at least 0xC0.
        counts = counts[data < 0xC0]
        is_word_byte = is_word_byte[data < 0xC0]
        offsets = np.flatnonzero(~is_word_byte) - np.arange(len(words) + 1)
        return to_binary_array(
            np.diff(counts)[is_word_byte[1:]].astype(_DELTA_DTYPE), offsets
        )

    def _ending_among(self, candidates: Container[str], text: str) -> int:
        """Return the stem id of the longest suffix of ``text`` in ``candidates``."""
        while text and text not in candidates:
            text = text[1:]
        return self._stems[text]

    def _counts(self, text: str) -> list[int]:
        """Return the token count at each character. An incomplete special token counts as ordinary text."""
        if PLAIN_WORD.fullmatch(text) and not self._has_plain_specials:
            return _counts_per_character(
                self._word_counts(text.translate(self._spelling)), text
            )
        counts, offset = [0], 0
        for match in self._special.finditer(text):
            base, segment_counts = counts[-1], self._ordinary_counts(
                text[offset : match.end() - 1]
            )
            counts += [
                base + count
                for count in (
                    *segment_counts[1:],
                    segment_counts[match.start() - offset] + 1,
                )
            ]
            offset = match.end()
        return counts + [
            counts[-1] + count for count in self._ordinary_counts(text[offset:])[1:]
        ]

    def _ordinary_counts(self, text: str) -> list[int]:
        """Accumulate per-word counts, correcting the two cases where a prefix pre-tokenizes differently."""
        counts, corrections = [0], {}
        for word, (start, end) in self._splitter.pre_tokenize_str(text):
            base = counts[-1]
            counts += [
                base + count
                for count in _counts_per_character(
                    self._word_counts(word), text[start:end]
                )[1:]
            ]
            if word in _LONG_CONTRACTIONS:
                corrections[end - 1] = base + 2
            elif end < len(text) and _WHITE_SPACE.fullmatch(text, start, end + 1):
                ((whitespace_run, _),) = self._splitter.pre_tokenize_str(
                    text[start : end + 1]
                )
                corrections[end + 1] = base + self._word_counts(whitespace_run)[-1]
        for position, count in corrections.items():
            counts[position] = count
        return counts

    def _word_counts(self, word: str) -> list[int]:
        """Return the token count at each byte of ``word``, which must use the vocabulary's byte-level alphabet."""
        find_suffixes = self._endings
        may_follow = self._may_follow
        counts, last_tokens, stem = [0], [""], ""
        for byte in word:
            stem, candidates = find_suffixes(stem + byte)
            for token, prefix_index in candidates:
                if may_follow(last_tokens[prefix_index], token):
                    break
            counts.append(counts[prefix_index] + 1)
            last_tokens.append(token)
        return counts

    def _find_endings(self, tail: str) -> tuple[str, list[tuple[str, int]]]:
        """Return the longest suffix of ``tail`` that is a token prefix, and all suffixes that are tokens, longest first."""
        suffixes = [tail[start:] for start in range(len(tail) + 1)]
        stem = next(suffix for suffix in suffixes if suffix in self._stems)
        return stem, [
            (self._tokens[suffix], -len(suffix))
            for suffix in suffixes
            if suffix in self._tokens
        ]

    def _stay_apart(self, left: str, right: str) -> bool:
        return [token.value for token in self._model.tokenize(left + right)] == [
            left,
            right,
        ][not left :]
