"""Vectorised tokenisation and word hashing for batches of texts, without creating a Python object per word."""

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from strainlens.llm.arrays import (
    flatten_binary_array,
    splitmix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)

WHITE_SPACE_RUN = r"[\x20\x09-\x0D]+"

# Lookup tables for bytes.translate that map word bytes to 1 and separators to 0.
_IS_NON_SPACE_BYTE = bytes(chr(byte) not in string.whitespace for byte in range(256))
_IS_ALPHANUMERIC_BYTE = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

_NON_ASCII_SEPARATOR = r"[^\x00-\x7F\p{L}\p{N}\p{M}]"
_HASH_BLOCK_BYTES = 8
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(_HASH_BLOCK_BYTES + 1)], np.uint64
)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored as byte ranges into ``data``, where each text is right-padded with spaces."""

    data: np.ndarray
    text_starts: np.ndarray
    text_ends: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def offsets(self) -> np.ndarray:
        """The word offset at which each text starts, followed by the total word count."""
        return np.append(np.searchsorted(self.starts, self.text_starts), len(self))

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return offsets_to_row_indices(self.offsets)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.offsets[1:], np.diff(self.offsets)) - np.arange(len(self))

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return span_hashes(self.data, self.starts, self.ends - self.starts)


def split_on_whitespace(texts: pa.Array) -> Words:
    """Tokenise texts on ASCII whitespace, without normalisation."""
    return _split_words(texts, _IS_NON_SPACE_BYTE)


def split_alphanumeric_words(texts: pa.Array) -> Words:
    """Tokenise texts into lowercased runs of Unicode letters, marks and digits."""
    return _split_words(
        pc.utf8_lower(pc.replace_substring_regex(texts, _NON_ASCII_SEPARATOR, " ")),
        _IS_ALPHANUMERIC_BYTE,
    )


def _split_words(texts: pa.Array, word_byte_table: bytes) -> Words:
    data, offsets = flatten_binary_array(
        pc.binary_join_element_wise(
            texts.cast(pa.string()), " " * _HASH_BLOCK_BYTES, ""
        )
    )
    is_word_byte = np.frombuffer(
        b"\0" + data.tobytes().translate(word_byte_table), bool
    )
    starts, ends = (
        np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]).reshape(-1, 2).T.copy()
    )
    return Words(data, offsets[:-1], offsets[1:] - _HASH_BLOCK_BYTES, starts, ends)


def span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte ranges of ``Words.data``, eight bytes at a time."""
    blocks = np.ndarray(
        max(len(data) - _HASH_BLOCK_BYTES + 1, 0), "<u8", data, strides=(1,)
    )

    def hash_blocks(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        return splitmix64(
            splitmix64(
                blocks[positions]
                & _LOW_BYTE_MASKS[np.minimum(bytes_left, _HASH_BLOCK_BYTES)]
            )
            + bytes_left.view(np.uint64)
        )

    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > _HASH_BLOCK_BYTES)
    num_tail_blocks = (lengths[long_spans] - 1) // _HASH_BLOCK_BYTES
    tail_offsets = concat_ranges(1, num_tail_blocks) * _HASH_BLOCK_BYTES
    tail_hashes = hash_blocks(
        np.repeat(starts[long_spans], num_tail_blocks) + tail_offsets,
        np.repeat(lengths[long_spans], num_tail_blocks) - tail_offsets,
    )
    hashes[long_spans] += np.add.reduceat(
        tail_hashes, lengths_to_offsets(num_tail_blocks)[:-1]
    )
    return hashes


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash the n-gram of ``length`` words starting at each word. Undefined where it runs past the end of its text."""
    if length == 1:
        return hashes
    prefix_length = length - 1 if length % 2 else length // 2
    prefix_hashes = window_hashes(hashes, prefix_length)
    combined = prefix_hashes * 0x9E3779B97F4A7C15
    combined[:-prefix_length] += (hashes if length % 2 else prefix_hashes)[
        prefix_length:
    ]
    return splitmix64(combined)
