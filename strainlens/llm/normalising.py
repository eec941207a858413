"""Vectorised SentencePiece text normalisation that tracks the source offset of every normalised byte.

A model's rules are compiled into a double-array trie (Aoe, IEEE TSE 1989). The longest matching rule is applied at
each position, and unmatched characters are copied. The trie is traversed for all positions in a batch at once, one
byte per step. User-defined symbols take precedence over all rules and are copied unchanged.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from strainlens.llm.arrays import (
    to_binary_array,
    flatten_binary_array,
    lengths_to_offsets,
    concat_ranges,
)

SPACE_BYTE = ord(" ")

# Represents a space in the vocabulary. It is also treated as a space in input text.
SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}".encode()


@dataclass(frozen=True)
class AlignedTexts:
    """Normalised texts concatenated in ``data`` and delimited by ``offsets``.

    ``sources`` maps each byte to the start offset of its source character or rule match in the original batch.
    ``source_ends`` holds the end offset of each text's last source character or match.
    """

    data: np.ndarray
    offsets: np.ndarray
    sources: np.ndarray
    source_ends: np.ndarray

    def without(self, positions: np.ndarray) -> "AlignedTexts":
        """Return the texts with the bytes at ``positions`` removed. Positions must be in ascending order."""
        if not len(positions):
            return self
        offsets = self.offsets - np.searchsorted(positions, self.offsets)
        return AlignedTexts(
            np.delete(self.data, positions),
            offsets,
            np.delete(self.sources, positions),
            self.source_ends,
        )


class _SymbolTrie:
    """Trie of symbols exempt from normalisation rules, stored as a transition table indexed by node and byte."""

    def __init__(self, symbols: Sequence[bytes]) -> None:
        prefixes = sorted(
            {symbol[:end] for symbol in symbols for end in range(1, len(symbol) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate([b"", *prefixes])}
        self._steps = np.zeros((len(nodes), 256), np.int32)
        self._is_whole = np.zeros(len(nodes), bool)
        for prefix in prefixes:
            self._steps[nodes[prefix[:-1]], prefix[-1]] = nodes[prefix]
        self._is_whole[[nodes[symbol] for symbol in symbols]] = True

    def longest(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions where a symbol starts and the length of the longest match at each."""
        starts = np.flatnonzero(self._steps[0][data])
        text_ends = offsets[np.searchsorted(offsets, starts, "right")]
        lengths = np.zeros_like(starts)
        active = np.arange(len(starts))
        nodes = np.zeros_like(starts)
        depth = 0
        while len(active):
            nodes = self._steps[nodes, data[starts[active] + depth]]
            depth = depth + 1
            lengths[active[self._is_whole[nodes]]] = depth
            can_advance = (nodes > 0) & (starts[active] + depth < text_ends[active])
            active = active[can_advance]
            nodes = nodes[can_advance]
        return starts[lengths > 0], lengths[lengths > 0]


class CharacterMap:
    """Precompiled normalisation rules, stored as the trie size, its 32-bit units, then null-terminated replacements."""

    def __init__(self, compiled: bytes, symbols: Sequence[bytes] = ()) -> None:
        trie_bytes = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled, "<u4", trie_bytes // 4, 4).astype(np.int64)
        self._labels = units & 0x800000FF
        self._values = units & 0x7FFFFFFF
        self._ends_rule = units & 0x100 != 0
        self._jumps = units >> 10 << ((units & 0x200) >> 6)
        self.replacements = np.frombuffer(compiled, np.uint8, offset=4 + trie_bytes)
        self._terminators = np.flatnonzero(self.replacements == 0)
        self._symbols = _SymbolTrie(symbols) if symbols else None

    def rewrite(self, texts: pa.Array) -> pa.Array:
        """Apply the rules to valid, non-null texts, without any further whitespace handling."""
        data, offsets = flatten_binary_array(texts)
        mapped = _apply_character_map(
            AlignedTexts(data, offsets, np.arange(len(data)), offsets[1:]),
            self,
            data == SPACE_BYTE,
        )
        return to_binary_array(mapped.data, mapped.offsets).cast(pa.string())

    def applied_rules(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the start and length of each span to replace, followed by those of its replacement.

        Replacement offsets index into the concatenation of ``data`` and ``replacements``.
        """
        matches = self._longest_rules(data, offsets)
        if self._symbols:
            matches = np.hstack(
                [np.tile(self._symbols.longest(data, offsets), (2, 1)), matches]
            )
            matches = matches[:, np.unique(matches[0], return_index=True)[1]]
        return matches[:, _select_non_overlapping(matches[0], matches[0] + matches[1])]

    def _longest_rules(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        starts = np.flatnonzero(self._labels[self._jumps[0] ^ data] == data)
        text_ends = offsets[np.searchsorted(offsets, starts, "right")]
        lengths = np.zeros_like(starts)
        values = np.zeros_like(starts)
        active = np.arange(len(starts))
        nodes = np.full(len(starts), self._jumps[0])
        depth = 0
        while len(active):
            byte = data[starts[active] + depth]
            is_match = self._labels[nodes ^ byte] == byte
            depth = depth + 1
            active = active[is_match]
            nodes = (nodes ^ byte)[is_match]
            is_terminal = self._ends_rule[nodes]
            nodes = nodes ^ self._jumps[nodes]
            lengths[active[is_terminal]], values[active[is_terminal]] = (
                depth,
                self._values[nodes[is_terminal]],
            )
            can_advance = starts[active] + depth < text_ends[active]
            active = active[can_advance]
            nodes = nodes[can_advance]
        matched = np.flatnonzero(lengths)
        value_ends = self._terminators[
            np.searchsorted(self._terminators, values[matched])
        ]
        return np.stack(
            [
                starts[matched],
                lengths[matched],
                len(data) + values[matched],
                value_ends - values[matched],
            ]
        )


def _select_non_overlapping(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of non-overlapping spans, selected greedily from left to right using pointer doubling."""
    next_span = np.append(np.searchsorted(starts, ends), len(starts))
    selected = np.ones(len(starts) + 1, bool)
    selected[1:-1] = starts[1:] >= np.maximum.accumulate(ends)[:-1]
    while not selected[next_span[selected]].all():
        selected[next_span[selected]] = True
        next_span = next_span[next_span]
    return selected[:-1]


@dataclass(frozen=True)
class Normaliser:
    """Applies a model's optional character map and whitespace settings, with spaces as word prefixes or suffixes."""

    character_map: CharacterMap | None
    adds_blank: bool
    removes_extra_blanks: bool
    blanks_trail: bool = False

    def normalise(self, texts: pa.Array) -> AlignedTexts:
        """Normalise valid, non-null texts. Spaces are left unescaped, and space markers are converted to spaces."""
        data, offsets = flatten_binary_array(texts)
        aligned = AlignedTexts(data, offsets, _character_starts(data), offsets[1:])
        maps_to_space = data == SPACE_BYTE
        if self.character_map:
            aligned = _apply_character_map(aligned, self.character_map, maps_to_space)
        text_starts = offsets[:-1]
        if self.removes_extra_blanks:
            non_space_positions = np.append(np.flatnonzero(~maps_to_space), len(data))
            aligned = _collapse_spaces(aligned)
            text_starts = non_space_positions[
                np.searchsorted(non_space_positions, text_starts)
            ]
        if self.adds_blank and not self.blanks_trail:
            aligned = _insert_spaces(
                aligned, aligned.offsets[:-1], text_starts, text_starts < offsets[1:]
            )
        aligned = _replace_space_markers(aligned)
        if self.removes_extra_blanks:
            aligned = _strip_trailing_spaces(aligned)
        if self.adds_blank and self.blanks_trail:
            aligned = _insert_spaces(
                aligned,
                aligned.offsets[1:],
                aligned.source_ends,
                text_starts < offsets[1:],
            )
        return aligned


def _character_starts(data: np.ndarray) -> np.ndarray:
    starts = np.arange(len(data), dtype=np.int32)
    continuations = np.flatnonzero(data & 0xC0 == 0x80)
    while len(continuations):
        starts[continuations] -= 1
        continuations = continuations[data[starts[continuations]] & 0xC0 == 0x80]
    return starts


def _apply_character_map(
    texts: AlignedTexts, character_map: CharacterMap, maps_to_space: np.ndarray
) -> AlignedTexts:
    """Apply the rules, updating ``maps_to_space`` in place to flag source bytes that map to a single space."""
    starts, lengths, replacement_starts, replacement_lengths = (
        character_map.applied_rules(texts.data, texts.offsets)
    )
    matched_positions = concat_ranges(starts, lengths)
    buffer = np.append(texts.data, character_map.replacements)
    maps_to_space[matched_positions] = np.repeat(
        (replacement_lengths == 1) & (buffer[replacement_starts] == SPACE_BYTE), lengths
    )
    buffer_starts = np.arange(len(texts.data))
    counts = np.ones(len(texts.data), np.int64)
    counts[matched_positions] = 0
    buffer_starts[starts], counts[starts] = replacement_starts, replacement_lengths
    offsets = lengths_to_offsets(counts)[texts.offsets]
    sources = np.repeat(texts.sources, counts)
    return AlignedTexts(
        buffer[concat_ranges(buffer_starts, counts)],
        offsets,
        sources,
        texts.source_ends,
    )


def _collapse_spaces(texts: AlignedTexts) -> AlignedTexts:
    """Remove leading and repeated spaces, except those inside a single rule's replacement."""
    is_space = texts.data == SPACE_BYTE
    is_extra = np.append(True, is_space)
    is_extra[texts.offsets] = True
    in_replacement = (
        np.maximum.accumulate(np.where(is_space, -1, texts.sources)) == texts.sources
    )
    return texts.without(np.flatnonzero(is_space & is_extra[:-1] & ~in_replacement))


def _insert_spaces(
    texts: AlignedTexts,
    positions: np.ndarray,
    source_offsets: np.ndarray,
    mask: np.ndarray,
) -> AlignedTexts:
    """Insert a space into each text selected by ``mask``, using the given position and source offset."""
    positions = positions[mask]
    data = np.insert(texts.data, positions, SPACE_BYTE)
    sources = np.insert(texts.sources, positions, source_offsets[mask])
    return AlignedTexts(
        data, texts.offsets + lengths_to_offsets(mask), sources, texts.source_ends
    )


def _replace_space_markers(texts: AlignedTexts) -> AlignedTexts:
    markers = np.flatnonzero(texts.data == SPACE_MARKER[0])
    markers = markers[
        (texts.data[markers + 1] == SPACE_MARKER[1])
        & (texts.data[markers + 2] == SPACE_MARKER[2])
    ]
    data = texts.data.copy()
    data[markers] = SPACE_BYTE
    return replace(texts, data=data).without((markers[:, None] + [1, 2]).ravel())


def _strip_trailing_spaces(texts: AlignedTexts) -> AlignedTexts:
    ends = texts.offsets[1:]
    non_space_positions = np.append(-1, np.flatnonzero(texts.data != SPACE_BYTE))
    new_ends = np.maximum(
        non_space_positions[np.searchsorted(non_space_positions, ends) - 1] + 1,
        texts.offsets[:-1],
    )
    source_ends = np.where(
        new_ends < ends, np.append(texts.sources, 0)[new_ends], texts.source_ends
    )
    return replace(texts, source_ends=source_ends).without(
        concat_ranges(new_ends, ends - new_ends)
    )
