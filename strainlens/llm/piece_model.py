"""Executor-side SentencePiece model that encodes texts to ids with source byte spans and decodes ids to texts."""

import re
from collections.abc import Iterator
from enum import IntEnum
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from strainlens.llm.arrays import (
    to_binary_array,
    flatten_binary_array,
    lengths_to_offsets,
    concat_ranges,
)
from strainlens.llm.normalising import (
    SPACE_BYTE,
    SPACE_MARKER,
    CharacterMap,
    Normaliser,
)
from strainlens.llm.tokenizing import FragmentCache

# Protobuf field numbers for ModelProto, SentencePiece, TrainerSpec and NormalizerSpec, respectively.
_PIECE, _TRAINING, _NORMALISATION, _DENORMALISATION = 1, 2, 3, 5
_SPELLING, _KIND = 1, 3
_ALGORITHM, _BLANKS_TRAIL, _UNKNOWN_TEXT = 3, 24, 44
_CHARACTER_MAP, _ADDED_BLANK, _NO_EXTRA_BLANKS, _BLANKS_AS_SIGNS = 2, 3, 4, 5

_UNIGRAM, _BYTE_PAIRS = 1, 2

# Appending these bytes to a serialised model overrides its settings and disables normalisation.
_NO_NORMALISATION = bytes(
    [
        _NORMALISATION << 3 | 2,
        6,
        _CHARACTER_MAP << 3 | 2,
        0,
        _ADDED_BLANK << 3,
        0,
        _NO_EXTRA_BLANKS << 3,
        0,
    ]
)
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


class _PieceType(IntEnum):
    NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)


class Pieces(NamedTuple):
    """Flattened pieces for a batch of texts. Spans are byte offsets relative to the start of each text."""

    offsets: np.ndarray
    ids: np.ndarray
    begins: np.ndarray
    ends: np.ndarray


class PieceModel:
    """Normalises, aligns and decodes whole batches; the library only tokenizes each distinct normalised word once."""

    def __init__(self, model_file: bytes) -> None:
        fields = list(_fields(model_file))
        trainer_spec, normaliser_spec, denormaliser_spec = (
            dict(
                _fields(
                    b"".join(
                        value
                        for field_number, value in fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (_TRAINING, _NORMALISATION, _DENORMALISATION)
        )
        pieces = [
            dict(_fields(value))
            for field_number, value in fields
            if field_number == _PIECE
        ]
        vocab = [piece[_SPELLING].replace(SPACE_MARKER, b" ") for piece in pieces]
        piece_types = np.array(
            [piece.get(_KIND, _PieceType.NORMAL) for piece in pieces]
        )
        symbols = [
            piece[_SPELLING]
            for piece in pieces
            if piece.get(_KIND) == _PieceType.USER_DEFINED
        ]
        rules = normaliser_spec.get(_CHARACTER_MAP)
        decoding_rules = denormaliser_spec.get(_CHARACTER_MAP)
        _reject_unsupported_features(
            no_piece_for_a_blank=b" " not in vocab
            or not normaliser_spec.get(_BLANKS_AS_SIGNS, True),
            settings_for_blanks_in_decoding=decoding_rules
            and any(
                denormaliser_spec.get(setting, True)
                for setting in (_ADDED_BLANK, _NO_EXTRA_BLANKS, _BLANKS_AS_SIGNS)
            ),
        )
        self.normaliser = Normaliser(
            CharacterMap(rules, symbols) if rules else None,
            bool(normaliser_spec.get(_ADDED_BLANK, True)),
            bool(normaliser_spec.get(_NO_EXTRA_BLANKS, True)),
            bool(trainer_spec.get(_BLANKS_TRAIL)),
        )
        self._decoding_map = CharacterMap(decoding_rules) if decoding_rules else None
        self._cutter = SentencePieceProcessor(
            model_proto=model_file + _NO_NORMALISATION
        )
        self._memory = FragmentCache()
        strip = bytes.rstrip if self.normaliser.blanks_trail else bytes.lstrip
        has_multiword_pieces = any(b" " in strip(token, b" ") for token in vocab)
        self._cuts_words_alone = (
            trainer_spec.get(_ALGORITHM, _UNIGRAM) == _BYTE_PAIRS
            and not has_multiword_pieces
        )
        self._learn_surfaces(
            vocab,
            piece_types,
            trainer_spec.get(_UNKNOWN_TEXT, " \N{DOUBLE QUESTION MARK} ".encode()),
        )

    def _learn_surfaces(
        self, vocab: list[bytes], piece_types: np.ndarray, unk_surface: bytes
    ) -> None:
        """Build the decoding table: each id's surface form, then its start-of-document form with a space stripped."""
        special_surfaces = {_PieceType.CONTROL: b"", _PieceType.UNKNOWN: unk_surface}
        surfaces = [
            (
                bytes.fromhex(token[3:-1].decode())
                if piece_type == _PieceType.BYTE
                else special_surfaces.get(piece_type, token)
            )
            for token, piece_type in zip(vocab, piece_types.tolist(), strict=True)
        ]
        strip_leading_space = (
            self.normaliser.adds_blank or self.normaliser.removes_extra_blanks
        )
        strip_mask = strip_leading_space & ~np.isin(
            piece_types, [_PieceType.BYTE, _PieceType.UNKNOWN]
        )
        initial_surfaces = [
            text.removeprefix(b" ") if strip else text
            for text, strip in zip(surfaces, strip_mask, strict=True)
        ]
        self._surfaces, self._widths = pa.array(
            surfaces + initial_surfaces, pa.binary()
        ), np.fromiter(map(len, surfaces), np.int32)
        self._opens_text = np.fromiter(
            map(
                bool,
                initial_surfaces if self.normaliser.removes_extra_blanks else surfaces,
            ),
            bool,
        )

    def encode(self, texts: pa.Array) -> Pieces:
        """Encode valid, non-null texts."""
        aligned = self.normaliser.normalise(texts)
        text_starts = flatten_binary_array(texts)[1][:-1]
        is_boundary = np.zeros(len(aligned.data) + 1, bool)
        if self._cuts_words_alone:
            can_start_word = (
                aligned.data != SPACE_BYTE
                if self.normaliser.blanks_trail
                else aligned.data == SPACE_BYTE
            )
            is_boundary[1:-1] = can_start_word[1:] > can_start_word[:-1]
        is_boundary[aligned.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(aligned.data, boundaries).dictionary_encode()
        tokenized_words = self._memory.results_for(words.dictionary, self._cut).take(
            words.indices
        )
        pairs, word_offsets = flatten_binary_array(tokenized_words, np.int32)
        ids, lengths = pairs.reshape(-1, 2).T.copy()
        offsets = word_offsets[np.searchsorted(boundaries, aligned.offsets)] // 2
        counts = np.diff(offsets)
        begins = aligned.sources[lengths_to_offsets(lengths)[:-1]] - np.repeat(
            text_starts.astype(np.int32), counts
        )
        ends = np.roll(begins, -1)
        ends[offsets[1:][counts > 0] - 1] = (aligned.source_ends - text_starts)[
            counts > 0
        ]
        return Pieces(offsets, ids, begins, ends)

    def _cut(self, words: list[str]) -> pa.Array:
        """Tokenize each word, returning the id and normalised byte length of every piece."""
        id_lists = self._cutter.encode(words, num_threads=1) if words else []
        offsets = lengths_to_offsets(np.fromiter(map(len, id_lists), np.int64))
        ids = np.fromiter(chain.from_iterable(id_lists), np.int32)
        lengths = self._widths[ids]
        unk_positions = np.flatnonzero(ids == self._cutter.unk_id())
        for word_index in np.unique(
            np.searchsorted(offsets, unk_positions, "right") - 1
        ):
            pieces = (
                piece.encode()
                for piece in self._cutter.encode(words[word_index], out_type=str)
            )
            lengths[offsets[word_index] : offsets[word_index + 1]] = [
                len(piece.replace(SPACE_MARKER, b" ")) for piece in pieces
            ]
        return to_binary_array(np.column_stack([ids, lengths]).ravel(), 2 * offsets)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each row of ids to text. Out-of-vocabulary ids map to the unknown piece."""
        vocab_size = len(self._widths)
        surface_ids = np.where(
            (ids >= 0) & (ids < vocab_size), ids, self._cutter.unk_id()
        )
        content_positions = np.append(
            np.flatnonzero(self._opens_text[surface_ids]), len(surface_ids)
        )
        prefix_ends = np.minimum(
            content_positions[np.searchsorted(content_positions, offsets[:-1])] + 1,
            offsets[1:],
        )
        surface_ids[
            concat_ranges(offsets[:-1], prefix_ends - offsets[:-1])
        ] += vocab_size
        data, byte_offsets = flatten_binary_array(self._surfaces.take(surface_ids))
        texts = _decode_utf8_lossy(to_binary_array(data, byte_offsets[offsets]))
        return self._decoding_map.rewrite(texts) if self._decoding_map else texts


def _decode_utf8_lossy(binaries: pa.Array) -> pa.Array:
    try:
        return binaries.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (
            text.decode(errors="surrogateescape") for text in binaries.to_pylist()
        )
        return pa.array(
            [_ESCAPED_BYTE.sub("\N{REPLACEMENT CHARACTER}", text) for text in escaped],
            pa.string(),
        )


def _reject_unsupported_features(**features: object) -> None:
    if unsupported := [
        name.replace("_", " ") for name, is_present in features.items() if is_present
    ]:
        raise ValueError(
            f"Unsupported SentencePiece model: it has {', '.join(unsupported)}"
        )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a serialised protobuf message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while True:
            value, shift, pos = (
                value | (message[pos] & 0x7F) << shift,
                shift + 7,
                pos + 1,
            )
            if message[pos - 1] < 0x80:
                return value

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            pos += size
            yield field_number, message[pos - size : pos]
