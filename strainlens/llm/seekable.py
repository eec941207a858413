"""Token ids in Zstandard's seekable format: independent frames, then a table of their sizes and checksums.

A file contains the document frames, a skippable frame holding the document index, and the seek table.
No frame spans two documents. Any zstd tool can decompress a whole file to raw little-endian token ids.
"""

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from strainlens.llm.arrays import lengths_to_offsets

FRAME_TOKENS = 1 << 16

# Magic numbers and checksum flag of the seekable format, plus a skippable-frame magic number for the document index.
_SEEK_TABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_DOCUMENTS_MAGIC = 0x184D2A50

# Struct formats: (magic, size), (frames, flags, magic) and (checksum, bytes per id).
_SKIPPABLE_HEADER = "<II"
_FOOTER = "<IBI"
_LIST_HEADER = "<IB"
_FRAME_ENTRY_DTYPE = np.dtype(
    [("stored_bytes", "<u4"), ("content_bytes", "<u4"), ("checksum", "<u4")]
)
_DOCUMENT_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("frames", "<u4")])


class CorruptTokenFileError(ValueError):
    """Raised when a token file is truncated or fails checksum validation."""


def _checksum(content: bytes, seed: int = 0) -> int:
    return xxhash.xxh64_intdigest(content, seed) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(_SKIPPABLE_HEADER, magic, len(content)) + content


class TokenFileWriter:
    """Appends documents to a stream, using ``id_bytes`` (2 or 4) bytes per token id."""

    def __init__(self, stream: BinaryIO, id_bytes: int) -> None:
        self._stream = stream
        self._id_type = np.dtype(f"<u{id_bytes}")
        self._compressor = zstandard.ZstdCompressor(level=1)
        self._frames: list[tuple[int, int, int]] = []
        self._documents: list[tuple[int, int]] = []

    def add(self, doc_id: int, token_ids: np.ndarray) -> None:
        """Write one document's frames."""
        starts = range(0, len(token_ids), FRAME_TOKENS)
        for start in starts:
            content = (
                token_ids[start : start + FRAME_TOKENS].astype(self._id_type).tobytes()
            )
            self._write_frame(self._compressor.compress(content), content)
        self._documents.append((doc_id, len(starts)))

    def finish(self) -> None:
        """Write the document index and the seek table."""
        doc_index = np.array(self._documents, _DOCUMENT_ENTRY_DTYPE).tobytes()
        id_bytes = self._id_type.itemsize
        header = struct.pack(_LIST_HEADER, _checksum(doc_index, id_bytes), id_bytes)
        self._write_frame(_build_skippable_frame(_DOCUMENTS_MAGIC, header + doc_index))
        footer = struct.pack(
            _FOOTER, len(self._frames), _HAS_CHECKSUMS, _SEEKABLE_MAGIC
        )
        self._stream.write(
            _build_skippable_frame(
                _SEEK_TABLE_MAGIC,
                np.array(self._frames, _FRAME_ENTRY_DTYPE).tobytes() + footer,
            )
        )

    def _write_frame(self, frame: bytes, content: bytes = b"") -> None:
        self._stream.write(frame)
        self._frames.append((len(frame), len(content), _checksum(content)))


class TokenFileReader:
    """Loads the seek table and document index from the end of a seekable stream, then reads frames on demand."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        footer_start = stream.seek(0, 2) - struct.calcsize(_FOOTER)
        num_frames, flags, magic = struct.unpack(
            _FOOTER, self._read(footer_start, struct.calcsize(_FOOTER))
        )
        if (flags, magic) != (_HAS_CHECKSUMS, _SEEKABLE_MAGIC):
            raise CorruptTokenFileError(
                "The file does not end in a seek table with checksums"
            )
        table_bytes = num_frames * _FRAME_ENTRY_DTYPE.itemsize
        self._frames = np.frombuffer(
            self._read(footer_start - table_bytes, table_bytes), _FRAME_ENTRY_DTYPE
        )
        self._frame_starts = lengths_to_offsets(self._frames["stored_bytes"])
        index_payload = self._stored(num_frames - 1)[
            struct.calcsize(_SKIPPABLE_HEADER) :
        ]
        checksum, id_bytes = struct.unpack_from(_LIST_HEADER, index_payload)
        doc_index = index_payload[struct.calcsize(_LIST_HEADER) :]
        if checksum != _checksum(doc_index, id_bytes):
            raise CorruptTokenFileError(
                "The list of documents does not match its checksum"
            )
        documents = np.frombuffer(doc_index, _DOCUMENT_ENTRY_DTYPE)
        self.doc_ids: np.ndarray = documents["doc_id"]
        self._id_type = np.dtype(f"<u{id_bytes}")
        self._first_frames = lengths_to_offsets(documents["frames"])
        self.token_offsets: np.ndarray = (
            lengths_to_offsets(self._frames["content_bytes"])[self._first_frames]
            // id_bytes
        )

    def ids_at(self, index: int) -> np.ndarray:
        """Return the token ids of the document at ``index`` in ``doc_ids``."""
        frame_indices = range(self._first_frames[index], self._first_frames[index + 1])
        return np.frombuffer(b"".join(map(self._content, frame_indices)), self._id_type)

    def _content(self, frame_index: int) -> bytes:
        try:
            content = self._decompressor.decompress(self._stored(frame_index))
        except zstandard.ZstdError as error:
            raise CorruptTokenFileError(
                f"Frame {frame_index} cannot be decompressed"
            ) from error
        if _checksum(content) != self._frames["checksum"][frame_index]:
            raise CorruptTokenFileError(
                f"Frame {frame_index} does not match its checksum"
            )
        return content

    def _stored(self, frame_index: int) -> bytes:
        return self._read(
            int(self._frame_starts[frame_index]),
            int(self._frames["stored_bytes"][frame_index]),
        )

    def _read(self, start: int, size: int) -> bytes:
        if start < 0:
            raise CorruptTokenFileError("The file is shorter than its tables")
        self._stream.seek(start)
        return self._stream.read(size)
