"""Token id file format with random access by document.

Files follow the Zstandard seekable format, so `zstd -d` yields the raw stream of token ids. All numbers
are little-endian.

    one zstd frame per document   token ids as 2- or 4-byte unsigned integers
    catalogue (skippable frame)   token id width, number of leading documents with a null doc_id,
                                  and every document's 8-byte id in ascending order
    seek table (skippable frame)  compressed size, decompressed size and low 32 bits of the content's
                                  XXH64 for each frame above, followed by the footer
"""

import io
import struct
from typing import BinaryIO

import numpy as np
import zstandard
from xxhash import xxh64_intdigest

from jobmart.llm.arrays import lengths_to_offsets

_CATALOGUE_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80

_SKIPPABLE_HEADER = struct.Struct("<II")
_CATALOGUE = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")
_SEEK_ENTRY_DTYPE = np.dtype(
    [("compressed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")]
)


class DamagedFileError(ValueError):
    """Raised when a token file or one of its frames is corrupt."""


class TokenFileWriter:
    """Writes tokenized documents to a stream. Documents must be added in ascending id order, nulls first."""

    def __init__(
        self, stream: BinaryIO, max_token_id: int, compression_level: int = 3
    ) -> None:
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(compression_level)
        self._type = np.dtype("<u2" if max_token_id < 2**16 else "<u4")
        self._entries: list[tuple[int, int, int]] = []
        self.doc_ids: list[int | None] = []
        self.n_tokens = 0

    def add(self, doc_id: int | None, tokens: np.ndarray) -> None:
        """Append one document as a separate frame."""
        content = tokens.astype(self._type).tobytes()
        self._write(self._compressor.compress(content), content)
        self.doc_ids.append(doc_id)
        self.n_tokens += len(tokens)

    def finish(self) -> None:
        """Append the document ids and the seek table."""
        id_bytes = np.array([doc_id or 0 for doc_id in self.doc_ids], "<i8").tobytes()
        catalogue = (
            _CATALOGUE.pack(self._type.itemsize, self.doc_ids.count(None)) + id_bytes
        )
        self._write(
            _SKIPPABLE_HEADER.pack(_CATALOGUE_MAGIC, len(catalogue)) + catalogue, b""
        )
        footer = _FOOTER.pack(len(self._entries), _CHECKSUM_FLAG, _FOOTER_MAGIC)
        seek_table = np.array(self._entries, _SEEK_ENTRY_DTYPE).tobytes() + footer
        self._stream.write(
            _SKIPPABLE_HEADER.pack(_SEEK_TABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _write(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._entries.append((len(frame), len(content), _checksum(content)))


class TokenFile:
    """Reads a token file from any seekable stream. Only the trailing metadata is read on open.

    Documents are indexed by frame. `starts[frame]` is the document's token offset within this file.
    """

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        file_size = stream.seek(0, io.SEEK_END)
        n_frames, flags, magic = _FOOTER.unpack(
            self._read(file_size - _FOOTER.size, _FOOTER.size)
        )
        if (flags, magic) != (_CHECKSUM_FLAG, _FOOTER_MAGIC) or not n_frames:
            raise DamagedFileError("The file does not end in a seek table.")
        table_start = file_size - _FOOTER.size - n_frames * _SEEK_ENTRY_DTYPE.itemsize
        self._entries = np.frombuffer(
            self._read(table_start, n_frames * _SEEK_ENTRY_DTYPE.itemsize),
            _SEEK_ENTRY_DTYPE,
        )
        self._offsets = lengths_to_offsets(self._entries["compressed"]).tolist()
        if self._offsets[-1] + _SKIPPABLE_HEADER.size != table_start:
            raise DamagedFileError(
                "The seek table does not add up to the size of the file."
            )

        catalogue = self._frame(n_frames - 1)[_SKIPPABLE_HEADER.size :]
        token_width, self._unnamed = _CATALOGUE.unpack_from(catalogue)
        self._type = np.dtype(f"<u{token_width}")
        self._ids = np.frombuffer(catalogue[_CATALOGUE.size :], "<i8")
        self.starts = lengths_to_offsets(self._entries["plain"][:-1] // token_width)

    def __len__(self) -> int:
        return len(self._ids)

    def doc_id(self, frame: int) -> int | None:
        """Return the id of the document in `frame`, or None if its id is null."""
        return int(self._ids[frame]) if frame >= self._unnamed else None

    def frames_of(self, doc_id: int) -> range:
        """Return the frame indices of the documents with this id."""
        non_null_ids = self._ids[self._unnamed :]
        return range(
            *(
                self._unnamed + np.searchsorted(non_null_ids, doc_id, side)
                for side in ("left", "right")
            )
        )

    def tokens(self, frame: int) -> np.ndarray:
        """Read, decompress and verify a single frame without reading any others."""
        try:
            content = self._decompressor.decompress(self._frame(frame))
        except zstandard.ZstdError as error:
            raise DamagedFileError(f"Frame {frame} cannot be decompressed.") from error
        if (len(content), _checksum(content)) != self._entries[frame].item()[1:]:
            raise DamagedFileError(f"Frame {frame} does not match its checksum.")
        return np.frombuffer(content, self._type)

    def _frame(self, frame: int) -> bytes:
        return self._read(
            self._offsets[frame], self._offsets[frame + 1] - self._offsets[frame]
        )

    def _read(self, offset: int, size: int) -> bytes:
        if offset < 0:
            raise DamagedFileError("The file is too short for its seek table.")
        self._stream.seek(offset)
        return self._stream.read(size)


def _checksum(content: bytes) -> int:
    return xxh64_intdigest(content) & 0xFFFFFFFF
