"""Flat array utilities for blocks of text. Item i of a ragged array spans offsets `[i]` to `[i + 1]`."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\v\f\r"


def as_bytes(texts: pa.Array, before: bytes = b"", after: bytes = b"") -> pa.Array:
    """Convert each text to UTF-8 bytes with an optional prefix and suffix. Nulls are treated as empty."""
    content = texts.cast(pa.binary()).fill_null(b"")
    return (
        pc.binary_join_element_wise(before, content, after, b"")
        if before or after
        else content
    )


def flatten(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the (bytes, offsets) of a binary array. The array must not contain nulls."""
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(strings) + 1, 4 * strings.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. This is the inverse of `flatten`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to ragged array offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent item's index for each element of a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_struct_list_array(
    offsets: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.ListArray:
    """Combine ragged arrays that share offsets into an Arrow list array of structs."""
    return to_list_array(offsets, pa.record_batch(fields).to_struct_array())


def byte_mask(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in `data` that appear in `byte_values`."""
    lookup_table = np.zeros(256, bool)
    lookup_table[list(byte_values)] = True
    return np.frombuffer(data.tobytes().translate(lookup_table.tobytes()), bool)


@dataclass(frozen=True)
class Words:
    """A block of texts tokenized into words.

    `data` holds the newline-terminated texts at the byte offsets in `text_bounds`. Word i is
    `data[starts[i]:ends[i]]`, and `bounds` holds each text's offset into the word arrays.
    """

    data: np.ndarray
    text_bounds: np.ndarray
    in_word: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> "Words":
        """Split texts into words on the bytes in `separators`. A null text has no words."""
        data, text_bounds = flatten(as_bytes(texts, after=b"\n"))
        in_word = ~byte_mask(data, separators)
        starts, ends = (
            np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
        )
        return cls(
            data,
            text_bounds,
            in_word,
            starts,
            ends,
            np.searchsorted(starts, text_bounds),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def dictionary(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words and return (distinct words, indices)."""
        encoded = unflatten(
            self.data[self.in_word], lengths_to_offsets(self.ends - self.starts)
        ).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of `length` words that fits within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))

    def count_bytes(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by `mask` in each text."""
        return np.add.reduceat(mask, self.text_bounds[:-1], dtype=np.int64)


def window_coverage_mask(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Return a mask of `size` positions, true where a window of `length` covers them. `starts` may be negative."""
    window_ends = np.zeros(size, np.int64)
    np.maximum.at(window_ends, np.maximum(starts, 0), starts + length)
    return np.maximum.accumulate(window_ends) > np.arange(size)
