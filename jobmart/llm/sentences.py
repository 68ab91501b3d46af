"""Sentence splitting and hashed bag-of-words features for each sentence."""

from dataclasses import dataclass
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from jobmart.llm.arrays import (
    WHITE_SPACE,
    Words,
    byte_mask,
    as_bytes,
    flatten,
    parent_indices,
)

FEATURE_BITS = 22

# Feature 0 is padding for prefixes longer than the word, and is never assigned a weight.
NO_FEATURE = 0

# Byte prefixes approximate stemming, so inflected forms of a word share learned weights.
_PREFIX_BYTES = range(4, 13)

_SEPARATORS = bytes(range(128)).translate(None, (ascii_letters + digits).encode())
# Non-ASCII punctuation and whitespace to trim from both ends of a word.
_UNICODE_SEPARATORS = "\u00a0¡«»¿–—‘’‚“”„…‹›"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Sentences:
    """The sentences in a block of texts. A sentence ends at a line end, or at '.', '!' or '?' before whitespace.

    `bounds` holds each text's sentence offsets, and `starts` and `ends` are byte offsets within the text.
    `word_bounds` holds each sentence's offsets into `words`, and `features[word]` holds a word's feature ids.
    """

    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    word_bounds: np.ndarray
    words: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Sentences":
        """Split valid UTF-8 texts into sentences, skipping spans with no letters or digits."""
        words = Words.of(texts, _SEPARATORS)
        is_boundary = words.data == ord("\n")
        is_boundary[1:] |= byte_mask(words.data[:-1], b".!?") & byte_mask(
            words.data[1:], WHITE_SPACE
        )
        boundaries = np.flatnonzero(is_boundary)
        words_before = np.searchsorted(words.starts, boundaries)
        has_words = np.diff(words_before, prepend=0) > 0
        word_bounds = np.concatenate([[0], words_before[has_words]])
        starts = words.starts[word_bounds[:-1]]
        ends = boundaries[has_words]
        sentence_bounds = np.searchsorted(starts, words.text_bounds)
        text_starts = np.repeat(words.text_bounds[:-1], np.diff(sentence_bounds))
        vocabulary, word_ids = words.dictionary()
        return cls(
            sentence_bounds,
            starts - text_starts,
            ends - text_starts,
            word_bounds,
            word_ids,
            _hash_features(vocabulary),
        )

    def totals(self, weights: np.ndarray) -> np.ndarray:
        """Sum the feature weights of each sentence."""
        return np.add.reduceat(
            weights[self.features].sum(axis=1, dtype=float)[self.words],
            self.word_bounds[:-1],
        )

    def spread(self, values: np.ndarray, feature_totals: np.ndarray) -> None:
        """Scatter-add each sentence's value into `feature_totals`. This is the transpose of `totals`."""
        self._add(
            np.bincount(
                self.words,
                np.repeat(values, np.diff(self.word_bounds)),
                len(self.features),
            ),
            feature_totals,
        )

    def count_texts(
        self,
        sentence_mask: np.ndarray,
        selected_counts: np.ndarray,
        total_counts: np.ndarray,
    ) -> None:
        """Increment `total_counts` for the features of each text's distinct words.

        Also increment `selected_counts` if the word first occurs in a sentence selected by `sentence_mask`.
        """
        sentence_ids = parent_indices(self.word_bounds)
        _, first_indices = np.unique(
            parent_indices(self.bounds)[sentence_ids] * len(self.features) + self.words,
            return_index=True,
        )
        self._add(
            np.bincount(
                self.words[first_indices],
                sentence_mask[sentence_ids[first_indices]],
                len(self.features),
            ),
            selected_counts,
        )
        self._add(
            np.bincount(self.words[first_indices], minlength=len(self.features)),
            total_counts,
        )

    def occurrences(self, feature_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (sentence, feature) indices for every occurrence of a feature selected by `feature_mask`."""
        is_selected = feature_mask[self.features]
        positions = np.flatnonzero(is_selected.any(axis=1)[self.words])
        row, column = np.nonzero(is_selected[self.words[positions]])
        sentence_ids = np.searchsorted(self.word_bounds, positions, side="right") - 1
        return sentence_ids[row], self.features[self.words[positions[row]], column]

    def _add(self, word_values: np.ndarray, feature_totals: np.ndarray) -> None:
        np.add.at(
            feature_totals,
            self.features.ravel(),
            np.repeat(word_values.astype(feature_totals.dtype), self.features.shape[1]),
        )


def _hash_features(words: pa.Array) -> np.ndarray:
    normalized = as_bytes(
        pc.utf8_lower(pc.utf8_trim(words.view(pa.string()), _UNICODE_SEPARATORS)),
        after=b" ",
    )
    data, bounds = flatten(normalized)
    starts, lengths = bounds[:-1], np.diff(bounds) - 1
    hashes = [
        np.fromiter(
            map(xxh3_64_intdigest, normalized.to_numpy(zero_copy_only=False)),
            np.uint64,
            len(normalized),
        )
    ]
    prefix_hash = np.ones(len(normalized), np.uint64)
    for prefix_length in range(1, _PREFIX_BYTES.stop):
        prefix_hash = (
            prefix_hash
            ^ (prefix_hash >> 29)
            ^ data.take(starts + prefix_length - 1, mode="clip")
        ) * _HASH_MULTIPLIER
        if prefix_length in _PREFIX_BYTES:
            hashes.append(prefix_hash * (lengths >= prefix_length))
    return np.stack(
        [(column >> (64 - FEATURE_BITS)).astype(np.int32) for column in hashes], axis=1
    )
