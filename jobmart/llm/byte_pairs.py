"""Batch text encoding with a `tokenizers` file, using a word cache to avoid repeated tokenization."""

import json
import os
from itertools import chain
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from jobmart.llm.arrays import (
    byte_mask,
    as_bytes,
    lengths_to_offsets,
    unflatten,
    flatten,
)

# Leading bytes that cannot start a whitespace character in UTF-8.
_NON_WHITESPACE_BYTES = bytes(range(0x21, 0x100)).translate(None, b"\xc2\xe1\xe2\xe3")

# Recent words are cached in a 64 MiB hash table. Each row holds a word's bytes, then its token ids, both padded with -1.
_SLOT_BITS = 20
_WORD_COLUMNS, _ID_COLUMNS = 6, 10
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xD1342543DE82EF95, 0xC2B2AE3D27D4EB4F], np.uint64
)

_WORDS_PER_TEXT = 64
_TEXTS_PER_CALL = 256


class Encoder:
    """Produces the same ids as tokenizing whole texts, without adding special tokens, truncating or padding.

    A byte-level tokenizer never merges across the boundaries set by its pre-tokenizer regex. For such
    tokenizers, texts are pre-split at a subset of those boundaries and only uncached words are tokenized.
    """

    def __init__(self, tokenizer_json: bytes) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._is_byte_level = _is_plain_byte_level(json.loads(tokenizer_json))
        self._recent = np.full(
            (2**_SLOT_BITS, _WORD_COLUMNS + _ID_COLUMNS), -1, np.int32
        )

        added_tokens = {
            token_id: token.content.encode()
            for token_id, token in self._tokenizer.get_added_tokens_decoder().items()
        }
        id_to_token = {
            token_id: token for token, token_id in self._tokenizer.get_vocab().items()
        } | added_tokens
        self.largest_id = max(id_to_token)
        self._token_bytes = np.array(
            [
                len(id_to_token.get(token_id, ""))
                for token_id in range(self.largest_id + 1)
            ]
        )
        # Added tokens are extracted before the regex is applied, so no split may depend on their bytes.
        self._word_openers = _NON_WHITESPACE_BYTES.translate(
            None, b"".join(token[:1] for token in added_tokens.values())
        )
        self._marks = punctuation.encode().translate(
            None, b"".join(added_tokens.values())
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return (ids, offsets) for a batch of valid UTF-8 texts. A null text has no ids."""
        if not self._is_byte_level:
            return self._tokenize(as_bytes(texts))
        data, text_offsets = flatten(as_bytes(texts))
        can_start_word = np.append(byte_mask(data, self._word_openers), False)
        can_start_word[text_offsets] = False
        # Split off the last whitespace before a word: a space prefixes the word, a newline is its own segment.
        is_split = np.append(can_start_word[1:] & byte_mask(data, b" \n"), False)
        is_split[1:] |= can_start_word[1:] & (data == ord("\n"))
        punct_indices = np.flatnonzero(byte_mask(data[1:], self._marks)) + 1
        is_split[
            punct_indices[byte_mask(data[punct_indices - 1], ascii_letters.encode())]
        ] = is_split[text_offsets] = True

        split_offsets = np.flatnonzero(is_split)
        words = unflatten(data, split_offsets).dictionary_encode()
        ids, word_offsets = flatten(
            self._packed_ids(words.dictionary).take(words.indices)
        )
        return (
            ids.view(np.int32),
            word_offsets[np.searchsorted(split_offsets, text_offsets)] // 4,
        )

    def _packed_ids(self, words: pa.Array) -> pa.Array:
        """Return each distinct word's token ids as packed int32 bytes, reading and updating the cache."""
        data, offsets = flatten(words)
        cache_keys = _pad_sequences(
            data.view(np.int8), offsets, 4 * _WORD_COLUMNS
        ).view(np.int32)
        key_fits = np.diff(offsets) <= 4 * _WORD_COLUMNS
        slots = (cache_keys.view(np.uint64) @ _HASH_MULTIPLIERS) >> (64 - _SLOT_BITS)
        cache_rows = self._recent.take(slots.view(np.int64), axis=0)
        is_hit = key_fits & (cache_rows[:, :_WORD_COLUMNS] == cache_keys).all(axis=1)

        misses = np.flatnonzero(~is_hit)
        ids, id_offsets = self._tokenize_words(words.take(misses))
        is_cacheable = key_fits[misses] & (np.diff(id_offsets) <= _ID_COLUMNS)
        self._recent[slots[misses][is_cacheable]] = np.hstack(
            [cache_keys[misses], _pad_sequences(ids, id_offsets, _ID_COLUMNS)]
        )[is_cacheable]

        cached_ids = cache_rows[is_hit, _WORD_COLUMNS:]
        counts = np.concatenate([np.diff(id_offsets), (cached_ids >= 0).sum(axis=1)])
        packed = unflatten(
            np.concatenate([ids, cached_ids[cached_ids >= 0]]),
            4 * lengths_to_offsets(counts),
        )
        return packed.take(
            np.where(is_hit, len(misses) + np.cumsum(is_hit), np.cumsum(~is_hit)) - 1
        )

    def _tokenize_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like `_tokenize`, but concatenate words that the regex will split again, which halves the cost."""
        data, offsets = flatten(words)
        starts = offsets[:-1]
        second_bytes = data.take(offsets[:-1] + 1, mode="clip")
        can_append = (
            (data[starts] == ord(" "))
            & (np.diff(offsets) > 1)
            & byte_mask(second_bytes, self._word_openers)
        )
        can_append[::_WORDS_PER_TEXT] = False
        ids, _ = self._tokenize(
            unflatten(data, np.append(starts[~can_append], len(data)))
        )
        return ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)

    def _tokenize(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = []
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts[start : start + _TEXTS_PER_CALL].view(pa.string()).to_pylist()
            ids += (
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            )
        return np.fromiter(chain.from_iterable(ids), np.int32), lengths_to_offsets(
            list(map(len, ids))
        )


def _pad_sequences(values: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Convert a ragged array to rows of `width` elements, truncating or padding with -1."""
    rows = sliding_window_view(np.pad(values, (0, width)), width)[offsets[:-1]]
    return rows | -np.triu(np.ones((width + 1, width), values.dtype)).take(
        np.diff(offsets), axis=0, mode="clip"
    )


def _is_plain_byte_level(config: dict) -> bool:
    """Check that a tokenizer applies the byte-level regex to unmodified text and encodes every byte exactly once."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    uses_regex = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    changes_text = config.get("normalizer") or pre_tokenizer.get("add_prefix_space")
    changes_words = any(
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    )
    is_context_sensitive = any(
        token["lstrip"] or token["rstrip"] or token["single_word"]
        for token in added_tokens
    )
    has_whitespace = any(
        token["content"].split() != [token["content"]] for token in added_tokens
    )
    if (
        not uses_regex
        or changes_text
        or changes_words
        or is_context_sensitive
        or has_whitespace
    ):
        return False
    return all(byte in model["vocab"] for byte in ByteLevel.alphabet())
