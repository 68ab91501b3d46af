"""Language identification by mean-pooling a recurrent network's per-byte predictions over each text."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, octet_length, substring, when

from jobmart.llm.arrays import (
    as_bytes,
    lengths_to_offsets,
    flatten,
    parent_indices,
    concat_ranges,
    to_struct_list_array,
)
from jobmart.llm.batches import Columns, with_computed_columns
from jobmart.llm.descent import Adam
from jobmart.llm.gru import PADDING, ByteTagger
from jobmart.llm.sampling import sample_by_label, uniform

UNDETERMINED = "und"

LANGUAGE_SCHEMA = """
    lang_pred string, score double, probabilities array<struct<lang: string, probability: double>>,
    spans array<struct<start: bigint, end: bigint, lang: string>>
"""

# Texts are split into consecutive windows, so one long text batches as efficiently as many short ones.
WINDOW_BYTES = 128
_INFERENCE_BATCH_SIZE = 512

_EXCERPT_BYTES = 1024
_TRAINING_BATCH_SIZE = 64
_TRAINING_WINDOW_BYTES = 64
_LEARNING_RATE = 0.03


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language of each of its classes."""

    languages: tuple[str, ...]
    network: ByteTagger

    @classmethod
    def fit(
        cls, docs: DataFrame, max_rows: int = 8000, units: int = 16, steps: int = 300
    ) -> "LanguageModel":
        """Train on `docs` (text, lang), skipping rows with a null language or no letters.

        Training samples at most `max_rows` documents, balanced across languages, and takes a random
        1 KiB excerpt from each. `units` is the hidden size per direction. The result is deterministic
        regardless of partitioning. With no training data, the model always predicts 'und'.
        """
        max_start = greatest(octet_length("text") - _EXCERPT_BYTES, lit(0))
        excerpt = substring(
            col("text").cast("binary"),
            (uniform("text") * max_start).cast("int") + 1,
            _EXCERPT_BYTES,
        )
        examples = docs.where(_has_letter()).select(
            excerpt.alias("text"), col("lang").alias("label")
        )
        sample = sample_by_label(examples, max_rows, max_rows * _EXCERPT_BYTES)
        rng = np.random.default_rng(0)
        if not sample.num_rows:
            return cls((), ByteTagger.untrained(1, units, rng))

        languages, labels = np.unique(sample["label"].to_numpy(), return_inverse=True)
        data, offsets = flatten(as_bytes(sample["text"].combine_chunks()))
        network = ByteTagger.untrained(len(languages), units, rng)
        optimizer = Adam(network)
        for step in range(steps):
            rows = rng.integers(len(labels), size=_TRAINING_BATCH_SIZE)
            sizes = offsets[rows + 1] - offsets[rows]
            # Truncate about a quarter of the windows to mimic short texts and the final windows of long ones.
            lengths = np.minimum(
                rng.integers(4, 4 * _TRAINING_WINDOW_BYTES, len(rows)), sizes
            ).clip(max=_TRAINING_WINDOW_BYTES)
            windows = _extract_windows(
                data, offsets[rows] + rng.integers(sizes - lengths + 1), lengths
            )
            optimizer.step(
                network.gradient(windows, labels[rows]),
                _LEARNING_RATE * min(1, 2 * (1 - step / steps)),
            )
        return cls(tuple(languages), network)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add the `LANGUAGE_SCHEMA` columns to `docs`, computed from `text` alone.

        `probabilities` are averaged over all bytes of the text, without truncation. `lang_pred` is the
        most likely language and `score` is its probability; ties go to the first language in sorted order.
        `spans` are the runs of bytes with the same most likely language, as end-exclusive UTF-8 offsets.

        A text that is null or has no letters gets 'und' with score 0, zero probabilities and no spans.
        Duplicate rows are preserved, and empty input gives empty output.
        """
        valid_text = when(_has_letter() & lit(bool(self.languages)), col("text"))
        return with_computed_columns(docs, valid_text, self._identify, LANGUAGE_SCHEMA)

    def _identify(self, texts: pa.Array) -> Columns:
        data, offsets = flatten(as_bytes(texts))
        sizes = np.diff(offsets)
        prob_sums, labels = self._label_bytes(data, offsets)
        mean_probs = (prob_sums / np.maximum(sizes, 1)[:, None]).clip(max=1)
        lang_codes = pa.array([*self.languages, UNDETERMINED], pa.string())
        num_languages = len(self.languages)

        boundaries = np.union1d(offsets, np.flatnonzero(labels[1:] != labels[:-1]) + 1)
        span_offsets = np.searchsorted(boundaries, offsets)
        text_starts = offsets[parent_indices(span_offsets)]
        span_fields = {
            "start": boundaries[:-1] - text_starts,
            "end": boundaries[1:] - text_starts,
            "lang": lang_codes.take(labels[boundaries[:-1]]),
        }
        prob_fields = {
            "lang": lang_codes.take(np.tile(np.arange(num_languages), len(texts))),
            "probability": mean_probs[:, :num_languages].ravel(),
        }
        return {
            "lang_pred": lang_codes.take(
                np.where(sizes > 0, mean_probs.argmax(axis=1), num_languages)
            ),
            "score": mean_probs.max(axis=1),
            "probabilities": to_struct_list_array(
                num_languages * np.arange(len(offsets)), **prob_fields
            ),
            "spans": to_struct_list_array(span_offsets, **span_fields),
        }

    def _label_bytes(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the summed class probabilities per text and the most likely class per byte."""
        window_counts = -(-np.diff(offsets) // WINDOW_BYTES)
        text_indices = parent_indices(lengths_to_offsets(window_counts))
        starts = offsets[text_indices] + WINDOW_BYTES * concat_ranges(
            np.zeros_like(window_counts), window_counts
        )
        lengths = np.minimum(offsets[text_indices + 1] - starts, WINDOW_BYTES)
        prob_sums = np.zeros((len(window_counts), len(self.network.bias)))
        labels = [np.zeros(0, np.int16)]
        for batch_start in range(0, len(starts), _INFERENCE_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _INFERENCE_BATCH_SIZE)
            windows = _extract_windows(data, starts[batch], lengths[batch])
            probabilities = self.network.probabilities(windows)
            np.add.at(prob_sums, text_indices[batch], probabilities.sum(axis=0).T)
            labels.append(_argmax_class(probabilities).T[windows.T != PADDING])
        return prob_sums, np.concatenate(labels)


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    offsets = np.arange(lengths.max())[:, None]
    return np.where(
        offsets < lengths, data.take(starts + offsets, mode="clip"), np.int16(PADDING)
    )


def _argmax_class(probabilities: np.ndarray) -> np.ndarray:
    """Return the argmax over classes, avoiding `np.argmax`, which would process one short row at a time."""
    classes = np.arange(probabilities.shape[1], dtype=np.int16)[:, None]
    return np.where(
        probabilities == probabilities.max(axis=1, keepdims=True), classes, len(classes)
    ).min(axis=1)


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")
