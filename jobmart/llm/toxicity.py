"""Toxicity scoring with multiple-instance learning: train a sentence-level model from document-level labels.

The probability p that a sentence is toxic is a logistic function of its word features. Documents are
scored with a noisy-OR, P = 1 - (1 - leak) * product(1 - p): a document is toxic if any sentence is, and
a small leak probability accounts for causes outside the text. Maximizing the label likelihood with an
adaptive L1 penalty (Zou) selects the few features that explain the toxic documents, which in turn
identifies the toxic sentences.

Some words are toxic only in context, so a sentence's raw score is amplified by a learned gain when the
surrounding sentences also have positive raw scores. A sentence with a raw score of zero stays neutral
in any context.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import make_valid_utf8

from jobmart.llm.arrays import (
    as_bytes,
    lengths_to_offsets,
    unflatten,
    flatten,
    parent_indices,
    concat_ranges,
    to_struct_list_array,
)
from jobmart.llm.batches import Columns, blocks, with_computed_columns
from jobmart.llm.descent import Adam
from jobmart.llm.sampling import sample_by_label
from jobmart.llm.sentences import FEATURE_BITS, NO_FEATURE, Sentences
from jobmart.operators.skew import SizedTable

TOXICITY_SCHEMA = """
    score double, n_sentences bigint,
    offending array<struct<start: bigint, end: bigint, score: double, text: string>>
"""

# Context window size in sentences per side, and the total raw score at which the context effect starts to saturate.
CONTEXT_SENTENCES = 12
_FULL_CONTEXT = 8.0

_ROUNDS = 3
_STEPS_PER_ROUND = 120
_LEARNING_RATE, _GAIN_RATE = 0.3, 0.03
_FIRST_BIAS, _FIRST_LEAK = -7.0, -4.0

# A weak prior towards the initial bias and leak keeps both finite when the labels are perfectly separable.
_PRIOR_STRENGTH = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR toxicity model with sparse feature weights.

    `bias` is the log-odds for a neutral sentence, `leak` is the log-odds of the leak probability, and
    `gain` scales the effect of context.
    """

    features: np.ndarray
    weights: np.ndarray
    bias: float
    leak: float
    gain: float = 0.0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = 8000,
        max_bytes: int = 16 * 2**20,
        llr_threshold: float = 6.0,
    ) -> "ToxicityModel":
        """Train on the `docs` (doc_id, text) that have a match in `labels` (doc_id, toxic 0 or 1).

        Training samples up to `max_rows` untruncated texts and roughly `max_bytes`, split evenly between
        the classes. A feature is penalized heavily if the log-likelihood ratio of its association with
        toxic documents is below `llr_threshold`, and only slightly if it is well above. Null ids, texts
        and labels are dropped. A document with multiple labels is toxic if any label is 1. Unless both
        classes are present, all feature weights are zero.
        """
        doc_labels_df = (
            labels.dropna(subset=["doc_id", "toxic"])
            .groupBy("doc_id")
            .agg((F.max("toxic") == 1).alias("label"))
        )
        texts_df = docs.select("doc_id", make_valid_utf8("text").alias("text"))
        sample = sample_by_label(
            texts_df.join(SizedTable.of(doc_labels_df).broadcast_if_small(), "doc_id"),
            max_rows,
            max_bytes,
        )
        if not sample.num_rows:
            return cls(np.zeros(0, np.intp), np.zeros(0), -np.inf, _FIRST_LEAK)
        return _SentenceBags(sample).fit(llr_threshold)

    def score(self, docs: DataFrame, min_sentence_score: float = 0.5) -> DataFrame:
        """Add the `TOXICITY_SCHEMA` columns to `docs`, computed only from each row's full `text`.

        `offending` lists the sentences that score at least `min_sentence_score`, in order, with their UTF-8
        offsets. If the document reaches the threshold but no single sentence does, it lists the sentences
        tied for the highest score.

        Null or empty text has no sentences, and its score is the leak probability. Duplicate rows are
        each scored. Empty input produces empty output.
        """
        return with_computed_columns(
            docs,
            make_valid_utf8("text"),
            partial(self._score, min_sentence_score),
            TOXICITY_SCHEMA,
        )

    def _score(self, threshold: float, texts: pa.Array) -> Columns:
        sentences = Sentences.of(texts)
        text_idx = parent_indices(sentences.bounds)
        raw_scores = sentences.totals(self.all_weights())
        hazard = _softplus(
            self.bias
            + raw_scores
            * (
                1
                + self.gain
                * _SentenceContext(np.arange(len(text_idx)), text_idx).support(
                    raw_scores
                )
            )
        )
        sentence_probs = -np.expm1(-hazard)
        doc_probs = -np.expm1(
            -np.bincount(text_idx, hazard, len(texts)) - _softplus(self.leak)
        )
        max_probs = np.zeros(len(texts))
        np.maximum.at(max_probs, text_idx, sentence_probs)
        flagged_idx = np.flatnonzero(
            (sentence_probs >= threshold)
            | (
                (doc_probs[text_idx] >= threshold)
                & (sentence_probs == max_probs[text_idx])
            )
        )

        data, text_bounds = flatten(as_bytes(texts))
        start = sentences.starts[flagged_idx]
        end = sentences.ends[flagged_idx]
        excerpts = unflatten(
            data[
                concat_ranges(text_bounds[text_idx[flagged_idx]] + start, end - start)
            ],
            lengths_to_offsets(end - start),
        )
        fields = {
            "start": start,
            "end": end,
            "score": sentence_probs[flagged_idx],
            "text": excerpts.view(pa.string()),
        }
        offending = to_struct_list_array(
            np.searchsorted(flagged_idx, sentences.bounds), **fields
        )
        return {
            "score": doc_probs,
            "n_sentences": np.diff(sentences.bounds),
            "offending": offending,
        }

    def all_weights(self) -> np.ndarray:
        """Return the dense weight vector over all features. Most entries are zero."""
        weights = np.zeros(2**FEATURE_BITS, np.float32)
        weights[self.features] = self.weights
        return weights


class _SentenceContext:
    """Context windows for an ascending array of sentence indices. Windows never cross document boundaries."""

    def __init__(self, sentence_idx: np.ndarray, text: np.ndarray) -> None:
        positions = sentence_idx + CONTEXT_SENTENCES * text
        self._low = np.searchsorted(positions, positions - CONTEXT_SENTENCES)
        self._high = np.searchsorted(
            positions, positions + CONTEXT_SENTENCES, side="right"
        )

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each sentence's window, excluding the sentence itself. This operator is symmetric."""
        window_bounds = np.stack([self._low, self._high], axis=1).ravel()
        return np.add.reduceat(np.append(values, 0), window_bounds)[::2] - values

    def support(self, raw_scores: np.ndarray) -> np.ndarray:
        """Return each sentence's context support: its neighbours' total raw score, squashed to [0, 1]."""
        return np.tanh(self.total(raw_scores) / _FULL_CONTEXT)


class _SentenceBags:
    """Training set for multiple-instance learning, with each document represented as a bag of sentences."""

    def __init__(self, sample: pa.Table) -> None:
        texts = sample["text"].combine_chunks()
        self.parts = [Sentences.of(texts[block]) for block in blocks(texts)]
        self.part_bounds = lengths_to_offsets([len(part.starts) for part in self.parts])
        self.sizes = np.concatenate([np.diff(part.bounds) for part in self.parts])
        self.bag = parent_indices(lengths_to_offsets(self.sizes))
        self.is_toxic = sample["label"].to_numpy()
        self.importance = (
            sample["weight"].to_numpy() / sample["weight"].to_numpy().min()
        )

    def fit(self, llr_threshold: float) -> ToxicityModel:
        """Fit with an active-set method: repeatedly add features whose gradient outweighs their penalty, then refit.

        All features are re-evaluated in every round. The first round only adds features above
        `llr_threshold`, because until those are fitted, every word in a toxic document looks predictive.
        """
        penalties = (np.float32(llr_threshold) / self._evidence().clip(min=0.01)) ** 3
        model = ToxicityModel(
            np.zeros(0, np.intp), np.zeros(0), _FIRST_BIAS, _FIRST_LEAK
        )
        for round_idx in range(_ROUNDS):
            is_selected = (self._gradient(model) < -penalties) & (
                round_idx > 0 or penalties < 1
            )
            features = np.union1d(model.features, np.flatnonzero(is_selected))
            model = self._refit(model, features, penalties[features])
        return model

    def _evidence(self) -> np.ndarray:
        """Compute each feature's G statistic, comparing its toxic document rate with a baseline rate.

        Entire languages and topics can correlate weakly with toxicity, so the baseline is set halfway
        between the overall rate and 1 on a log scale.
        """
        toxic_counts, total_counts = np.zeros((2, 2**FEATURE_BITS), np.float32)
        for part, in_toxic_doc in zip(
            self.parts, self._by_part(self.is_toxic[self.bag])
        ):
            part.count_texts(in_toxic_doc, toxic_counts, total_counts)
        baseline = np.sqrt(
            toxic_counts.sum(dtype=float) / max(total_counts.sum(dtype=float), 1)
        )
        candidates = np.flatnonzero(toxic_counts > np.float32(baseline) * total_counts)
        toxic_rate = (
            (toxic_counts[candidates] / total_counts[candidates])
            .astype(float)
            .clip(max=1 - 1e-9)
        )
        g_stats = np.zeros_like(total_counts)
        divergence = toxic_rate * np.log(toxic_rate / baseline) + (
            1 - toxic_rate
        ) * np.log((1 - toxic_rate) / (1 - baseline))
        g_stats[candidates], g_stats[NO_FEATURE] = (
            2 * total_counts[candidates] * divergence,
            0,
        )
        return g_stats

    def _gradient(self, model: ToxicityModel) -> np.ndarray:
        weights = model.all_weights()
        raw_scores = np.concatenate([part.totals(weights) for part in self.parts])
        context_factor = 1 + model.gain * _SentenceContext(
            np.arange(len(raw_scores)), self.bag
        ).support(raw_scores)
        logits = model.bias + raw_scores * context_factor
        hazard = np.bincount(self.bag, _softplus(logits), len(self.sizes)) + _softplus(
            model.leak
        )
        gradient = np.zeros_like(weights)
        for part, grad_scores in zip(
            self.parts,
            self._by_part(
                self._slope(hazard)[self.bag] * _sigmoid(logits) * context_factor
            ),
        ):
            part.spread(grad_scores, gradient)
        return gradient

    def _by_part(self, sentence_values: np.ndarray) -> list[np.ndarray]:
        return np.split(sentence_values, self.part_bounds[1:-1])

    def _refit(
        self, model: ToxicityModel, features: np.ndarray, penalties: np.ndarray
    ) -> ToxicityModel:
        """Optimize the weights of `features` with Adam. The many sentences with no active feature are only counted."""
        is_active = np.zeros(2**FEATURE_BITS, bool)
        is_active[features] = True
        sentence_idx, feature_idx = zip(
            *(part.occurrences(is_active) for part in self.parts)
        )
        sentence_idx = np.concatenate(
            [
                local_idx + offset
                for local_idx, offset in zip(sentence_idx, self.part_bounds)
            ]
        )
        (active_sentences, row_idx), col_idx = np.unique(
            sentence_idx, return_inverse=True
        ), np.searchsorted(features, np.hstack(feature_idx))
        bag_idx = self.bag[active_sentences]
        neutral_counts = self.sizes - np.bincount(bag_idx, minlength=len(self.sizes))
        context = _SentenceContext(active_sentences, bag_idx)

        weights = model.all_weights()[features].astype(float)
        intercepts = np.array([model.bias, model.leak])
        gain = np.array([model.gain])
        optimizer = Adam([weights, intercepts])
        gain_optimizer = Adam([gain])
        for step in range(_STEPS_PER_ROUND):
            bias, leak = intercepts
            raw_scores = np.bincount(row_idx, weights[col_idx], len(active_sentences))
            support = context.support(raw_scores)
            logits = bias + raw_scores * (1 + gain * support)
            hazard = (
                np.bincount(bag_idx, _softplus(logits), len(neutral_counts))
                + neutral_counts * _softplus(bias)
                + _softplus(leak)
            )
            grad_hazard = self._slope(hazard)
            grad_logits = grad_hazard[bag_idx] * _sigmoid(logits)
            grad_intercepts = [
                grad_logits.sum() + grad_hazard @ neutral_counts * _sigmoid(bias),
                grad_hazard.sum() * _sigmoid(leak),
            ]
            grad_context = (
                grad_logits * raw_scores * gain * (1 - support**2) / _FULL_CONTEXT
            )
            grad_scores = grad_logits * (1 + gain * support) + context.total(
                grad_context
            )
            grad_weights = (
                np.bincount(col_idx, grad_scores[row_idx], len(features)) + penalties
            )
            grad_prior = _PRIOR_STRENGTH * (intercepts - (_FIRST_BIAS, _FIRST_LEAK))
            lr_scale = min(1, 3 * (1 - step / _STEPS_PER_ROUND))
            optimizer.step(
                [grad_weights, grad_prior + grad_intercepts], _LEARNING_RATE * lr_scale
            )
            gain_optimizer.step(
                [grad_logits @ (raw_scores * support) + _PRIOR_STRENGTH * gain],
                _GAIN_RATE * lr_scale,
            )
            # Keep weights non-negative so that padding a toxic sentence with harmless words cannot lower its score.
            np.maximum(weights, 0, out=weights)
            np.maximum(gain, 0, out=gain)
        return ToxicityModel(
            features[weights > 0], weights[weights > 0], *intercepts, *gain
        )

    def _slope(self, hazard: np.ndarray) -> np.ndarray:
        """Return the derivative of each document's loss with respect to its hazard, -log(1 - P)."""
        return self.importance * np.where(
            self.is_toxic, np.exp(-hazard) / np.expm1(-hazard), 1
        )


def _softplus(logits: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, logits)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(logits - _softplus(logits))
