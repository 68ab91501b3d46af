"""Quality filters with cutoffs calibrated to bound the false rejection rate in every stratum.

A document must first pass a fixed base rule. Each additional rule maps a document statistic to a
severity level between `usual` and `extreme`, and the document's level is the maximum across rules.
The scales are predefined rather than fitted, so all labelled documents serve as the holdout set for
selecting each stratum's highest accepted level, which determines the cutoff for every rule.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_letters, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    broadcast,
    ceil,
    col,
    create_map,
    greatest,
    least,
    lit,
    md5,
    size,
    struct,
    try_divide,
    when,
)

from jobmart.llm.arrays import (
    WHITE_SPACE,
    Words,
    byte_mask,
    as_bytes,
    lengths_to_offsets,
    window_coverage_mask,
    parent_indices,
)
from jobmart.llm.batches import Columns, with_computed_columns
from jobmart.llm.risk import certify_threshold
from jobmart.operators.skew import SizedTable, lookup_join
from jobmart.workspace import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
SYMBOLS = b"#*$%&|<>"

# Number of steps from `usual` (level 0) to `extreme`. One extra level covers values beyond `extreme`.
STEPS = 100

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_non_letters",
)

_CERTIFICATE_SCHEMA = "level bigint, n_good bigint, good_rejected bigint, n_bad bigint, bad_rejected bigint, risk_bound double"
_NON_LETTERS = bytes(range(128)).translate(None, ascii_letters.encode() + WHITE_SPACE)


@dataclass(frozen=True)
class Rule:
    """A quality rule on the ratio of two statistics, with zero severity up to `usual` and full severity at `extreme`."""

    name: str
    numerator: str
    denominator: str
    usual: float
    extreme: float

    def level(self) -> Column:
        """Compute a document's severity level for this rule from its statistics columns."""
        normalized = (try_divide(self.numerator, self.denominator) - self.usual) / (
            self.extreme - self.usual
        )
        return least(greatest(ceil(normalized * STEPS), lit(0)), lit(STEPS + 1))

    def cutoff(self, level: Column) -> Column:
        """Return the most extreme ratio accepted at `level`, or null if all ratios are accepted."""
        return when(
            level <= STEPS, self.usual + level * ((self.extreme - self.usual) / STEPS)
        )


RULES = (
    Rule("symbols", "n_symbols", "word_chars", 0.01, 0.2),
    Rule("non_letters", "n_non_letters", "word_chars", 0.2, 1),
    Rule("capitals", "n_capitals", "word_chars", 0.2, 1),
    Rule("repeated_lines", "n_dup_lines", "n_lines", 0.3, 1),
    Rule("repeated_words", "n_repeat_words", "n_words", 0.3, 1),
    Rule("long_words", "word_chars", "n_words", 10, 30),
    Rule("short_words", "word_chars", "n_words", 3, 1),
)


def with_quality_statistics(docs: DataFrame) -> DataFrame:
    """Add the `STATISTICS` columns, computed over the full `text`, and a `base_failed` flag.

    Words are split on ASCII whitespace. `word_chars` counts their code points, `n_dup_lines` counts
    non-blank lines that duplicate an earlier line, and `n_repeat_words` counts words covered by
    trigrams that occur more than once in the text. A document fails the base rule if it has fewer than
    50 words or more than half are repeated. Null or empty text gets all-zero statistics and fails.
    """
    stats_df = with_computed_columns(
        docs,
        "text",
        _compute_statistics,
        ", ".join(f"{name} bigint" for name in STATISTICS),
    )
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    return stats_df.withColumn("base_failed", (n_words < MIN_WORDS) | is_repetitive)


@dataclass(frozen=True)
class Thresholds:
    """The certified level for each stratum, with its per-rule `cutoffs` and supporting holdout counts."""

    table: SizedTable
    stratum: str
    rules: Sequence[Rule]

    @classmethod
    def calibrate(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        stratum: str = "lang",
        max_false_rejection: float = 0.05,
        confidence: float = 0.95,
        rules: Sequence[Rule] = RULES,
    ) -> "Thresholds":
        """Calibrate cutoffs on all `docs` that pass the base rule and appear in `labels` (doc_id, quality 0 or 1).

        With probability `confidence`, the combined rules reject at most `max_false_rejection` of the
        good documents that pass the base rule, in every stratum. A Bonferroni correction is applied
        across strata. Duplicate texts are not independent samples, so they count once, as good if any
        label is good. Null labels and ids are ignored, and a null stratum is treated as its own group.
        """
        if not (0 < max_false_rejection < 1 and 0 < confidence < 1):
            raise ValueError(
                "The rate of false rejections and the confidence must lie between 0 and 1."
            )
        counts = materialize(
            _build_holdout(docs, labels, stratum, rules)
            .groupBy("stratum", "level", "is_good")
            .count()
        )
        significance = (1 - confidence) / max(
            1, counts.select("stratum").distinct().count()
        )

        def certify_stratum(histogram: pa.Table) -> pa.Table:
            bad_counts, good_counts = counts_by_label = np.zeros(
                (2, STEPS + 2), np.int64
            )
            for row in histogram.to_pylist():
                counts_by_label[int(row["is_good"]), row["level"]] = row["count"]
            certificate = pa.Table.from_pylist(
                [
                    certify_threshold(
                        good_counts, bad_counts, max_false_rejection, significance
                    )._asdict()
                ]
            )
            return certificate.add_column(0, "stratum", histogram["stratum"][:1])

        certificates = counts.groupBy("stratum").applyInArrow(
            certify_stratum, f"stratum string, {_CERTIFICATE_SCHEMA}"
        )
        cutoffs = create_map(
            *(
                expr
                for rule in rules
                for expr in (lit(rule.name), rule.cutoff(col("level")))
            )
        )
        return cls(
            SizedTable.of(certificates.withColumn("cutoffs", cutoffs)), stratum, rules
        )

    def judge(self, docs: DataFrame) -> DataFrame:
        """Add the `with_quality_statistics` columns, the names of any `failed_rules`, and a `kept` flag.

        A value equal to a cutoff passes. Strata with too few labels for a guarantee use only the base
        rule. Duplicate rows get identical results, and empty input returns an empty DataFrame.
        """
        levels = array(*(rule.level() for rule in self.rules))
        stratum = col(self.stratum).cast("string").alias("stratum")
        scored_df = with_quality_statistics(docs).select(
            "doc_id", stratum, levels.alias("levels"), struct("*").alias("row")
        )
        scored_df = lookup_join(
            scored_df,
            self.table.select("stratum", "level"),
            ["stratum"],
            census=docs.select(stratum),
        )
        failures = (
            when(col("levels")[index] > col("level"), rule.name)
            for index, rule in enumerate(self.rules)
        )
        failed_rules = array_compact(array(*failures))
        passes_all_rules = ~col("row.base_failed") & (size(failed_rules) == 0)
        annotated_row = (
            col("row")
            .withField("failed_rules", failed_rules)
            .withField("kept", passes_all_rules)
        )
        return scored_df.select(annotated_row.alias("row")).select("row.*")

    def filter(self, docs: DataFrame) -> DataFrame:
        """Return the documents that `judge` marks as `kept`, with only their original columns."""
        required_columns = dict.fromkeys(["doc_id", "text", self.stratum])
        return (
            self.judge(docs.select(*required_columns, struct("*").alias("original")))
            .where("kept")
            .select("original.*")
        )


def _build_holdout(
    docs: DataFrame, labels: DataFrame, stratum: str, rules: Sequence[Rule]
) -> DataFrame:
    """Return (stratum, digest, level, is_good) for each distinct labelled text that passes the base rule."""
    is_good = (F.max("quality") == 1).alias("is_good")
    doc_labels = SizedTable.of(
        labels.dropna(subset=["doc_id", "quality"]).groupBy("doc_id").agg(is_good)
    )
    texts = docs.select(
        "doc_id", col(stratum).cast("string").alias("stratum"), "text"
    ).dropna(subset="doc_id")
    # Drop unlabelled texts early if the labels can be broadcast. Otherwise score first, so text is never shuffled.
    if doc_labels.is_small:
        texts = texts.join(broadcast(doc_labels.rows), "doc_id", "left_semi")
    level = array_max(array(*(rule.level() for rule in rules))).alias("level")
    scored_df = (
        with_quality_statistics(texts)
        .where("NOT base_failed")
        .select("doc_id", "stratum", md5("text").alias("digest"), level)
    )
    labelled_df = scored_df.join(doc_labels.broadcast_if_small(), "doc_id")
    return labelled_df.groupBy("stratum", "digest", "level").agg(
        F.max("is_good").alias("is_good")
    )


def _compute_statistics(texts: pa.Array) -> Columns:
    words = Words.of(texts)
    lines_by_text = [
        [line for line in text.split(b"\n") if line.strip()]
        for text in as_bytes(texts).to_pylist()
    ]
    return {
        "n_words": words.counts,
        "word_chars": words.count_bytes(words.in_word & (words.data & 0xC0 != 0x80)),
        "n_symbols": words.count_bytes(byte_mask(words.data, SYMBOLS)),
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_by_text],
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": list(map(len, lines_by_text)),
        "n_capitals": words.count_bytes(
            byte_mask(words.data, ascii_uppercase.encode())
        ),
        "n_non_letters": words.count_bytes(byte_mask(words.data, _NON_LETTERS)),
    }


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words covered by duplicate n-grams within each text, using exact integer keys rather than hashes."""
    vocabulary, word_ids = words.dictionary()
    starts = words.window_starts(REPEAT_WINDOW)
    ngram_keys = parent_indices(words.bounds)[starts]
    for offset in range(REPEAT_WINDOW):
        if (int(ngram_keys.max(initial=0)) + 1) * len(vocabulary) >= 2**63:
            ngram_keys = np.unique(ngram_keys, return_inverse=True)[1]
        ngram_keys = ngram_keys * len(vocabulary) + word_ids[starts + offset]
    order = np.argsort(ngram_keys)
    duplicates = np.flatnonzero(np.diff(ngram_keys[order]) == 0)
    is_repeated = window_coverage_mask(
        starts[order[np.concatenate([duplicates, duplicates + 1])]],
        REPEAT_WINDOW,
        len(word_ids),
    )
    return np.diff(lengths_to_offsets(is_repeated)[words.bounds])
