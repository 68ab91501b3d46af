"""Test text statistics against a pure Python reference, and the risk guarantee of certified thresholds."""

import math
import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from jobmart.llm import jobs
from jobmart.llm.quality import Thresholds, with_quality_statistics
from jobmart.llm.risk import (
    binomial_cdf,
    certify_threshold,
    clopper_pearson_upper_bound,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    preserves_clashing_columns,
    generate_text,
    with_clashing_columns,
    split_words,
)
from tests.support import collect_dicts, read_rows, collect_tuples


def expected_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50
        or 100 * len(repeated_positions) > 50 * len(words),
    }


def make_labels_df(spark, pairs):
    schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, pair)) for pair in pairs], schema)
    )


def generate_low_quality_text(seed):
    return generate_text(seed, 60).replace(" ", "## ")


def test_statistics_match_reference_on_edge_case_random_and_long_texts(spark):
    rng = random.Random(1)
    half_repeated = (
        f"{generate_text(1, 15)} {generate_text(2, 30)} {generate_text(1, 15)}"
    )
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(3, 49),
        generate_text(3, 50),
        half_repeated,
        half_repeated.replace(split_words(half_repeated)[20] + " ", ""),
    ]
    texts += [generate_text(4, 250_000, vocabulary=90)]
    texts += [
        "".join(
            rng.choices(["a", "é", "#", " ", " ", "\n", "\r\n"], k=rng.randrange(300))
        )
        for _ in range(200)
    ]
    rows = collect_dicts(
        with_quality_statistics(make_documents_df(spark, enumerate(texts)))
    )
    assert len(rows) == len(texts) and all(
        expected_statistics(row["text"]).items() <= row.items() for row in rows
    )


@pytest.mark.parametrize(
    "events, trials",
    [(0, 0), (0, 59), (3, 10), (10, 10), (40, 1000), (70, 1000), (900, 1000)],
)
def test_binomial_cdf_matches_exact_value(events, trials):
    rate = Fraction(1, 20)
    exact_cdf = sum(
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(events + 1)
    )
    assert binomial_cdf(events, trials, 0.05) == pytest.approx(
        float(exact_cdf), rel=1e-9
    )


def test_clopper_pearson_upper_bound_for_zero_and_large_event_counts():
    assert clopper_pearson_upper_bound(0, 100, 0.05) == pytest.approx(
        1 - 0.05 ** (1 / 100)
    )
    assert clopper_pearson_upper_bound(10**7, 10**9, 0.025) == pytest.approx(
        0.01 + 1.96 * math.sqrt(0.0099 / 10**9), rel=1e-6
    )


def test_risk_guarantee_holds_when_stricter_thresholds_reject_more_bad_documents():
    rng = np.random.default_rng(1)
    probabilities = np.full(101, 1 / 101)
    bad_counts = np.append(np.full(101, 100), 0)
    levels = [
        certify_threshold(
            np.append(rng.multinomial(400, probabilities), 0), bad_counts, 0.1, 0.05
        ).level
        for _ in range(400)
    ]
    risks = (100 - np.array(levels)) / 101
    assert (risks > 0.1).mean() <= 0.05 and risks.mean() > 0.05


def test_certification_requires_enough_distinct_labeled_documents_per_stratum(spark):
    # A single stratum needs 59 good documents to be certified. With four strata, the Bonferroni correction requires 86.
    stratum_sizes = {"plenty": 86, None: 90, "few": 85}
    rows = [
        (generate_text(f"{lang} {n}", 60), lang, 1)
        for lang, size in stratum_sizes.items()
        for n in range(size)
    ]
    rows += [(generate_text(0, 60), "copies", 1)] * 200 + [
        (generate_low_quality_text(1), lang, 0) for lang in (*stratum_sizes, "copies")
    ]
    docs_df = make_documents_df(
        spark, [(n, text, lang) for n, (text, lang, _) in enumerate(rows)]
    )
    labels_df = make_labels_df(
        spark,
        [*((n, row[2]) for n, row in enumerate(rows)), (None, 1), (0, None), (0, 0)],
    )
    thresholds = Thresholds.calibrate(docs_df, labels_df)
    assert {
        row["stratum"]: (row["n_good"], row["bad_rejected"])
        for row in collect_dicts(thresholds.table.rows)
    } == {
        "plenty": (86, 1),
        None: (90, 1),
        "few": (85, 0),
        "copies": (1, 0),
    }

    held_out_docs = [
        (1, generate_low_quality_text(2), "plenty"),
        (1, generate_low_quality_text(2), "plenty"),
        (2, generate_low_quality_text(2), None),
        (3, generate_low_quality_text(2), "few"),
    ]
    held_out_docs += [
        (4, generate_low_quality_text(2), "unseen"),
        (None, generate_text(9, 60), "plenty"),
        (6, None, "plenty"),
        (7, "", "few"),
    ]
    held_out_docs = with_clashing_columns(
        make_documents_df(spark, held_out_docs), "kept", "n_words"
    )
    evaluated_rows = collect_dicts(thresholds.judge(held_out_docs))
    assert preserves_clashing_columns(evaluated_rows)
    assert {row["doc_id"] for row in evaluated_rows if row["kept"]} == {3, 4, None}
    assert sorted(
        row["doc_id"] for row in evaluated_rows if "symbols" in row["failed_rules"]
    ) == [1, 1, 2]
    assert collect_tuples(thresholds.filter(held_out_docs)) == collect_tuples(
        held_out_docs.where("doc_id IS NULL OR doc_id IN (3, 4)")
    )


def test_applies_only_base_rule_without_labels(spark):
    docs_df = make_documents_df(
        spark, [(1, generate_low_quality_text(1)), (2, "short")]
    )
    thresholds = Thresholds.calibrate(docs_df.limit(0), make_labels_df(spark, []))
    assert collect_tuples(thresholds.filter(docs_df), "doc_id") == [(1,)]
    assert thresholds.judge(docs_df.limit(0)).isEmpty()


def test_retains_good_documents_in_sample_data(
    spark, sample_dir, sample_docs, no_broadcasts
):
    rows_by_id = {
        row["doc_id"]: row
        for row in collect_dicts(jobs.judge_quality(spark, sample_dir))
    }
    assert all(
        expected_statistics(doc["text"]).items() <= rows_by_id[doc_id].items()
        for doc_id, doc in sample_docs.items()
    )
    labeled_rows = [
        (label["quality"], rows_by_id[label["doc_id"]])
        for label in read_rows(sample_dir, "labels")
    ]
    confusion_matrix = Counter(
        (quality, row["kept"])
        for quality, row in labeled_rows
        if not row["base_failed"]
    )
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, False] > confusion_matrix[0, True]
    )
    assert not any(row["kept"] and row["base_failed"] for row in rows_by_id.values())
