"""Tests for learning sentence-level toxicity from document labels. The toxic words are synthetic."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from jobmart.llm import jobs
from jobmart.llm.sampling import sample_by_label
from jobmart.llm.sentences import Sentences
from jobmart.llm.toxicity import CONTEXT_SENTENCES, ToxicityModel
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    preserves_clashing_columns,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_dicts, read_rows, collect_tuples

LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})


def generate_document(seed, *injected_sentences):
    sentences = [generate_text(f"{seed} {n}", 8, vocabulary=300) for n in range(12)]
    for sentence in injected_sentences:
        sentences.insert(random.Random(seed).randrange(12), sentence)
    return ". ".join(sentences) + "."


@pytest.fixture(scope="module")
def model(spark):
    toxic_words = ["zorblig", "grümpfen", "grümpfer", "grümpfst"]
    rows = [
        (n, generate_document(n, f"{generate_text(n, 4, 300)} {toxic_words[n % 4]}"))
        for n in range(80)
    ]
    rows += [(n, generate_document(n)) for n in range(80, 600)] + [
        (600, None),
        (601, ""),
        (None, generate_document(0)),
    ]
    labels = [
        *({"doc_id": n, "toxic": int(n < 80)} for n in range(602)),
        {"doc_id": 0, "toxic": 0},
        {"doc_id": 99},
        {},
    ]
    return ToxicityModel.fit(
        make_documents_df(spark, rows),
        spark.createDataFrame(pa.Table.from_pylist(labels, LABEL_SCHEMA)),
    )


def test_locates_toxic_sentences_at_any_position(spark, model):
    filler = " ".join(generate_document(n) for n in range(1000, 3000))
    cases = {
        generate_document("clean"): [],
        generate_document("one", "Héllo you “ZORBLIG”"): ["Héllo you “ZORBLIG”."],
        f"a grümpfend thing!\n{generate_document('two')} So zorblig": [
            "a grümpfend thing!",
            "So zorblig",
        ],
        f"{filler} Last of all, zorblig.": ["Last of all, zorblig."],
    }
    for row in collect_dicts(model.score(make_documents_df(spark, enumerate(cases)))):
        assert [span["text"] for span in row["offending"]] == cases[row["text"]]
        assert all(
            row["text"].encode()[span["start"] : span["end"]].decode() == span["text"]
            for span in row["offending"]
        )
        assert (row["score"] > 0.9) if row["offending"] else (row["score"] < 0.1)


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    docs_df = make_documents_df(
        spark,
        [
            (None, text)
            for text in [
                *EDGE_CASE_TEXTS,
                generate_document(1),
                generate_document(1),
                generate_document(2, "zorblig"),
            ]
        ],
    )
    rows = collect_dicts(
        model.score(with_clashing_columns(docs_df, "score"), min_sentence_score=0)
    )
    assert len(rows) == len(EDGE_CASE_TEXTS) + 3 and preserves_clashing_columns(rows)
    for row in rows:
        non_toxic_prob = math.prod(
            1 - sentence["score"] for sentence in row["offending"]
        ) / (1 + math.exp(model.leak))
        assert len(row["offending"]) == row["n_sentences"] and row[
            "score"
        ] == pytest.approx(1 - non_toxic_prob)
    assert model.score(docs_df.limit(0)).isEmpty()


def test_flags_tied_sentences_when_only_combined_score_is_toxic(spark):
    bias_only_model = ToxicityModel(np.zeros(0, int), np.zeros(0), bias=-1, leak=-9)
    rows = collect_tuples(
        bias_only_model.score(
            make_documents_df(spark, [(1, "One."), (2, "One. Two. Three.")])
        ),
        "doc_id",
        "offending.text",
    )
    assert rows == [(1, []), (2, ["One.", "Two.", "Three."])]


def test_learns_context_dependent_toxicity(spark):
    def make_text(seed, *positions):
        return ". ".join(
            generate_text(f"{seed} {n}", 6, 300) + " snarkle" * (n in positions)
            for n in range(60)
        )

    # The word occurs three times in both toxic and non-toxic examples, so only its spacing separates the classes.
    rows = [(n, make_text(n, 20, 22, 25)) for n in range(100)] + [
        (n, make_text(n, 0, 25, 50)) for n in range(100, 120)
    ]
    rows += [(n, make_text(n)) for n in range(120, 600)]
    labels = pa.Table.from_pylist(
        [{"doc_id": n, "toxic": int(n < 100)} for n in range(600)], LABEL_SCHEMA
    )
    fitted_model = ToxicityModel.fit(
        make_documents_df(spark, rows), spark.createDataFrame(labels)
    )
    held_out_df = make_documents_df(
        spark, [(1, make_text("close", 40, 41, 45)), (2, make_text("apart", 5, 30, 55))]
    )
    (_, clustered_score), (_, scattered_score) = collect_tuples(
        fitted_model.score(held_out_df), "doc_id", "score"
    )
    assert clustered_score > 0.9 and scattered_score < 0.1


def test_context_stays_within_document_and_never_flags_neutral_sentences(spark):
    (features,) = Sentences.of(pa.array(["bah"])).features[:, :1]
    context_model = ToxicityModel(features, np.array([5.0]), bias=-10, leak=-9, gain=4)
    within_window, outside_window = (
        f"Bah. {'Fine. ' * gap}Bah."
        for gap in (CONTEXT_SENTENCES - 1, CONTEXT_SENTENCES)
    )
    scored_df = context_model.score(
        make_documents_df(
            spark,
            enumerate(["Bah.", "Bah.", None, "Bah.", within_window, outside_window]),
            partitions=1,
        )
    )
    assert [
        flagged for _, flagged in collect_tuples(scored_df, "doc_id", "offending.text")
    ] == [[], [], [], [], ["Bah."] * 2, []]


@pytest.mark.parametrize("labels", [[], [{"doc_id": 1, "toxic": 0}]])
def test_predicts_non_toxic_without_positive_examples(spark, labels):
    docs_df = make_documents_df(spark, [(1, generate_document(1))])
    fitted_model = ToxicityModel.fit(
        docs_df, spark.createDataFrame(pa.Table.from_pylist(labels, LABEL_SCHEMA))
    )
    assert fitted_model.score(docs_df).first().score < 0.1


def test_stratified_sample_is_bounded_and_keeps_all_minority_rows(spark):
    examples_df = spark.range(5000).selectExpr("string(id) AS text", "id < 20 AS label")
    sample = sample_by_label(examples_df, max_rows=200, max_bytes=10**6).to_pylist()
    assert 80 < len(sample) <= 200
    assert Counter((row["label"], row["weight"]) for row in sample) == {
        (True, 1): 20,
        (False, 49.8): len(sample) - 20,
    }


def test_held_out_precision_and_recall(spark, large_sample_dir):
    rows = {
        row["doc_id"]: row
        for row in collect_dicts(jobs.score_toxicity(spark, large_sample_dir))
    }
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in rows.items()
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == bool(row["offending"])
        for row in rows.values()
    )
    labeled_rows = (
        (label["toxic"], rows[label["doc_id"]])
        for label in read_rows(large_sample_dir, "labels")
    )
    confusion_matrix = Counter(
        (toxic, row["predicted"]) for toxic, row in labeled_rows if row["held_out"]
    )
    assert (
        confusion_matrix[0, 1] <= 0.05 * confusion_matrix[1, 1]
        and confusion_matrix[1, 0] <= 0.15 * confusion_matrix[1, 1]
    )
