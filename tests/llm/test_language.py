"""Test GRU gradients, and language identification on held-out and edge-case texts."""

import zlib
from statistics import mean

import numpy as np
import pytest

from jobmart.llm import jobs
from jobmart.llm.gru import PADDING, ByteTagger
from jobmart.llm.language import LanguageModel
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    preserves_clashing_columns,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_dicts, collect_tuples

LATIN_TO_GREEK = str.maketrans("aeioukmnst", "αειουκμνστ")


def generate_greek_text(seed, num_words):
    return generate_text(seed, num_words).translate(LATIN_TO_GREEK)


@pytest.fixture(scope="module")
def lessons():
    rows = [(n, generate_text(n, 30), "la") for n in range(20)] + [
        (n, generate_greek_text(n, 30), "el") for n in range(20, 30)
    ]
    return rows + [
        (None, generate_greek_text(30, 30), None),
        (31, None, "xx"),
        (32, "12 34", "xx"),
    ]


@pytest.fixture(scope="module")
def model(spark, lessons):
    return LanguageModel.fit(make_documents_df(spark, lessons), units=4, steps=40)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = ByteTagger(
        *(weight.astype(float) for weight in ByteTagger.untrained(3, 4, rng))
    )
    windows = rng.integers(5, size=(7, 4))
    classes = np.array([0, 2, 1, 2])
    windows[3:, 1] = windows[1:, 3] = PADDING

    def compute_loss(weights):
        probabilities = ByteTagger(*weights).probabilities(windows)[
            :, classes, np.arange(4)
        ]
        return -np.log(probabilities[windows != PADDING]).mean()

    for index, gradient in enumerate(network.gradient(windows, classes)):
        delta = rng.normal(0, 1e-6, gradient.shape)
        weights_plus, weights_minus = (
            [*network[:index], network[index] + sign * delta, *network[index + 1 :]]
            for sign in (1, -1)
        )
        assert (
            compute_loss(weights_plus) - compute_loss(weights_minus)
        ) / 2 == pytest.approx((gradient * delta).sum(), rel=1e-5)


def test_tagger_is_bidirectional_and_ignores_padding():
    network = ByteTagger.untrained(2, 4, np.random.default_rng(2))
    baseline, last_changed, first_changed = network.probabilities(
        np.array([[1, 2, 3], [1, 2, 9], [9, 2, 3]]).T
    ).T
    assert not np.allclose(baseline[:, 0], last_changed[:, 0]) and not np.allclose(
        baseline[:, 2], first_changed[:, 2]
    )
    (padded,) = network.probabilities(np.array([[1, 2, 3, PADDING, PADDING]]).T).T
    assert np.allclose(padded[:, :3], baseline) and not padded[:, 3:].any()


def test_predicts_dominant_language_and_spans_for_mixed_text(spark, model):
    latin_text = generate_text(1, 20_000) + " "
    greek_text = generate_greek_text(2, 100_000)
    (row,) = collect_dicts(
        model.identify(make_documents_df(spark, [(1, latin_text + greek_text)]))
    )
    num_bytes = len((latin_text + greek_text).encode())
    assert row["lang_pred"] == "el" and row["score"] == pytest.approx(
        1 - len(latin_text) / num_bytes, abs=0.03
    )
    assert sum(entry["probability"] for entry in row["probabilities"]) == pytest.approx(
        1
    )
    first, second = row["spans"]
    assert (first["start"], first["lang"], second["end"], second["lang"]) == (
        0,
        "la",
        num_bytes,
        "el",
    )
    assert first["end"] == second["start"] == pytest.approx(len(latin_text), abs=4)


def test_texts_without_letters_are_undetermined(spark, model):
    docs_df = make_documents_df(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    rows = collect_dicts(
        model.identify(with_clashing_columns(docs_df, "score", "lang_pred"))
    )
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS) and preserves_clashing_columns(rows)
    for row in rows:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert row["lang_pred"] in (("el", "la") if has_letter else ("und",))
        assert (
            0.5 <= row["score"] <= 1
            if has_letter
            else (row["score"], row["spans"]) == (0, [])
        )
    assert model.identify(docs_df.limit(0)).isEmpty()


def test_ties_resolve_to_first_language(spark, model):
    zero_logit_network = model.network._replace(
        outputs=0 * model.network.outputs, bias=0 * model.network.bias
    )
    uniform_model = LanguageModel(("a", "b"), zero_logit_network)
    assert collect_tuples(
        uniform_model.identify(make_documents_df(spark, [(1, "word")])),
        "lang_pred",
        "score",
    ) == [("a", 0.5)]


def test_training_is_deterministic_and_handles_empty_input(spark, lessons, model):
    retrained_model = LanguageModel.fit(
        make_documents_df(spark, lessons[::-1], partitions=5), units=4, steps=40
    )
    assert retrained_model.languages == ("el", "la") and all(
        map(np.array_equal, retrained_model.network, model.network)
    )
    empty_model = LanguageModel.fit(make_documents_df(spark, []))
    assert collect_tuples(
        empty_model.identify(make_documents_df(spark, [(1, "word")])),
        "lang_pred",
        "score",
    ) == [("und", 0)]


def test_held_out_accuracy_on_sample_data(spark, sample_dir, sample_docs):
    rows = collect_dicts(jobs.identify_languages(spark, sample_dir))
    assert {row["doc_id"]: row["held_out"] for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in sample_docs
    }
    assert (
        mean(
            row["lang_pred"] == sample_docs[row["doc_id"]]["lang"]
            for row in rows
            if row["held_out"]
        )
        >= 0.98
    )
