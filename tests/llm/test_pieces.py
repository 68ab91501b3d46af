"""Test N-best segmentation against exhaustive search, and decoding against the SentencePiece library."""

from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from jobmart.llm import jobs, pieces
from jobmart.llm.vocabularies import vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    preserves_clashing_columns,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_dicts, collect_tuples

MODEL_PATH = vocabulary_path(jobs.PIECE_MODEL)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=MODEL_PATH)
PIECE_TO_ID = {
    REFERENCE_TOKENIZER.id_to_piece(piece_id).replace("▁", " "): piece_id
    for piece_id in range(259, len(REFERENCE_TOKENIZER))
}


@cache
def model():
    return pieces.PieceModel(Path(MODEL_PATH).read_bytes())


def score_pieces(ids):
    return int(model().scores[ids].sum()) / 2**20


def best_scores(text, n_best):
    """Return the top segmentation scores for a text, keeping the `n_best` highest at each character position."""
    prefixed_text = f" {text}" if text else ""
    top_scores = [[0]]
    for end in range(1, len(prefixed_text) + 1):
        edges = [
            (start, [PIECE_TO_ID.get(prefixed_text[start:end])])
            for start in range(max(0, end - 16), end)
        ]
        if edges[-1][1] == [None]:
            edges[-1] = end - 1, [3 + byte for byte in prefixed_text[end - 1].encode()]
        scores = (
            score + score_pieces(ids)
            for start, ids in edges
            if ids != [None]
            for score in top_scores[start]
        )
        top_scores.append(sorted(scores, reverse=True)[:n_best])
    return top_scores[-1]


def assert_n_best(text, segmentations, n_best):
    """Assert that `segmentations`, given as (score, ids) pairs in rank order, are the N best for the text."""
    assert [score for score, _ in segmentations] == best_scores(text, n_best)
    assert len({tuple(ids) for _, ids in segmentations}) == len(segmentations)
    assert all(
        score == score_pieces(ids) and REFERENCE_TOKENIZER.decode(ids) == (text or "")
        for score, ids in segmentations
    )


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.text("the rin.=é😀\n", max_size=25), min_size=1, max_size=4),
    st.integers(1, 12),
)
def test_encode_finds_n_best_lattice_paths(texts, n_best):
    encoded = model().encode(pa.array(texts), n_best)
    for text, ids, score, alternatives in zip(
        texts, encoded["ids"].to_pylist(), encoded["score"], encoded["alternatives"]
    ):
        segmentations = [(score, ids)]
        for alternative_score, edits in alternatives:
            alternative_ids = list(ids)
            for start, length, replacement in reversed(edits):
                alternative_ids[start : start + length] = replacement
            segmentations.append((alternative_score, alternative_ids))
        assert_n_best(text, segmentations, n_best)


def test_edge_case_texts_round_trip(spark):
    texts = [*EDGE_CASE_TEXTS, "tie tie tie tie tie", "ab" * 1500]
    docs_df = with_clashing_columns(
        make_documents_df(spark, enumerate(texts)), "ids", "score"
    )
    encoded_df = pieces.encode(docs_df, MODEL_PATH, n_best=5)
    rows = collect_dicts(encoded_df)
    assert preserves_clashing_columns(rows) and all(row["round_trip"] for row in rows)

    ranked_rows = collect_tuples(
        pieces.decode(pieces.explode_segmentations(encoded_df), MODEL_PATH),
        "doc_id",
        "rank",
        "score",
        "ids",
        "text",
    )
    for doc_id, text in enumerate(texts):
        doc_rows = [row for row in ranked_rows if row[0] == doc_id]
        assert_n_best(text, [(score, ids) for _, _, score, ids, _ in doc_rows], 5)
        assert {row[-1] for row in doc_rows} == {text or ""}


def test_encode_handles_long_text_duplicate_rows_and_empty_input(spark):
    text = generate_text(1, 200_000) + "a" * 100_000
    docs_df = make_documents_df(spark, [(None, text), (None, text)])
    first, second = collect_dicts(pieces.encode(docs_df, MODEL_PATH))
    assert first == second and REFERENCE_TOKENIZER.decode(first["ids"]) == text
    assert pieces.encode(docs_df.limit(0), MODEL_PATH).isEmpty()


def test_decode_skips_control_and_invalid_ids(spark):
    ids = [
        [1, *REFERENCE_TOKENIZER.encode("two words"), None, -5, 10**6, 2],
        None,
        [],
        [3 + 0xC3],
    ]
    ids_df = spark.createDataFrame(
        pa.table({"n": range(4), "ids": pa.array(ids, pa.list_(pa.int32()))})
    )
    assert collect_tuples(pieces.decode(ids_df, MODEL_PATH), "n", "text") == list(
        enumerate(["two words", None, "", "�"])
    )


def test_sample_data_round_trips_with_piece_count_close_to_reference(
    spark, sample_dir, sample_docs
):
    rows = collect_dicts(jobs.segment_documents(spark, sample_dir))
    texts = [sample_docs[row["doc_id"]]["text"] for row in rows]
    assert len(rows) == len(sample_docs) and all(row["round_trip"] for row in rows)
    assert [REFERENCE_TOKENIZER.decode(row["ids"]) for row in rows] == texts
    assert sum(row["n_pieces"] for row in rows) == pytest.approx(
        sum(map(len, REFERENCE_TOKENIZER.encode(texts))), rel=0.05
    )
