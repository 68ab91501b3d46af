"""Tests for substring deduplication against a brute-force sliding-window reference."""

import random

import pytest

from jobmart.llm.substrings import DifferenceCover, deduplicate_substrings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    preserves_clashing_columns,
    generate_text,
    with_clashing_columns,
    split_words,
)
from tests.support import collect_dicts, collect_tuples


def expected_rows(rows, length):
    def sliding_windows(words):
        return enumerate(
            " ".join(words[start : start + length])
            for start in range(len(words) - length + 1)
        )

    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for _, window in sliding_windows(split_words(text)):
            first_doc_ids.setdefault(window, doc_id)
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            start
            for start, window in sliding_windows(words)
            if doc_id is not None and first_doc_ids[window] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(length)
        }
        remaining_words = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        yield doc_id, len(words), len(removed_positions), remaining_words, sorted(
            removed_positions
        )


def assert_trimmed(actual, rows, length=50):
    def to_comparable(row):
        removed_positions = [
            pos for span in row["removed"] for pos in range(span["start"], span["end"])
        ]
        return (
            row["doc_id"],
            row["n_words"],
            row["n_removed"],
            split_words(row["text"]),
            removed_positions,
        )

    assert sort_rows(map(to_comparable, actual)) == sort_rows(
        expected_rows(rows, length)
    )


def test_detects_minimum_length_duplicate_at_every_offset_pair(spark):
    rows = []
    for pair in range(31 * 31):
        for copy, offset in enumerate(divmod(pair, 31)):
            rows.append(
                (2 * pair + copy, f"{f'lead{copy} ' * offset}{generate_text(pair, 50)}")
            )
    rows += [
        (5000, generate_text("short", 49) + " x"),
        (5001, generate_text("short", 49) + " y"),
    ]
    removed_counts = dict(
        collect_tuples(
            deduplicate_substrings(make_documents_df(spark, rows, partitions=7)),
            "doc_id",
            "n_removed",
        )
    )
    assert removed_counts == {
        doc_id: 50 * (doc_id % 2) * (doc_id < 5000) for doc_id, _ in rows
    }


@pytest.mark.parametrize(
    ("length", "cover"),
    [(9, DifferenceCover(7, (1, 2, 4))), (13, DifferenceCover(13, (0, 1, 3, 9)))],
)
def test_removes_overlapping_matches_across_many_documents(
    spark, length, cover, no_broadcasts
):
    rng = random.Random(length)
    rows = [
        (doc_id, generate_text(doc_id, rng.randrange(60), vocabulary=2))
        for doc_id in rng.sample(range(-500, 500), 120)
    ]
    assert_trimmed(
        collect_dicts(
            deduplicate_substrings(
                make_documents_df(spark, rows, partitions=6), length, cover
            )
        ),
        rows,
        length,
    )


def test_handles_edge_case_rows(spark):
    passage = generate_text(1, 60)
    self_repeated = generate_text(2, 60)
    null_id_text = generate_text(3, 60)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, f"{generate_text(4, 200_000)} {passage}"),
        (21, f"{self_repeated} {self_repeated}"),
        (21, f"{self_repeated} {self_repeated}"),
    ]
    rows += [
        (21, passage),
        (None, passage),
        (None, null_id_text),
        (22, null_id_text),
        (23, "la " * 200),
        (24, "la " * 70),
    ]
    docs_df = with_clashing_columns(
        make_documents_df(spark, rows), "n_words", "removed"
    )
    actual = collect_dicts(deduplicate_substrings(docs_df))
    assert preserves_clashing_columns(actual)
    assert_trimmed(actual, rows)
    assert sort_rows(
        row["text"] for row in actual if row["doc_id"] in range(20)
    ) == sort_rows(EDGE_CASE_TEXTS)


def test_preserves_whitespace_around_removed_span(spark):
    passage = generate_text(1, 50)
    tabbed = passage.replace(" ", "\t")
    rows = [
        (1, passage),
        (2, f" Title\n\n{tabbed}\nnext  é\n"),
        (3, f"é {passage}\n"),
        (4, passage),
    ]
    assert collect_tuples(
        deduplicate_substrings(make_documents_df(spark, rows, partitions=1)),
        "doc_id",
        "text",
    ) == [
        (1, passage),
        (2, " Title\n\nnext  é\n"),
        (3, "é "),
        (4, ""),
    ]


def test_rejects_incomplete_difference_cover():
    with pytest.raises(ValueError):
        DifferenceCover(7, (0, 1, 2))
