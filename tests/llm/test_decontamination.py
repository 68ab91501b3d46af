"""Test phrase search, proximity search and the contamination report against a brute-force scan."""

import random
import re

import pyarrow as pa
import pytest

from jobmart.llm.decontamination import detect_contamination
from jobmart.llm.phrase_index import PhraseIndex
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    ascii_lower,
    sort_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import physical_plan, collect_tuples


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def matches(words, phrase, slop=0):
    for start in (start for start, word in enumerate(words) if [word] == phrase[:1]):
        window = iter(enumerate(words[start : start + len(phrase) + slop], start + 1))
        ends = [
            next((end for end, word in window if word == term), None) for term in phrase
        ]
        if None not in ends:
            yield start, ends[-1]


def expected_report(text, items):
    words = tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in ((item_id, tokenize(item)) for item_id, item in items):
        for ngram_start in range(max(len(item) - 12, 1)):
            for start, end in matches(words, item[ngram_start : ngram_start + 13]):
                matched_positions.update(range(start, end))
                matched_item_ids.add(item_id)
    boundaries = sorted(
        matched_positions ^ {position + 1 for position in matched_positions}
    )
    spans = [
        {"start": start, "end": end}
        for start, end in zip(boundaries[::2], boundaries[1::2])
    ]
    return (
        len(words),
        len(matched_positions),
        spans,
        sorted(matched_item_ids - {None}),
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
    )


@pytest.mark.parametrize("slop", [0, 3])
def test_persisted_index_finds_all_matches(spark, tmp_path, slop):
    rng = random.Random(slop)
    texts = [
        rng.choices("abcde", [9, 5, 3, 1, 1], k=rng.randrange(80)) for _ in range(40)
    ]
    phrases = [
        [],
        ["z"],
        ["a", "z"],
        ["a"] * 3,
        *(rng.choices("abcde", k=rng.randint(1, 5)) for _ in range(30)),
    ]
    PhraseIndex.build(
        make_documents_df(spark, enumerate(map(" ".join, texts))),
        str(tmp_path / "index"),
    )
    queries_df = spark.createDataFrame(
        pa.table({"phrase_id": range(len(phrases)), "terms": phrases})
    )
    matches_df = PhraseIndex.open(spark, str(tmp_path / "index")).search(
        queries_df, slop
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", physical_plan(matches_df)
    )
    assert collect_tuples(matches_df, "phrase_id", "doc_id", "start", "end") == [
        (phrase_id, doc_id, *match)
        for phrase_id, phrase in enumerate(phrases)
        for doc_id, words in enumerate(texts)
        for match in matches(words, phrase, slop)
    ]


def test_contamination_report_handles_edge_cases(spark, no_broadcasts):
    long_item = generate_text(1, 30)
    single_ngram_item = generate_text(2, 13)
    null_id_item = generate_text(3, 14)
    items = [
        (10, long_item),
        (9, long_item),
        (9, long_item),
        (2, single_ngram_item),
        (3, "İstanbul, ÉÈ!"),
        (4, "éè"),
    ]
    items += [(5, None), (6, "?"), (None, null_id_item)]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, f"{single_ngram_item.upper().replace(' ', '_-')} {generate_text(4, 247)}"),
        (21, f"{single_ngram_item} {generate_text(4, 248)}"),
        (22, " ".join(tokenize(long_item)[:12])),
        (
            23,
            f"{generate_text(5, 100_000)} {long_item} {single_ngram_item} x {single_ngram_item}",
        ),
        *[
            (24, long_item),
            (24, long_item),
            (24, generate_text(6, 30)),
            (None, null_id_item),
            (None, "clean"),
        ],
    ]
    benchmark_df = spark.createDataFrame(
        pa.table(list(zip(*items)), ["item_id", "text"])
    )
    index = PhraseIndex.build(
        with_clashing_columns(make_documents_df(spark, rows), "n_words")
    )
    report_df = detect_contamination(
        index, with_clashing_columns(benchmark_df, "terms")
    ).drop("variant")
    assert sort_rows(collect_tuples(report_df)) == sort_rows(
        (doc_id, *expected_report(text, items)) for doc_id, text in rows
    )
    assert [
        expected_report(text, items)[-1] for doc_id, text in rows if doc_id in (20, 21)
    ] == [True, False]
