"""Test the five-stage pipeline end to end, each stage on edge-case rows, and every job on empty tables."""

from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from jobmart.llm import jobs
from jobmart.llm.tables import CORPUS_SCHEMAS
from jobmart.llm.vocabularies import vocabulary_path
from jobmart.workspace import run_concurrently
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    preserves_clashing_columns,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_dicts, collect_tuples

ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
ITEM = generate_text("item", 20)
PASSAGE = generate_text("passage", 60)


def write_corpus(corpus_dir, **rows_by_table):
    for name, ddl in CORPUS_SCHEMAS.items():
        schema = pa.schema(
            {
                column: ARROW_TYPES[dtype]
                for column, dtype in map(str.split, ddl.split(", "))
            }
        )
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows_by_table.get(name, [])],
            schema,
        )
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_texts = {doc_id: generate_text(doc_id, 80) for doc_id in range(10, 80)} | {
        80: f"{generate_text(80, 300)} {PASSAGE}"
    }
    rejected_texts = {
        1: f"{clean_texts[10]} {generate_text(1, 400).replace(' ', '### ')}",
        2: "too short",
        3: None,
        100: clean_texts[11].title(),
        101: f"{clean_texts[80]} more",
        102: f"{clean_texts[12]} {clean_texts[13]}",
        103: f"{generate_text(103, 60)} {ITEM}",
        104: f"{clean_texts[80]} {generate_text(104, 200)} {ITEM}",
    }
    texts = (
        clean_texts | rejected_texts | {105: f"{PASSAGE}\n{generate_text(105, 200)}"}
    )
    corpus_dir = write_corpus(
        tmp_path,
        documents=[
            (doc_id, text, "en", "web", len(text or ""))
            for doc_id, text in texts.items()
        ],
        labels=[(1, 0), *((doc_id, 1) for doc_id in clean_texts)],
        benchmark=[(1, ITEM)],
    )
    tokenizer = SentencePieceProcessor(model_file=vocabulary_path(jobs.PIECE_MODEL))
    rows = collect_dicts(corpus_pipeline.run(spark, corpus_dir))
    assert sorted(
        (row["doc_id"], tokenizer.decode(row["ids"]), row["n_chars"]) for row in rows
    ) == [
        (doc_id, text, len(text))
        for doc_id, text in (clean_texts | {105: generate_text(105, 200)}).items()
    ]


def test_each_stage_handles_edge_cases_in_isolation(spark, tmp_path):
    rows = [
        (1, None),
        (2, ""),
        (3, PASSAGE),
        (3, PASSAGE),
        (4, PASSAGE),
        (None, generate_text(1, 100_000)),
        (None, ITEM),
    ]
    docs_df = with_clashing_columns(
        make_documents_df(spark, rows),
        "kept",
        "n_words",
        "n_removed",
        "fingerprint",
        "contaminated",
    )
    corpus_dir = write_corpus(tmp_path, benchmark=[(1, ITEM)])

    def collect_output_ids(stage):
        output_df = stage(spark, docs_df, corpus_dir)
        assert (
            stage is corpus_pipeline.encode_in_pieces
            or output_df.dtypes == docs_df.dtypes
        )
        output_rows = collect_dicts(output_df)
        assert preserves_clashing_columns(output_rows)
        return sort_rows(row["doc_id"] for row in output_rows)

    assert run_concurrently(
        spark,
        [partial(collect_output_ids, stage) for _, stage in corpus_pipeline.STAGES],
    ) == [
        [3, 3, 4, None],
        [1, 3, None, None],
        [1, 2, 3, 3, None, None],
        [1, 2, 3, 3, 4, None],
        [1, 2, 3, 3, 4, None, None],
    ]


def test_failed_run_resumes_after_last_completed_stage(
    spark, tmp_path, tmp_path_factory, monkeypatch
):
    started_stages = []

    def patch_stages(**conditions):
        def run_filter_stage(name, spark, docs_df, sf_dir):
            started_stages.append(name)
            return docs_df.where(conditions[name])

        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [(name, partial(run_filter_stage, name)) for name in conditions],
        )

    corpus_dir = write_corpus(tmp_path, documents=[(n, "text") for n in range(5)])
    stages_dir = f"{tmp_path}/stages"
    patch_stages(
        first="doc_id > 0",
        second="assert_true(doc_id < 4, 'stopped') IS NULL",
        last="doc_id > 2",
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, corpus_dir, stages_dir=stages_dir)
    patch_stages(first="doc_id > 0", second="doc_id != 2", last="doc_id != 3")
    assert collect_tuples(
        corpus_pipeline.run(spark, corpus_dir, stages_dir=stages_dir), "doc_id"
    ) == [(1,), (4,)]
    assert started_stages == ["first", "second", "second", "last"]
    with pytest.raises(ValueError, match="were made from"):
        corpus_pipeline.run(
            spark, write_corpus(tmp_path_factory.mktemp("other")), stages_dir=stages_dir
        )


@pytest.mark.exhaustive
def test_empty_tables_produce_no_rows(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path)
    all_jobs = [corpus_pipeline.run, *jobs.JOBS]
    assert (
        run_concurrently(
            spark,
            [lambda job=job: collect_dicts(job(spark, corpus_dir)) for job in all_jobs],
        )
        == [[]] * 11
    )
