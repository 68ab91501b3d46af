"""Tests for the persisted output, failure recovery and idempotency of jobs that write tables."""

import json
import os
from datetime import timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from jobmart.operators.assertions import run_assertions
from jobmart.operators.gate import batch_reports
from jobmart.operators.marts import MARTS, build_models
from jobmart.operators.matching import match_aliases
from jobmart.plans import loading, quality, reporting
from jobmart.sources import catalog
from jobmart.sources.store import Snapshot, open_store
from jobmart.workflows import elt as elt_module
from jobmart.workflows.elt import EltRun, Stage
from jobmart.workflows.enrichment import enrich_pending
from jobmart.workflows.publishing import (
    Namespaces,
    prepare_marts,
    publication_summary,
    publish_if_valid,
)
from tests.support import (
    BASE_TIMESTAMP,
    make_arrow_table,
    feed,
    make_df,
    pairs,
    make_posting,
    read_rows,
    stored,
    collect_tuples,
)

RAW_JOBS = [
    stored("first", is_parsed=False, job_description="Excel"),
    stored("later", is_parsed=False, job_description="Git"),
    stored("waiting", is_parsed=False, job_description="AWS"),
    stored("unflagged", is_parsed=None, job_description="Docker"),
]
JOB_SKILLS = pairs(first=["Old Skill"])
BATCHES = [
    [make_posting("refused"), make_posting("refused")],
    [
        make_posting("first", job_description="Python"),
        make_posting("new", job_description="SQL"),
    ],
    [
        make_posting("first", job_description="Scala", salary_min=None),
        make_posting("later", job_description="dbt"),
    ],
]
EXPECTED_JOBS = [
    ("first", True, 2),
    ("later", True, 1),
    ("new", True, 1),
    ("unflagged", None, 0),
    ("waiting", True, 0),
]
EXPECTED_JOB_SKILLS = [
    ("first", "Old Skill"),
    ("first", "Python"),
    ("first", "Scala"),
    ("later", "Git"),
    ("later", "dbt"),
    ("new", "SQL"),
    ("waiting", "AWS"),
]


@pytest.fixture
def elt(spark, tmp_path):
    """Return a factory for ELT runs that share the test's output directory but no in-memory state."""

    def make_run(batches=BATCHES, **options):
        inputs = {
            "posting_feed": feed(*batches),
            "raw_jobs": RAW_JOBS,
            "job_skills": JOB_SKILLS,
        }
        return EltRun(
            *(make_df(spark, name, rows) for name, rows in inputs.items()),
            str(tmp_path),
            **options,
        )

    return make_run


def assert_final_state(run):
    snapshot = run.raw()
    assert (
        collect_tuples(snapshot["raw_jobs"], "job_id", "is_parsed", "times_loaded")
        == EXPECTED_JOBS
    )
    assert collect_tuples(snapshot["job_skills"]) == EXPECTED_JOB_SKILLS
    rejected_batch = (1, 2, False, "job_id contains 1 duplicate value(s)")
    assert collect_tuples(snapshot["batch_log"]) == [
        rejected_batch,
        (2, 2, True, ""),
        (3, 2, True, ""),
    ]


def test_interrupted_run_resumes_and_rerun_is_noop(spark, elt, tmp_path):
    elt().start(Stage.MERGED)
    assert collect_tuples(elt().raw()["job_skills"]) == [("first", "Old Skill")]

    # Resume with an empty feed so the remaining stages must use persisted state.
    elt(batches=[]).start(Stage.PAIRS_STORED)
    assert elt().raw()["raw_jobs"].where("is_parsed").isEmpty()
    assert elt().analytics().version == 0
    raw_job_paths = elt().raw().paths("raw_jobs")

    elt(batches=[], namespaces=Namespaces("raw_resumed", "resumed")).start()
    assert_final_state(elt())
    assert elt().raw().paths("raw_jobs") == raw_job_paths
    assert (
        elt().raw().notes["descriptions_processed"],
        elt().raw().notes["pairs_found"],
    ) == (6, 6)
    assert elt().analytics().notes["passed"]
    assert elt().analytics()["assertion_results"].count() == 26
    assert collect_tuples(
        spark.sql(
            "SELECT salary_min, ingested_at FROM resumed.stg_jobs WHERE job_id = 'first'"
        )
    ) == [(None, BASE_TIMESTAMP + timedelta(days=3))]
    assert collect_tuples(spark.table("resumed.stg_skills")) == EXPECTED_JOB_SKILLS
    reports = [
        json.loads(path.read_text()) for path in sorted(tmp_path.glob("quality/*.json"))
    ]
    assert [report["passed"] for report in reports] == [False, True, True]
    assert [
        spark.read.csv(report["path"], header=True).count() for report in reports
    ] == [2, 2, 2]

    files_before_rerun = sorted(tmp_path.rglob("*.*"))
    elt().start()
    assert sorted(tmp_path.rglob("*.*")) == files_before_rerun


def test_resumed_run_processes_both_unparsed_and_new_batches(elt):
    elt(BATCHES[:2]).start(Stage.MERGED)
    elt().start()
    assert_final_state(elt())


def test_superseded_descriptions_are_filtered_before_shuffle_without_broadcast(
    elt, no_broadcasts, monkeypatch
):
    filtered_dfs = []
    original_sieve = elt_module.sieve
    monkeypatch.setattr(
        elt_module,
        "sieve",
        lambda *args: filtered_dfs.append(original_sieve(*args)) or filtered_dfs[-1],
    )
    elt().start(Stage.ENRICHED)
    assert_final_state(elt())
    assert [collect_tuples(df, "job_description") for df in filtered_dfs] == [
        [("SQL",), ("Scala",), ("dbt",)],
        [("Git",)],
    ]


def test_run_compresses_landing_files_and_tables(elt, tmp_path):
    text = 'Knows "SQL",\r\nand more. ' * 4000
    elt([[make_posting("long", job_description=text)]]).start(Stage.MERGED)
    assert collect_tuples(
        elt().raw()["raw_jobs"].where("job_id = 'long'"), "job_description"
    ) == [(text,)]
    assert (
        0
        < sum(path.stat().st_size for path in tmp_path.glob("landing/**/part-*"))
        < len(text) / 10
    )
    file_metadata = [
        pq.read_metadata(path) for path in tmp_path.glob("raw/**/*.parquet")
    ]
    assert {
        metadata.row_group(0).column(0).compression
        for metadata in file_metadata
        if metadata.num_rows
    } == {"ZSTD"}


def test_crash_before_commit_causes_no_data_loss(elt, monkeypatch):
    def failing_publish(*_, **__):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Snapshot, "publish", failing_publish)
        elt().start()
    assert elt().raw().version == 0
    elt().start(Stage.ENRICHED)
    assert_final_state(elt())


def test_run_without_accepted_batches_skips_parsing_and_keeps_failed_marts(
    spark, tables, tmp_path
):
    data_dir = tables(
        posting_feed=feed(BATCHES[0]), raw_jobs=RAW_JOBS, job_skills=pairs(gone=["SQL"])
    )
    assert (
        collect_tuples(loading.elt_run(spark, data_dir, str(tmp_path)), "skills")
        == [("",)] * 4
    )
    assert open_store(spark, f"{tmp_path}/raw")["raw_jobs"].where("is_parsed").isEmpty()
    metadata = open_store(spark, f"{tmp_path}/analytics").notes
    assert (metadata["passed"], metadata["failed_assertions"]) == (
        False,
        ["relationships(bridge_job_skills.job_key)"],
    )


def test_initial_load_requires_only_posting_feed(spark, tmp_path):
    pq.write_table(
        make_arrow_table("posting_feed", feed(*BATCHES[:2])),
        tmp_path / "posting_feed.parquet",
    )
    assert collect_tuples(
        loading.elt_run(spark, str(tmp_path)), "job_id", "skills"
    ) == [("first", "Python"), ("new", "SQL")]


def test_upsert_postings_is_idempotent(spark, tables, tmp_path):
    data_dir = tables(
        posting_feed=feed(*BATCHES, [make_posting("long", currency="X" * 11)]),
        raw_jobs=RAW_JOBS,
    )
    first, second = (
        collect_tuples(loading.upsert_postings(spark, data_dir, str(tmp_path)))
        for _ in range(2)
    )
    assert first == second
    assert collect_tuples(
        open_store(spark, str(tmp_path))["batch_log"].where("NOT accepted"),
        "batch_id",
        "reasons",
    ) == [
        (1, "job_id contains 1 duplicate value(s)"),
        (4, "too_long_currency"),
    ]


def test_enrichment_accepts_custom_matcher_and_is_idempotent(spark, tmp_path):
    rows_by_table = {"raw_jobs": RAW_JOBS, "job_skills": pairs(later=["VCS"])}
    initial_tables = {
        name: make_df(spark, name, rows_by_table[name]) for name in rows_by_table
    }
    term_rows = [
        {"term": "git", "skill_name": "VCS"},
        {"term": "aws", "skill_name": "Cloud"},
    ]
    matcher = partial(match_aliases, terms=make_df(spark, "skill_terms", term_rows))
    snapshot = enrich_pending(open_store(spark, str(tmp_path), initial_tables), matcher)
    assert collect_tuples(snapshot["job_skills"]) == [
        ("later", "VCS"),
        ("waiting", "Cloud"),
    ]
    assert snapshot.notes == {"descriptions_processed": 3, "pairs_found": 2}
    assert enrich_pending(snapshot).version == snapshot.version


def test_quarantine_preserves_all_rows_and_valid_rows_pass_checks(
    spark, awkward_dir, tmp_path, caplog
):
    quality.quarantine_rows(spark, awkward_dir, str(tmp_path))
    snapshot = open_store(spark, str(tmp_path))
    combined_df = snapshot["valid_rows"].union(
        snapshot["quarantined_rows"].drop("reasons")
    )
    assert collect_tuples(combined_df) == [
        tuple(row.values()) for row in read_rows(awkward_dir, "posting_feed")
    ]
    assert batch_reports(snapshot["valid_rows"]).where("NOT passed").isEmpty()
    alerts = collect_tuples(snapshot["quarantine_alerts"])
    assert alerts == collect_tuples(
        snapshot["quarantined_rows"].groupBy("batch_id").count()
    )
    assert all(
        f"Batch {batch_id} has {row_count} quarantined row(s)." in caplog.messages
        for batch_id, row_count in alerts
    )


def test_archiving_is_idempotent_and_keeps_orphaned_job_skills(spark, tables, tmp_path):
    data_dir = tables(
        raw_jobs=[stored("old", posted_date="2025-01-01")],
        job_skills=pairs(old=["SQL"], gone=["Git"]),
    )
    first, second = (
        collect_tuples(loading.archive_expired_postings(spark, data_dir, str(tmp_path)))
        for _ in range(2)
    )
    snapshot = open_store(spark, str(tmp_path))
    assert first == second and snapshot.version == 1 and snapshot["raw_jobs"].isEmpty()
    assert collect_tuples(snapshot["job_skills"]) == [("gone", "Git")]
    assert collect_tuples(snapshot["archived_skills"]) == [
        ("old", "SQL", BASE_TIMESTAMP.date())
    ]


def test_every_assertion_fails_on_invalid_data(spark):
    valid_models = build_models(
        make_df(spark, "raw_jobs", RAW_JOBS[:1]),
        make_df(spark, "job_skills", JOB_SKILLS),
    )

    def add_invalid_rows(name, df):
        nulls_df = df.select(
            *(lit(None).cast(field.dataType).alias(field.name) for field in df.schema)
        )
        orphans_df = df.withColumns(
            {column: lit(name) for column in df.columns if column.endswith("_key")}
        )
        return df.union(df).union(nulls_df).union(nulls_df).union(orphans_df)

    results_df = run_assertions(
        {name: add_invalid_rows(name, df) for name, df in valid_models.items()}
    )
    assert collect_tuples(
        results_df.groupBy("check_name", "failures", "passed").count()
    ) == [
        ("not_null", 2, False, 16),
        ("relationships", 1, False, 4),
        ("unique", 1, False, 6),
    ]


def test_only_valid_candidate_replaces_published_marts(spark, tmp_path):
    def try_publish(jobs, skills):
        snapshot = open_store(spark, str(tmp_path))
        candidate = prepare_marts(
            snapshot,
            make_df(spark, "raw_jobs", jobs),
            make_df(spark, "job_skills", skills),
        )
        _, validation_result = publish_if_valid(snapshot, candidate)
        summary_df = publication_summary(
            candidate, validation_result, open_store(spark, str(tmp_path))
        )
        assert collect_tuples(summary_df, "model") == sorted((name,) for name in MARTS)
        return collect_tuples(summary_df.where("model = 'fct_jobs'"))[0][1:]

    assert try_publish(RAW_JOBS, pairs(gone=["SQL"])) == (4, 1, False, 0)
    assert try_publish(RAW_JOBS[:2], JOB_SKILLS) == (2, 0, True, 2)
    assert try_publish(RAW_JOBS, pairs(first=[" "])) == (4, 1, False, 2)
    assert collect_tuples(
        open_store(spark, str(tmp_path))["alerts"],
        "version",
        "column_name",
        "check_name",
    ) == [
        (1, "job_key", "relationships"),
        (3, "skill_key", "relationships"),
    ]


def test_workbook_extract_also_writes_job_ids(spark, tables, tmp_path):
    data_dir = tables(
        raw_jobs=RAW_JOBS[:2], job_skills=pairs(first=["SQL", "SQL ", ""])
    )
    assert (
        reporting.workbook_extract(spark, data_dir, output_dir=str(tmp_path)).count()
        == 4
    )
    assert collect_tuples(open_store(spark, str(tmp_path))["workbook_job_ids"]) == [
        ("first",),
        ("later",),
    ]
