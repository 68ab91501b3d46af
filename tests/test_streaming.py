"""Tests for streaming queries with late data, restarts and replayed micro-batches."""

import itertools
import os
import random
from datetime import UTC, timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from jobmart.plans import reporting, streams
from jobmart.sources.inputs import watch_table
from jobmart.sources.store import Snapshot, open_store
from jobmart.streaming import aggregates, ingest, tracking
from jobmart.streaming.runner import STATE_SETTINGS
from tests.awkward_tables import make_edge_case_tables
from tests.support import (
    BASE_TIMESTAMP,
    make_arrow_table,
    make_csv_text,
    feed,
    make_df,
    make_landing_files,
    pairs,
    make_posting,
    stored,
    collect_tuples,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes input rows, runs the stream from its checkpoint and returns the output tables."""
    input_dir = tmp_path / "inbox"
    file_ids = itertools.count()
    input_dir.mkdir()

    def run_stream(build_stream, rows, table="posting_feed"):
        pq.write_table(
            make_arrow_table(table, rows), input_dir / f"{next(file_ids)}.parquet"
        )
        return build_stream(watch_table(spark, str(input_dir), table)).catch_up(
            str(tmp_path)
        )

    return run_stream


def make_posting_on_day(day, job_id="a", **fields):
    return make_posting(
        job_id, fetched_at=BASE_TIMESTAMP + timedelta(days=day), **fields
    )


def test_late_row_merges_two_listing_spells(deliver):
    first, last, late = feed(
        [
            make_posting_on_day(0),
            make_posting_on_day(14),
            make_posting_on_day(7, source_name="other"),
        ]
    )
    assert (
        deliver(tracking.listing_spells, [first, last])["listing_spells"].count() == 2
    )
    (spell,) = collect_tuples(
        deliver(tracking.listing_spells, [late])["listing_spells"]
    )
    assert spell[:4] == ("a", BASE_TIMESTAMP, BASE_TIMESTAMP + timedelta(days=14), 3)
    assert sorted(spell[4]) == ["board", "other"]


def test_late_row_retracts_salary_change(deliver):
    first, last, late = feed(
        [
            make_posting_on_day(0),
            make_posting_on_day(2, salary_max="300"),
            make_posting_on_day(1, salary_max="300"),
        ]
    )
    columns = ("row_id", "old_midpoint", "new_midpoint")
    assert collect_tuples(
        deliver(tracking.salary_changes, [first, last])["salary_changes"], *columns
    ) == [(2, 150, 200)]
    assert collect_tuples(
        deliver(tracking.salary_changes, [late])["salary_changes"], *columns
    ) == [(3, 150, 200)]


def test_live_openings_applies_updates_and_ignores_stale_rows(spark, deliver):
    build_stream = partial(
        tracking.live_openings,
        raw_jobs=make_df(spark, "raw_jobs", [stored("a"), stored("b", country=" ")]),
    )
    update, older, newer = feed(
        [
            make_posting_on_day(5, work_type="Onsite"),
            make_posting_on_day(1, work_type="Hybrid"),
            make_posting_on_day(6, "b", work_type=None),
        ]
    )
    assert collect_tuples(deliver(build_stream, [update])["openings"]) == [
        ("USA", "Onsite", 1, 1),
        ("Unknown Country", "Remote", 1, 0),
    ]
    assert collect_tuples(deliver(build_stream, [older, newer])["openings"]) == [
        ("USA", "Onsite", 1, 1),
        ("USA", "Unknown", 1, 1),
    ]


def test_weekly_demand_counts_job_once_despite_duplicate_and_late_rows(deliver):
    first, *remaining = feed(
        [make_posting_on_day(day, job_description="SQL") for day in (7, 8, 8, 0)]
    )
    deliver(tracking.weekly_skill_demand, [first])
    demand_df = deliver(tracking.weekly_skill_demand, remaining)["weekly_skill_demand"]
    assert [(week.day, *values) for week, *values in collect_tuples(demand_df)] == [
        (1, "SQL", 1, 1),
        (8, "SQL", 3, 1),
    ]


def test_single_file_is_processed_exactly_once_across_micro_batches(
    spark, tables, tmp_path
):
    data_dir = tables(posting_feed=feed([make_posting_on_day(day) for day in range(7)]))
    for _ in range(2):
        assert collect_tuples(
            streams.stream_latest_postings(spark, data_dir, str(tmp_path)), "sightings"
        ) == [(7,)]
        assert open_store(spark, str(tmp_path)).version == 3


@pytest.fixture(scope="module")
def shuffled_dir(tmp_path_factory):
    """Return a directory of edge-case tables with the feed rows randomly ordered across four files."""
    data_dir = tmp_path_factory.mktemp("shuffled")
    rows_by_table = make_edge_case_tables()
    feed_rows = rows_by_table.pop("posting_feed")
    random.Random(2).shuffle(feed_rows)
    for name in rows_by_table:
        pq.write_table(
            make_arrow_table(name, rows_by_table[name]), data_dir / f"{name}.parquet"
        )
    for part in range(4):
        pq.write_to_dataset(
            make_arrow_table("posting_feed", feed_rows[part::4]),
            data_dir / "posting_feed.parquet",
        )
    return str(data_dir)


def test_csv_ingestion_builds_marts_and_updates_them_from_new_files(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "output")
    input_dir.mkdir()

    def write_csv(day, *postings):
        path = input_dir / f"day_{day}.csv"
        path.write_text(make_csv_text(postings))
        os.utime(path, (BASE_TIMESTAMP.replace(day=day, tzinfo=UTC).timestamp(),) * 2)

    def run_ingest():
        return collect_tuples(
            streams.ingest_csv_folder(spark, str(input_dir), output_dir),
            "file_name",
            "reasons",
        )

    with pytest.raises(FileNotFoundError):
        run_ingest()
    write_csv(
        1,
        make_posting("a", job_description="SQL"),
        make_posting("b", job_description="SQL and Git"),
    )
    assert run_ingest() == [("day_1.csv", "")]

    write_csv(2, make_posting("a", salary_max="400"))
    write_csv(3, make_posting("c", title=None, job_description="AWS"))
    rejected_file = ("day_3.csv", "'title' contains null values; null_title")
    assert (
        run_ingest()
        == run_ingest()
        == [("day_1.csv", ""), ("day_2.csv", ""), rejected_file]
    )
    jobs_df = open_store(spark, f"{output_dir}/raw")["raw_jobs"]
    assert collect_tuples(jobs_df, "job_id", "is_parsed", "ingested_at") == [
        ("a", True, BASE_TIMESTAMP.replace(day=2)),
        ("b", True, BASE_TIMESTAMP),
    ]
    for marts_dir in (f"{output_dir}/analytics", None):
        demand_df = reporting.skill_demand(spark, output_dir, marts_dir)
        assert collect_tuples(demand_df, "skill_name", "job_count", "avg_salary") == [
            ("Git", 1, 150),
            ("SQL", 2, 200),
        ]
    assert open_store(spark, f"{output_dir}/analytics").version == 2


def test_late_file_adds_skills_without_overwriting_newer_data(spark, deliver):
    build_stream = partial(
        ingest.gated_ingest,
        raw_jobs=make_df(spark, "raw_jobs", []),
        job_skills=make_df(spark, "job_skills", pairs(a=["SQL"])),
    )
    older, newer = make_landing_files(
        *(
            make_csv_text([make_posting("a", job_description=text)])
            for text in ("Git", "SQL and AWS")
        )
    )
    deliver(build_stream, [newer], "landing_files")
    snapshot = deliver(build_stream, [older], "landing_files")
    assert collect_tuples(snapshot["raw_jobs"], "job_description", "file_id") == [
        ("SQL and AWS", 2)
    ]
    assert collect_tuples(snapshot["job_skills"]) == [
        ("a", "AWS"),
        ("a", "Git"),
        ("a", "SQL"),
    ]


@pytest.mark.parametrize("after_commit", [False, True])
@pytest.mark.parametrize(
    ("define", "table"),
    [
        (aggregates.latest_postings, "current_postings"),
        (tracking.listing_spells, "listing_spells"),
    ],
)
def test_rows_are_counted_exactly_once_on_crash_before_or_after_commit(
    deliver, monkeypatch, define, table, after_commit
):
    original_publish = Snapshot.publish

    def failing_publish(snapshot, **metadata):
        if after_commit:
            original_publish(snapshot, **metadata)
        raise ConnectionError

    rows = feed(
        [make_posting_on_day(0), make_posting_on_day(1), make_posting_on_day(2)]
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Snapshot, "publish", failing_publish)
        deliver(define, rows[:2])
    assert collect_tuples(deliver(define, rows[2:])[table], "sightings") == [(3,)]


def test_state_store_writes_changelog_without_changing_session_config(
    spark, deliver, tmp_path
):
    deliver(aggregates.latest_postings, feed([make_posting_on_day(0)]))
    assert any(tmp_path.glob("stream_checkpoint/state/**/*.changelog"))
    assert all(spark.conf.get(name, None) is None for name in STATE_SETTINGS)
