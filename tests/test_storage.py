"""Tests for the table store, landing zone, database and shared folder."""

import json
from datetime import date, datetime

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, raise_error

from jobmart.schemas import POSTING_FIELDS
from jobmart.sources import store
from jobmart.sources.files import Folder, TaskFolder
from jobmart.sources.landing import land_batches, read_batches
from jobmart.sources.reports import save_reports
from jobmart.sources.store import Append, SetFlag, Upsert, open_store
from jobmart.workspace import (
    CHECKPOINT_SETTING,
    resolve_output_folder,
    scratch_folder,
    get_shared_folder,
)
from tests.support import feed, make_df, make_posting, collect_tuples

# Synthetic strings that are often lost or altered during serialization.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " padded ",
    "a,b",
    '"',
    '""',
    '"quoted"',
    'a\\"b',
    "ends in \\",
    "\r",
    "a\rb",
    "a\r\nb",
    "\n",
    "\t",
    "#comment",
    "\x00",
    "\x01",
    "﻿mark",
    "007",
    "N/A",
    "null",
    "é😀 ",
    "long " * 30_000,
]


def crash(*_, **__):
    raise ConnectionError


@pytest.fixture
def rows(spark):
    return lambda **values: spark.createDataFrame(
        pa.table({"key": list(values), "value": list(values.values())})
    )


@pytest.fixture
def tables_at(spark, tmp_path):
    return lambda **options: open_store(spark, str(tmp_path), **options)


@pytest.mark.parametrize("bucket_by", [None, "key"])
def test_commits_apply_in_order_and_old_versions_stay_readable(
    spark, rows, tables_at, bucket_by
):
    snapshot = tables_at(initial={"t": rows(a=1, b=1)})
    snapshot = snapshot.commit(
        {"t": Upsert(rows(b=2, c=2), ["key"], bucket_by=bucket_by)}, step="first"
    )
    snapshot = snapshot.commit(
        {"t": Upsert(rows(c=3, d=3), ["key"], removed=rows(a=0))}
    )
    snapshot.commit({"t": Upsert(rows(a=4, d=4), ["key"], removed=rows(c=0))})

    latest = tables_at()
    assert (
        collect_tuples(latest["t"])
        == collect_tuples(spark.sql(latest.as_sql("t")))
        == [("a", 4), ("b", 2), ("d", 4)]
    )
    assert collect_tuples(latest.read("t", lambda df: df.where("key != 'b'"))) == [
        ("a", 4),
        ("d", 4),
    ]
    assert (latest.version, latest.notes) == (3, {"step": "first"})
    assert collect_tuples(tables_at(version=1)["t"]) == [("a", 1), ("b", 2), ("c", 2)]
    assert collect_tuples(latest.commit({"t": Append(rows(e=5))})["t"]) == [
        ("a", 4),
        ("b", 2),
        ("d", 4),
        ("e", 5),
    ]


def test_upsert_writes_only_changed_rows_until_compaction(
    spark, rows, tables_at, monkeypatch
):
    monkeypatch.setattr(store, "MAX_PARTS", 3)
    snapshot = tables_at().commit({"t": rows(a=0, b=0, c=0)})
    written_counts = []
    for value in range(1, 5):
        snapshot = snapshot.commit({"t": Upsert(rows(a=value), ["key"])})
        written_counts.append(spark.read.parquet(snapshot.paths("t")[-1]).count())
    assert written_counts == [1, 1, 3, 1]
    assert collect_tuples(snapshot["t"]) == [("a", 4), ("b", 0), ("c", 0)]


def test_set_flag_updates_existing_rows_without_rewriting_files(
    spark, rows, tables_at, monkeypatch
):
    monkeypatch.setattr(store, "MAX_PARTS", 3)
    before = tables_at(initial={"t": rows(a=False, b=None)}).commit(
        {"t": Upsert(rows(c=False), ["key"], None, "key")}
    )
    snapshot = before.commit({"t": SetFlag("value")})
    assert snapshot.paths("t") == before.paths("t")
    expected = [("a", True), ("b", None), ("c", True)]
    for key in "de":
        snapshot = snapshot.commit(
            {"t": Upsert(rows(**{key: False}), ["key"], None, "key")}
        )
        expected.append((key, False))
        assert (
            collect_tuples(tables_at()["t"])
            == collect_tuples(spark.sql(snapshot.as_sql("t")))
            == expected
        )


def test_failed_and_unpublished_commits_are_invisible_to_readers(rows, tables_at):
    snapshot = tables_at().commit({"t": rows(a=1), "u": rows(a=1)})
    snapshot.prepare({"t": rows(a=2)})
    with pytest.raises(Exception, match="disk full"):
        snapshot.commit(
            {
                "t": rows(a=3),
                "u": rows(a=3).withColumn(
                    "value", raise_error("disk full").cast("long")
                ),
            }
        )
    assert (
        collect_tuples(tables_at()["t"])
        == collect_tuples(tables_at()["u"])
        == [("a", 1)]
    )


def test_superseded_paths_exclude_current_and_pending_paths(rows, tables_at, tmp_path):
    first = tables_at().commit({"t": rows(a=1), "u": rows(a=1)})
    second = first.commit({"t": rows(a=2), "u": Append(rows(b=2))})
    second.prepare({"t": rows(a=3)})
    (tmp_path / "t" / "notes").mkdir()
    assert tables_at().superseded_paths() == first.paths("t")


def test_concurrent_commit_is_rejected(rows, tables_at):
    first, second = tables_at(), tables_at()
    first.commit({"t": rows(a=1)})
    with pytest.raises(FileExistsError):
        second.commit({"t": rows(a=2)})
    assert collect_tuples(tables_at()["t"]) == [("a", 1)]


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet"])
def test_landing_round_trip_preserves_values(spark, tmp_path, file_format):
    feed_df = make_df(
        spark,
        "posting_feed",
        feed([dict.fromkeys(POSTING_FIELDS, text) for text in EDGE_CASE_TEXTS]),
    )
    land_batches(feed_df, str(tmp_path), file_format)
    assert collect_tuples(
        read_batches(spark, str(tmp_path), file_format), *POSTING_FIELDS
    ) == collect_tuples(feed_df, *POSTING_FIELDS)


def test_relanding_replaces_only_the_batch_partition(spark, tmp_path, monkeypatch):
    overrides = {"fetched_at": datetime(2026, 6, 5, 1, 2, 3, 450_000)}

    def land_and_read(*batches):
        land_batches(make_df(spark, "posting_feed", feed(*batches)), str(tmp_path))
        return collect_tuples(
            read_batches(spark, str(tmp_path)), "batch_id", "batch_name", "job_id"
        )

    land_and_read([make_posting("a", **overrides)], [make_posting("b", **overrides)])
    unchanged_row = (2, "raw_jobs_20260605_010203", "b")
    assert land_and_read([make_posting("c", **overrides)]) == [
        (1, "raw_jobs_20260605_010203", "c"),
        unchanged_row,
    ]
    assert land_and_read([make_posting("d")]) == [
        (1, "raw_jobs_20260602_000000", "d"),
        unchanged_row,
    ]
    assert len(list(tmp_path.glob("*/batch_id=1/*/*.csv"))) == 3

    monkeypatch.setattr(store.Snapshot, "publish", crash)
    with pytest.raises(ConnectionError):
        land_and_read([make_posting("e")])
    assert collect_tuples(read_batches(spark, str(tmp_path)), "job_id") == [
        ("b",),
        ("d",),
    ]
    assert {path.read_text().split("\n")[0] for path in tmp_path.rglob("*.csv")} == {
        ",".join(POSTING_FIELDS)
    }


def test_save_reports_prevents_path_traversal(rows, tmp_path):
    folder = tmp_path / "quality reports é"
    save_reports(rows(**{"../up": 1}), str(folder), col("key"))
    (report_path,) = tmp_path.rglob("*.json")
    assert report_path.parent == folder
    assert json.loads(report_path.read_text()) == {"key": "../up", "value": 1}


def test_failed_task_write_preserves_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path)).for_tasks()
    with folder.write("report.json") as file:
        file.write(b"whole")
    with pytest.raises(ConnectionError), folder.write("report.json") as file:
        crash(file.write(b"ha"))
    assert Folder(spark, str(tmp_path)).names() == ["report.json"]
    assert (tmp_path / "report.json").read_text() == "whole"


def test_task_folder_uses_session_s3_config():
    # The endpoint and credentials are dummy values.
    s3_config = {
        "endpoint": "store.test",
        "endpoint.region": "north",
        "access.key": "id",
        "secret.key": "hush",
    }
    folder = TaskFolder(
        "s3a://bucket/a%20b",
        {f"fs.s3a.{name}": value for name, value in s3_config.items()},
    )
    filesystem, path = folder.location
    assert path == "bucket/a b" and "hush" not in repr(folder)
    assert set(s3_config.values()) <= set(
        map(str, filesystem.__reduce__()[1][0].values())
    )


def test_default_output_folders_are_unique_and_under_checkpoint_dir(
    spark, settings, tmp_path
):
    get_shared_folder(spark)
    settings(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            CHECKPOINT_SETTING: str(tmp_path),
        }
    )
    first, second = (resolve_output_folder(spark, None, "job") for _ in range(2))
    assert first != second
    assert first.startswith(f"{tmp_path}/")


def test_scratch_folder_is_cleaned_up_on_exit(spark):
    with scratch_folder(spark) as scratch_dir:
        spark.range(1).write.parquet(f"{scratch_dir}/table")
        assert Folder(spark, scratch_dir).names() == ["table"]
    assert Folder(spark, scratch_dir).names() == []
