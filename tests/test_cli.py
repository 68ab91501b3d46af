"""Tests for the command-line interface."""

import pytest

from jobmart import cli
from tests.support import feed, pairs, make_posting, stored, collect_tuples


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda master: spark)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.JOBS) <= set(capsys.readouterr().out.split())


def test_passes_options_to_job_and_saves_result(spark, tables, tmp_path):
    data_dir = tables(raw_jobs=[stored("a"), stored("b", country="UK")])
    assert (
        cli.main(
            [
                "filtered_jobs",
                data_dir,
                "--country",
                "UK",
                "--save",
                f"{tmp_path}/result",
            ]
        )
        == 0
    )
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/result"), "job_id") == [
        ("b",)
    ]


def test_reports_read_latest_validated_marts(tables, tmp_path, capsys):
    for job_skills, status in (
        (pairs(a=["Git"]), 0),
        (pairs(a=["AWS"], gone=["AWS"]), 1),
    ):
        data_dir = tables(raw_jobs=[stored("a")], job_skills=job_skills)
        assert (
            cli.main(["publish_tested_marts", data_dir, "--output-dir", str(tmp_path)])
            == status
        )
    assert cli.main(["skill_demand", "--marts-dir", str(tmp_path)]) == 0
    stdout = capsys.readouterr().out
    assert "Git" in stdout and "AWS" not in stdout
    with pytest.raises(SystemExit):
        cli.main(["skill_demand"])


@pytest.mark.parametrize(("title", "status"), [("Engineer", 0), (None, 1)])
def test_quality_gate_result_sets_exit_status(tables, tmp_path, title, status):
    data_dir = tables(posting_feed=feed([make_posting("a", title=title)]))
    assert (
        cli.main(
            [
                "batch_quality_gate",
                data_dir,
                "--as-of",
                "2026-07-01",
                "--output-dir",
                str(tmp_path),
            ]
        )
        == status
    )
    assert (tmp_path / "batch_1_quality.json").exists()
