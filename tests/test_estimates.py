"""Tests that approximate jobs stay within their documented error bounds."""

import math
from collections import defaultdict
from datetime import timedelta

import pytest

from jobmart.plans import market, modelling, modelling_sql
from tests.support import collect_dicts, read_rows, run_sql


def is_near_quantile(estimate, sorted_values, quantile):
    """Return whether the estimate is within 1% rank error of the target quantile."""
    size = len(sorted_values)
    min_rank = max(1, math.floor((quantile - 0.01) * size))
    max_rank = min(size, math.ceil((quantile + 0.01) * size) + 1)
    return sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_approx_imputed_salaries_within_error_bounds(spark, any_dir):
    jobs = {
        row["job_id"]: row
        for row in run_sql(modelling_sql.STAGED_JOBS, any_dir).to_pylist()
    }
    imputed_rows = collect_dicts(modelling.approx_imputed_salaries(spark, any_dir))
    assert sorted(row["job_id"] for row in imputed_rows) == sorted(jobs)
    for salary_col, source_col in (
        ("salary_min", "min_source"),
        ("salary_max", "max_source"),
    ):
        observed_salaries = defaultdict(list)
        for job in sorted(
            (job for job in jobs.values() if job[salary_col] is not None),
            key=lambda job: job[salary_col],
        ):
            observed_salaries["title", job["title"]].append(float(job[salary_col]))
            observed_salaries["overall", None].append(float(job[salary_col]))
        imputed_by_group = {}
        for row in imputed_rows:
            job = jobs[row["job_id"]]
            if job[salary_col] is not None:
                assert (row[source_col], row[salary_col]) == (
                    "own",
                    float(job[salary_col]),
                )
                continue
            group = next(
                group
                for group in (("title", job["title"]), ("overall", None))
                if observed_salaries[group]
            )
            assert row[source_col] == group[0]
            assert row[salary_col] == imputed_by_group.setdefault(
                group, row[salary_col]
            )
            assert is_near_quantile(row[salary_col], observed_salaries[group], 0.5)


def test_approx_salary_percentiles_within_error_bounds(spark, any_dir):
    groups = defaultdict(list)
    for job in run_sql(modelling_sql.STAGED_JOBS, any_dir).to_pylist():
        if (
            job["currency"]
            and (job["salary_min"] or 0) > 0
            and (job["salary_max"] or 0) > 0
        ):
            for period in (
                "All",
                f"{job['posted_date']:%Y-%m}" if job["posted_date"] else "Unknown",
            ):
                groups[job["currency"], period].append(
                    float(job["salary_min"] + job["salary_max"]) / 2
                )
    result = collect_dicts(market.approx_salary_percentiles(spark, any_dir))
    rows_by_key = {
        (row["currency"], row["posting_period"], row["pct"]): row for row in result
    }
    assert len(result) == 5 * len(groups)
    for group, salaries in groups.items():
        percentile_rows = [rows_by_key[*group, pct] for pct in (10, 25, 50, 75, 90)]
        assert all(row["job_count"] == len(salaries) for row in percentile_rows)
        assert all(
            is_near_quantile(row["salary"], sorted(salaries), row["pct"] / 100)
            for row in percentile_rows
        )
        assert [row["salary"] for row in percentile_rows] == sorted(
            row["salary"] for row in percentile_rows
        )


@pytest.mark.parametrize("folder", ["large_sample_dir", "awkward_dir", "empty_dir"])
def test_approx_feed_reach_within_error_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    groups = defaultdict(list)
    for row in read_rows(data_dir, "posting_feed"):
        day = row["fetched_at"].date()
        source = row["source_name"]
        week = str(day - timedelta(days=day.weekday()))
        subtotals = [
            ("source", source, "All"),
            ("week", "All", week),
            ("total", "All", "All"),
        ]
        for group in (("source_week", source, week), *subtotals):
            groups[group].append(row)
    result = collect_dicts(market.approx_feed_reach(spark, data_dir))
    assert len(result) == len(groups)
    for agg_row in result:
        rows = groups[agg_row["grain"], agg_row["source_name"], agg_row["fetch_week"]]
        companies = {(row["company_name"] or "").strip(" ") for row in rows} - {""}
        assert agg_row["row_count"] == len(rows)
        assert agg_row["distinct_jobs"] == pytest.approx(
            len({row["job_id"] for row in rows} - {None}), rel=0.05, abs=2
        )
        assert agg_row["distinct_companies"] == pytest.approx(
            len(companies), rel=0.05, abs=2
        )
