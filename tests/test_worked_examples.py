"""Small test cases with hand-computed expected results."""

import random
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from jobmart.operators.gate import batch_reports
from jobmart.operators.profiling import null_rates
from jobmart.operators.staging import stage_jobs
from jobmart.plans import modelling, reporting
from jobmart.rules import QualityRules
from tests.support import (
    collect_dicts,
    feed,
    make_df,
    pairs,
    make_posting,
    stored,
    collect_tuples,
)

LONDON = {"city": "London", "state": None, "country": "UK"}
SAMPLE_JOBS = [
    stored("j1"),
    stored(
        "j2",
        title=" Engineer ",
        company_name=" Acme",
        salary_min="201",
        salary_max="300",
        work_type="Hybrid",
    ),
    stored("j3", company_name=None, salary_min=None, salary_max="", **LONDON),
    stored(
        "j4",
        title="Analyst",
        company_name="Beta",
        salary_min="50",
        salary_max="80",
        work_type="Onsite",
        **LONDON,
    ),
    stored(
        "j5",
        title="Analyst",
        company_name="Beta",
        salary_min="90",
        salary_max=None,
        work_type=None,
        city=None,
    ),
    stored("j6", title="Architect", company_name="", salary_min=None, salary_max=None),
]
SAMPLE_JOB_SKILLS = pairs(
    j1=["Python", "SQL"], j2=["PySpark", "PostgreSQL"], j3=["SQL", "dbt"], j6=["Python"]
)


def test_all_missing_salaries_give_zero_bounds_and_null_mean(spark, tables):
    data_dir = tables(raw_jobs=[stored("a", salary_min=None, salary_max="")])
    assert collect_tuples(modelling.impute_title_location(spark, data_dir)) == [
        ("a", 0, 0, 0, "zero", "zero")
    ]
    assert collect_tuples(reporting.dashboard_kpis(spark, data_dir)) == [
        (1, 1, 0, None)
    ]


def test_salary_parsing_accepts_only_in_range_ascii_decimals(spark):
    valid_cases = {
        " 70\t": "70",
        "+.5": "0.5",
        "1.005": "1.01",
        "-1.005": "-1.01",
        "2.5E3": "2500",
        "1e-999999999": "0",
    }
    invalid_cases = [
        "",
        " ",
        "85k",
        "72,500",
        "１２",
        "NaN",
        "1d",
        "9999999999.995",
        "1e999999999",
        "\x0170",
        None,
    ]
    jobs_df = make_df(
        spark,
        "raw_jobs",
        [stored(text, salary_min=text) for text in (*valid_cases, *invalid_cases)],
    )
    expected = {
        text: Decimal(value) for text, value in valid_cases.items()
    } | dict.fromkeys(invalid_cases)
    assert dict(collect_tuples(stage_jobs(jobs_df), "job_id", "salary_min")) == expected


@pytest.mark.parametrize("field", ["salary_min", "salary_max", "posted_date"])
def test_strict_staging_rejects_malformed_values_but_allows_empty_values(spark, field):
    empty_values_df = make_df(
        spark, "raw_jobs", [stored("a", **{field: ""}), stored("b", **{field: None})]
    )
    assert collect_tuples(stage_jobs(empty_values_df, strict=True), field) == [
        (None,),
        (None,),
    ]
    with pytest.raises(
        SparkRuntimeException, match=f"Job a has an unreadable {field}: 'soon'"
    ):
        stage_jobs(
            make_df(spark, "raw_jobs", [stored("a", **{field: "soon"})]), strict=True
        ).collect()


def get_quality_report(spark, postings, without=(), **rules):
    (report,) = collect_dicts(
        batch_reports(
            make_df(spark, "posting_feed", feed(postings)).drop(*without),
            QualityRules(**rules),
        )
    )
    return report


def test_salary_parsing_matches_python_decimal_on_random_input(spark):
    def parse_salary(text):
        if (
            re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", text)
            and abs(float(text)) < 1e11
        ):
            rounded = Decimal(text if float(text) else 0).quantize(
                Decimal("0.01"), ROUND_HALF_UP
            )
            return rounded if abs(rounded) < 10**10 else None
        return None

    rng = random.Random(9)
    fragments = [*"0011459..eE+- \t\fd", "995", "99999", "0" * 40]
    texts = {
        "".join(rng.choices(fragments, k=rng.randint(1, 7))) for _ in range(20_000)
    }
    staged_df = stage_jobs(
        make_df(spark, "raw_jobs", [stored(text, salary_min=text) for text in texts])
    )
    assert dict(collect_tuples(staged_df, "job_id", "salary_min")) == {
        text: parse_salary(text) for text in texts
    }


def test_quality_report_lists_failures_and_warnings_in_order(spark):
    report = get_quality_report(
        spark,
        [
            make_posting("a", title=None, work_type="remote", posted_date="2026-02-30"),
            make_posting(
                "a", work_type="Contract", posted_date="2026-07-02", state="NA"
            ),
            make_posting("a", currency="JPY", posted_date="2026-03-02", state=""),
            make_posting("b", posted_date="2026-03-03", work_type=None),
            make_posting("c", posted_date="2026-07-01"),
        ],
        without=["city", "country"],
    )
    assert report["failures"] == [
        "missing required columns: city, country",
        "'title' contains null values",
        "job_id contains 2 duplicate value(s)",
        "work_type has invalid value(s): Contract, remote",
    ]
    assert report["warnings"] == [
        "'state' is 40% null",
        "currency has non-standard value(s): JPY",
        "posted_date has 1 invalid value(s)",
        "posted_date has 1 future-dated record(s)",
        "posted_date has 1 record(s) older than 120 days",
    ]
    assert not report["passed"]


def test_staleness_warning_uses_as_of_date_and_does_not_fail_batch(spark):
    report = get_quality_report(
        spark, [make_posting("a")], as_of=date(2026, 6, 12), stale_days=10
    )
    assert (report["passed"], report["warnings"]) == (
        True,
        ["posted_date has 1 record(s) older than 10 days"],
    )


def test_checks_on_missing_column_are_skipped(spark):
    report = get_quality_report(spark, [make_posting("a")], without=["posted_date"])
    assert (
        report["passed"],
        report["warnings"],
        report["posted_date_quality"]["checked"],
    ) == (True, [], False)


def test_null_rates_round_half_to_even(spark):
    rows = [
        make_posting(str(n), city=None if n < 1 else "A", state=None if n < 3 else "B")
        for n in range(32)
    ]
    rates_df = null_rates(
        make_df(spark, "posting_feed", feed(rows)), "batch_id", ["city", "state"]
    )
    assert collect_tuples(rates_df, "column_name", "null_rate") == [
        ("city", 0.0312),
        ("state", 0.0938),
    ]
