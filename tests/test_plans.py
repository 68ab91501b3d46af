"""Test physical plan properties that affect performance on large tables."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from jobmart.learning import suggestions
from jobmart.operators import skew
from jobmart.operators.gate import batch_failures
from jobmart.operators.merging import get_batch_decisions
from jobmart.operators.skew import USAGE_COUNT, SizedTable
from jobmart.plans import (
    extraction,
    landing,
    loading,
    modelling,
    predictions,
    quality,
    reporting,
    skills,
)
from jobmart.plans.inputs import posting_feed
from jobmart.schemas import POSTING_FIELDS
from jobmart.sources.store import open_store
from jobmart.workflows.enrichment import append_new_job_skills
from jobmart.workflows.loading import build_jobs_upsert
from tests.support import (
    make_arrow_table,
    feed,
    make_df,
    pairs,
    physical_plan,
    make_posting,
    stored,
    collect_tuples,
)


@pytest.fixture
def readable_only(tmp_path):
    """Return a table writer that gives every unlisted column the wrong type, so scanning that column fails."""
    rows_by_table = {
        "raw_jobs": [stored(f"j{i}", salary_min=i % 2 * "100") for i in range(3000)],
        "job_skills": pairs(j1=["SQL"]),
        "posting_feed": feed([make_posting("j1", job_description="SQL")]),
    }

    def write(*columns):
        for name in rows_by_table:
            table = make_arrow_table(name, rows_by_table[name])
            invalid_values = [0.5] * len(table)
            mistyped = {
                column: table[column] if column in columns else invalid_values
                for column in table.schema.names
            }
            pq.write_table(pa.table(mistyped), tmp_path / f"{name}.parquet")
        return str(tmp_path)

    return write


def count_keyed_shuffles(plan):
    return len(re.findall(r"Arguments: (?:hash|range)partitioning", plan))


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (modelling.dim_companies, "company_name"),
        (modelling.salary_medians, "title salary_min salary_max"),
        (reporting.work_type_share, "city state country work_type"),
        (skills.job_skills_json, "job_id skill_name"),
        (extraction.match_default_skills, "row_id job_id job_description"),
    ],
)
def test_scans_prune_unused_columns(spark, readable_only, job, columns):
    assert collect_tuples(job(spark, readable_only(*columns.split())))
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        job(spark, readable_only(*columns.split()[:-1])).write.format("noop").mode(
            "append"
        ).save()


def test_salting_skewed_title_preserves_column_pruning(
    spark, readable_only, no_broadcasts
):
    imputed_df = modelling.impute_title_only(
        spark, readable_only("job_id", "title", "salary_min", "salary_max")
    )
    assert "_salt" in physical_plan(imputed_df)
    assert len(collect_tuples(imputed_df)) == 3000


def test_batch_decisions_prune_description_column(spark, readable_only):
    feed_df = posting_feed(spark, readable_only("batch_id", *POSTING_FIELDS[:-1]))
    assert collect_tuples(get_batch_decisions(feed_df).rows) == [(1, 1, True, "")]


def test_batch_validation_avoids_collect_aggregates(spark, sample_dir):
    assert "collect_" not in physical_plan(
        batch_failures(posting_feed(spark, sample_dir))
    )


def test_stored_tables_are_merged_read_and_joined_without_shuffle(
    spark, tmp_path, no_broadcasts
):
    initial_tables = {
        "raw_jobs": make_df(spark, "raw_jobs", [stored("a")]),
        "job_skills": make_df(spark, "job_skills", []),
    }
    store = open_store(spark, str(tmp_path), initial_tables)
    for job_id in "abb":
        incoming_skills = SizedTable.of(
            make_df(spark, "job_skills", pairs(**{job_id: ["SQL", "Git"]}))
        )
        jobs_upsert = build_jobs_upsert(make_df(spark, "raw_jobs", [stored(job_id)]))
        store = store.commit(
            {
                "raw_jobs": jobs_upsert,
                "job_skills": append_new_job_skills(store, incoming_skills),
            }
        )

    assert not re.search("Exchange|SortMergeJoin", physical_plan(store["raw_jobs"]))
    skill_counts_df = store["raw_jobs"].join(
        store["job_skills"].groupBy("job_id").count(), "job_id"
    )
    assert count_keyed_shuffles(physical_plan(skill_counts_df)) == 0
    assert collect_tuples(skill_counts_df, "job_id", "count") == [("a", 2), ("b", 2)]
    # Incoming job-skill pairs are shuffled twice: as IDs and as full rows. Stored pairs are not shuffled.
    assert (
        count_keyed_shuffles(
            physical_plan(append_new_job_skills(store, incoming_skills).rows)
        )
        == 2
    )


@pytest.mark.parametrize(
    "job",
    [reporting.job_details, reporting.workbook_extract, reporting.salary_box_stats],
)
def test_reports_detect_hot_keys_without_evaluating_join_inputs(
    spark, tables, no_broadcasts, monkeypatch, job
):
    captured_dfs = []
    original_hot_keys = skew.hot_keys
    monkeypatch.setattr(
        skew,
        "hot_keys",
        lambda df, *args: captured_dfs.append(df) or original_hot_keys(df, *args),
    )
    job(
        spark,
        tables(
            raw_jobs=[stored("a"), stored("b", salary_min=None)],
            job_skills=pairs(a=["SQL"]),
        ),
    )
    assert captured_dfs and all(
        USAGE_COUNT in df.columns and "Scan parquet" not in physical_plan(df)
        for df in captured_dfs
    )


def test_suggestions_do_not_shuffle_candidates_or_sort_full_rule_lists(
    spark, tables, monkeypatch
):
    captured_dfs = []
    original_best_skills = suggestions._best_skills
    monkeypatch.setattr(
        suggestions,
        "_best_skills",
        lambda *args: captured_dfs.append(original_best_skills(*args))
        or captured_dfs[0],
    )
    data_dir = tables(
        raw_jobs=map(stored, "ab"), job_skills=pairs(a=["SQL"], b=["SQL", "Git", "AWS"])
    )
    assert collect_tuples(predictions.skill_suggestions(spark, data_dir))
    plan = physical_plan(captured_dfs[0])
    aggregate_inputs = re.findall(r"ObjectHashAggregate\nInput .*", plan)
    assert aggregate_inputs and not any(
        "rules#" in columns for columns in aggregate_inputs
    )
    (shuffled_columns,) = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert re.findall(r"(\w+)#", shuffled_columns) == ["skills", "jobs"]


def test_pending_filter_is_pushed_down(spark, sample_dir):
    plan = physical_plan(extraction.pending_postings(spark, sample_dir))
    assert re.search(r"PushedFilters: .*EqualTo\(is_parsed", plan)


@pytest.mark.parametrize(
    "job",
    [
        modelling.fct_jobs,
        reporting.job_details,
        extraction.match_default_skills,
        landing.read_landing_csv_by_name,
        loading.landing_file_verdicts,
        quality.expectation_suite,
    ],
)
def test_row_level_jobs_have_no_keyed_shuffles(spark, sample_dir, job):
    assert count_keyed_shuffles(physical_plan(job(spark, sample_dir))) == 0


@pytest.mark.parametrize(
    "job", [loading.landing_file_verdicts, quality.expectation_suite]
)
def test_files_are_parsed_once_into_lines_header_and_records(spark, sample_dir, job):
    assert physical_plan(job(spark, sample_dir)).count("regexp_extract_all") == 3


def test_job_skills_are_shuffled_once_for_deduplication_join_and_aggregation(
    spark, sample_dir, no_broadcasts
):
    assert (
        count_keyed_shuffles(physical_plan(skills.skill_job_matrix(spark, sample_dir)))
        == 2
    )


@pytest.mark.parametrize(
    "job",
    [
        extraction.match_default_skills,
        extraction.match_skill_aliases,
        extraction.match_skill_phrases,
    ],
)
def test_descriptions_are_tokenized_once(spark, sample_dir, job):
    assert physical_plan(job(spark, sample_dir)).count("regexp_extract_all") == 1
