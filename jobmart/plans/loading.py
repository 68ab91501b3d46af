"""Jobs that upsert batches and files into the raw table, and the end-to-end ELT pipeline from feed to marts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from jobmart.operators import merging
from jobmart.operators.gate import with_file_report
from jobmart.operators.history import build_posting_versions
from jobmart.operators.marts import fact_with_skills
from jobmart.operators.matching import with_pair_count
from jobmart.plans.inputs import (
    posting_feed,
    read_raw_tables,
    read_split_files,
    read_raw_tables_or_empty,
    read_stored_jobs,
)
from jobmart.rules import DEFAULT_RULES, REPORTING_DATE, QualityRules
from jobmart.schemas import RAW_TABLES
from jobmart.sources.inputs import read_table
from jobmart.sources.store import Snapshot, open_store
from jobmart.workflows.archiving import archive_expired, union_live_and_archived
from jobmart.workflows.elt import EltRun, Stage
from jobmart.workflows.loading import load_feed, load_files, load_json_files
from jobmart.workflows.publishing import Namespaces
from jobmart.workflows.validation import quarantine_invalid_rows
from jobmart.workspace import resolve_output_folder, spread

# Archival runs on the first of each month. These are the runs due by the reporting date.
MONTHLY_SWEEPS = (date(2026, 6, 1), REPORTING_DATE)


def elt_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: QualityRules = DEFAULT_RULES,
    namespaces: Namespaces | None = None,
) -> DataFrame:
    """Land, validate and merge the feed, extract skills, and rebuild and test the marts.

    Returns the published fact table with each job's skills joined by '|'. `rules.as_of` is the logical
    run time. Failed assertions are logged and saved as the run's result; the marts stay published.
    """
    folder = resolve_output_folder(spark, output_dir, "elt")
    feed = posting_feed(spark, data_dir)
    run = EltRun(
        feed,
        *read_raw_tables_or_empty(spark, data_dir),
        folder,
        rules,
        namespaces=namespaces
    )
    run.start()
    marts = run.analytics()
    return fact_with_skills(
        marts["fct_jobs"], marts["bridge_job_skills"], marts["dim_skills"]
    )


def elt_resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: QualityRules = DEFAULT_RULES,
) -> DataFrame:
    """Run the pipeline with simulated interruptions and return each job's final load and parse state.

    The run stops after the merge and again after the job-skill pairs are stored. Each restart recovers
    its progress from the output folder alone. The final restart is a no-op.
    """
    folder = resolve_output_folder(spark, output_dir, "elt")
    for stop_after in (Stage.MERGED, Stage.PAIRS_STORED, None, None):
        run = EltRun(
            posting_feed(spark, data_dir),
            *read_raw_tables_or_empty(spark, data_dir),
            folder,
            rules
        )
        run.start(stop_after)
    raw_tables = run.raw()
    jobs = raw_tables["raw_jobs"].select(
        "job_id", "is_parsed", "ingested_at", "times_loaded"
    )
    return with_pair_count(jobs, raw_tables["job_skills"])


def load_landing_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each landing CSV file into the raw table atomically, bypassing the quality gate."""
    tables = _raw_store(spark, data_dir, output_dir, "file_id")
    return load_files(tables, read_split_files(spark, data_dir))["raw_jobs"]


def load_landing_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load landing JSON Lines files into the raw table, quarantining corrupt lines."""
    tables = _raw_store(spark, data_dir, output_dir, "file_id")
    return load_json_files(
        tables, spread(read_table(spark, data_dir, "landing_files"))
    )["raw_jobs"]


def upsert_postings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: QualityRules = DEFAULT_RULES,
) -> DataFrame:
    """Upsert accepted feed batches into the raw table by job id. The latest batch takes precedence."""
    tables = _raw_store(spark, data_dir, output_dir, "batch_id")
    return load_feed(tables, posting_feed(spark, data_dir), rules)["raw_jobs"]


def upsert_after_quarantine(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: QualityRules = DEFAULT_RULES,
) -> DataFrame:
    """Quarantine invalid feed rows and upsert the rest, so that one bad row does not fail its whole batch.

    A batch whose remaining rows exceed a length limit is still rejected.
    """
    tables = quarantine_invalid_rows(
        _raw_store(spark, data_dir, output_dir, "batch_id"),
        posting_feed(spark, data_dir),
        rules,
    )
    return load_feed(tables, tables["valid_rows"], rules)["raw_jobs"]


def landing_file_verdicts(
    spark: SparkSession, data_dir: str, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Dry-run the gated load, reporting whether each landing CSV file would be accepted and any rejection reason."""
    evaluated_files = merging.evaluate_files(
        with_file_report(read_split_files(spark, data_dir), rules), gated=True
    )
    return evaluated_files.select(*merging.FILE_LOG_COLUMNS)


def load_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each batch's violations of the raw table's key, not-null and length constraints."""
    counts = merging.count_constraint_violations(
        posting_feed(spark, data_dir), "batch_id"
    )
    return counts.selectExpr(
        "batch_id",
        "explode(violations) AS (rule_name, violations)",
        "loadable AS batch_loadable",
    )


def batch_load_counts(
    spark: SparkSession, data_dir: str, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return the run log: per-batch counts of inserted, changed and unchanged rows and extracted skills."""
    feed = posting_feed(spark, data_dir)
    decisions = merging.get_batch_decisions(feed, rules)
    accepted_rows = merging.accepted_feed_rows(spread(feed), decisions)
    return merging.compute_load_counts(
        read_stored_jobs(spark, data_dir), accepted_rows, decisions.rows
    )


def posting_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of the versions that upserts overwrite, with change times and changed fields."""
    return build_posting_versions(posting_feed(spark, data_dir))


def archive_expired_postings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sweeps: Sequence[date] = MONTHLY_SWEEPS,
    max_age_days: int = DEFAULT_RULES.stale_days,
) -> DataFrame:
    """For each date in `sweeps`, move stale postings and their skills from the raw tables to an archive.

    Returns every job, live or archived, with its archive date and its number of stored job-skill pairs.
    """
    live_tables = dict(zip(RAW_TABLES, read_raw_tables(spark, data_dir)))
    tables = open_store(
        spark, resolve_output_folder(spark, output_dir, "raw"), live_tables
    )
    for archive_date in sweeps:
        tables = archive_expired(tables, archive_date, max_age_days)
    return union_live_and_archived(tables)


def _raw_store(
    spark: SparkSession, data_dir: str, output_dir: str | None, delivery_key: str
) -> Snapshot:
    stored_jobs = merging.with_null_delivery_key(
        read_stored_jobs(spark, data_dir), delivery_key
    )
    return open_store(
        spark,
        resolve_output_folder(spark, output_dir, "raw"),
        {"raw_jobs": stored_jobs},
    )
