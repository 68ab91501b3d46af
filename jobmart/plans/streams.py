"""Streaming jobs that process all available input and return the final table.

The `stream_*` jobs replay an input table. To monitor a live directory instead, pass `watch_table` to the
same stream definitions and start them.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from jobmart.operators.matching import with_pair_count
from jobmart.plans.inputs import read_raw_tables, read_stored_jobs
from jobmart.rules import DEFAULT_RULES, QualityRules
from jobmart.schemas import RAW_TABLES
from jobmart.sources.inputs import empty_table, read_table, watch_landed_files
from jobmart.sources.store import Snapshot, open_store
from jobmart.streaming import aggregates, ingest, tracking
from jobmart.streaming.backfill import StreamDefinition, replay
from jobmart.workflows.publishing import Namespaces, refresh_marts
from jobmart.workspace import resolve_output_folder


def ingest_csv_folder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: QualityRules = DEFAULT_RULES,
    namespaces: Namespaces | None = None,
) -> DataFrame:
    """Validate, merge and enrich new CSV files in a directory, then rebuild and test the marts.

    Here `data_dir` is the CSV landing directory. The first run starts from empty tables. Later runs
    process only new files, so move a file into the directory only after it is fully written.
    Returns the ingestion log for all files processed so far.
    """
    output_root = resolve_output_folder(spark, output_dir, "elt")
    files_df = watch_landed_files(spark, data_dir)
    empty_tables = (empty_table(spark, name) for name in RAW_TABLES)
    raw_snapshot = ingest.gated_ingest(
        files_df, *empty_tables, rules, report_dir=f"{output_root}/quality"
    ).catch_up(f"{output_root}/raw")
    if "file_log" not in raw_snapshot:
        raise FileNotFoundError(f"No CSV file has landed in {data_dir} yet.")
    refresh_marts(
        raw_snapshot, open_store(spark, f"{output_root}/analytics"), namespaces
    )
    return raw_snapshot["file_log"]


def stream_validated_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: QualityRules = DEFAULT_RULES,
) -> DataFrame:
    """Validate, merge and enrich files as they land. Returns each job with its stored skill count."""
    raw_jobs_df, job_skills_df = read_raw_tables(spark, data_dir)
    define = partial(
        ingest.gated_ingest, raw_jobs=raw_jobs_df, job_skills=job_skills_df, rules=rules
    )
    snapshot = replay(
        spark,
        data_dir,
        "landing_files",
        define,
        resolve_output_folder(spark, output_dir, "stream"),
    )
    return with_pair_count(
        snapshot["raw_jobs"].drop("is_parsed"), snapshot["job_skills"]
    )


def stream_latest_postings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest version of each posting from a feed with duplicate and out-of-order records."""
    return _replay_feed(spark, data_dir, output_dir, aggregates.latest_postings)[
        "current_postings"
    ]


def stream_live_openings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain counts of openings by country and work type as postings move between groups."""
    define = partial(tracking.live_openings, raw_jobs=read_stored_jobs(spark, data_dir))
    return _replay_feed(spark, data_dir, output_dir, define)["openings"]


def stream_skill_demand(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the default skills from incoming postings and aggregate their weekly demand."""
    return _replay_feed(spark, data_dir, output_dir, tracking.weekly_skill_demand)[
        "weekly_skill_demand"
    ]


def stream_source_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: QualityRules = DEFAULT_RULES,
) -> DataFrame:
    """Monitor invalid rows and missing salaries per source over seven-day sliding windows."""
    define = partial(
        aggregates.source_quality,
        sources=read_table(spark, data_dir, "feed_sources"),
        rules=rules,
    )
    return _replay_feed(spark, data_dir, output_dir, define)["source_quality"]


def stream_salary_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect changes in advertised salary between successive versions of a posting."""
    return _replay_feed(spark, data_dir, output_dir, tracking.salary_changes)[
        "salary_changes"
    ]


def stream_listing_spells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize postings to measure listing duration. A gap of more than seven days ends a session."""
    sessions_df = _replay_feed(spark, data_dir, output_dir, tracking.listing_spells)[
        "listing_spells"
    ]
    return sessions_df.withColumn("source_count", size("sources").cast("bigint")).drop(
        "sources"
    )


def _replay_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None, define: StreamDefinition
) -> Snapshot:
    return replay(
        spark,
        data_dir,
        "posting_feed",
        define,
        resolve_output_folder(spark, output_dir, "stream"),
    )
