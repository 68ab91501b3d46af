"""Readers for the input tables shared by most jobs.

A data directory holds each input table as `<name>.parquet`. Once a run has used it as its output
directory, the two raw tables written to `raw/` take precedence over the input tables of the same name.
"""

from pyspark.sql import DataFrame, SparkSession

from jobmart.operators.staging import stage_jobs
from jobmart.schemas import POSTING_FIELDS, RAW_TABLES
from jobmart.sources.csv_files import parse_csv_files
from jobmart.sources.files import Folder
from jobmart.sources.inputs import empty_table, read_table, table_sql
from jobmart.sources.store import open_store
from jobmart.workspace import spread


def read_stored_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored raw postings."""
    return _drop_load_metadata(_read_raw_table(spark, data_dir, "raw_jobs"))


def read_stored_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored job-skill pairs."""
    return _read_raw_table(spark, data_dir, "job_skills")


def read_raw_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the stored postings and job-skill pairs."""
    return read_stored_jobs(spark, data_dir), read_stored_pairs(spark, data_dir)


def read_raw_tables_or_empty(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read a run's initial raw tables, defaulting to empty tables if the directory has neither."""
    if any(f"{name}.parquet" in Folder(spark, data_dir).names() for name in RAW_TABLES):
        return read_raw_tables(spark, data_dir)
    snapshot = open_store(
        spark,
        f"{data_dir}/raw",
        {name: empty_table(spark, name) for name in RAW_TABLES},
    )
    return _drop_load_metadata(snapshot["raw_jobs"]), snapshot["job_skills"]


def build_raw_table_queries(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Build a query for each raw table, suitable for use in a view definition."""
    snapshot = open_store(spark, f"{data_dir}/raw")
    return {
        name: (
            snapshot.as_sql(name)
            if name in snapshot
            else table_sql(spark, data_dir, name)
        )
        for name in RAW_TABLES
    }


def read_staged_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored postings, then clean and cast their fields."""
    return stage_jobs(read_stored_jobs(spark, data_dir))


def read_jobs_and_pairs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the staged postings and the stored job-skill pairs."""
    return read_staged_jobs(spark, data_dir), read_stored_pairs(spark, data_dir)


def posting_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fetched batches waiting to be loaded."""
    return read_table(spark, data_dir, "posting_feed")


def read_split_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed CSV files and parse each into a header and records."""
    return parse_csv_files(spread(read_table(spark, data_dir, "landing_files")))


def _drop_load_metadata(raw_jobs: DataFrame) -> DataFrame:
    """Drop the internal metadata columns added during loading."""
    return raw_jobs.selectExpr(*POSTING_FIELDS, "is_parsed", "ingested_at")


def _read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    snapshot = open_store(spark, f"{data_dir}/raw")
    return snapshot[name] if name in snapshot else read_table(spark, data_dir, name)
