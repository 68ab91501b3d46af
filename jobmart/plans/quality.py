"""Jobs that validate and profile batches and files before they are loaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, when

from jobmart.operators import gate, profiling
from jobmart.plans.inputs import posting_feed, read_split_files
from jobmart.rules import DEFAULT_RULES, QualityRules
from jobmart.sources.inputs import read_table
from jobmart.sources.store import open_store
from jobmart.workflows.validation import (
    quarantine_invalid_rows,
    validate_batches,
    validate_files,
)
from jobmart.workspace import resolve_output_folder


def validate_landing_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: QualityRules = DEFAULT_RULES,
) -> DataFrame:
    """Validate each landing CSV file by header name, save its report and return its validation result."""
    reports = validate_files(
        read_split_files(spark, data_dir),
        resolve_output_folder(spark, output_dir, "quality"),
        rules,
    )
    is_readable = col("problem").isNull()
    report_columns = {
        "row_count": col("row_count"),
        "column_count": col("column_count"),
        "failures": array_join("failures", "; "),
        "warnings": array_join("warnings", "; "),
    }
    output_columns = (
        when(is_readable, column).alias(name) for name, column in report_columns.items()
    )
    return reports.select(
        "file_id", is_readable.alias("readable"), "passed", *output_columns
    )


def expectation_suite(
    spark: SparkSession, data_dir: str, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Evaluate the column expectations on every readable landing CSV file."""
    return gate.evaluate_expectations(read_split_files(spark, data_dir), rules)


def batch_quality_gate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: QualityRules = DEFAULT_RULES,
) -> DataFrame:
    """Check whether each feed batch passes the quality gate, and save its report."""
    reports = validate_batches(
        posting_feed(spark, data_dir),
        resolve_output_folder(spark, output_dir, "quality"),
        rules,
    )
    return reports.select(
        "batch_id",
        "row_count",
        col("null_counts.job_id").alias("missing_job_ids"),
        col("null_counts.title").alias("missing_titles"),
        "duplicate_job_ids",
        *(
            array_join(name, ", ").alias(name)
            for name in ("invalid_work_types", "invalid_currencies")
        ),
        "passed",
    )


def batch_null_rates(
    spark: SparkSession, data_dir: str, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the null rate per batch and column, and flag rates that trigger a warning."""
    return profiling.null_rates(posting_feed(spark, data_dir), "batch_id", rules=rules)


def batch_quality_messages(
    spark: SparkSession, data_dir: str, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """List the failure and warning messages of each batch's report, in order."""
    return gate.explode_report_messages(
        gate.batch_reports(posting_feed(spark, data_dir), rules), "batch_id"
    )


def feed_offending_values(
    spark: SparkSession, data_dir: str, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """List each batch's duplicate ids, invalid work types and non-standard currencies."""
    return profiling.find_invalid_values(
        posting_feed(spark, data_dir), rules, F.min("row_id").alias("first_row_id")
    )


def posted_date_quality(
    spark: SparkSession, data_dir: str, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Count each batch's invalid, future and stale posting dates, and report its date range."""
    batches = profiling.with_posted_day(posting_feed(spark, data_dir)).groupBy(
        "batch_id"
    )
    return batches.agg(profiling.date_quality(rules).alias("dates")).select(
        "batch_id", "dates.*"
    )


def freshness_gate(
    spark: SparkSession, data_dir: str, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Check that every source has delivered data recently and that its postings are current."""
    return profiling.source_freshness(
        posting_feed(spark, data_dir),
        read_table(spark, data_dir, "feed_sources"),
        rules,
    )


def feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift in each batch's work types, currencies and countries against earlier batches."""
    return profiling.compute_drift(posting_feed(spark, data_dir))


def quarantine_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: QualityRules = DEFAULT_RULES,
) -> DataFrame:
    """Quarantine invalid feed rows with their failure reasons, so that the rest of each batch can be loaded."""
    tables = open_store(spark, resolve_output_folder(spark, output_dir, "quarantine"))
    quarantined_rows = quarantine_invalid_rows(
        tables, posting_feed(spark, data_dir), rules
    )["quarantined_rows"]
    return quarantined_rows.select(
        "row_id", "batch_id", "job_id", "title", "work_type", "reasons"
    )
