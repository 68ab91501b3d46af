"""Jobs that read CSV files directly from a path. Here `data_dir` is a CSV file or a directory of them."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from jobmart.operators.merging import with_null_delivery_key
from jobmart.rules import QualityRules
from jobmart.sources.csv_files import parse_csv_files
from jobmart.sources.inputs import empty_table, read_landed_files
from jobmart.sources.store import open_store
from jobmart.workflows.loading import load_files
from jobmart.workflows.validation import validate_files
from jobmart.workspace import resolve_output_folder


def validate_csv_path(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: QualityRules | None = None,
) -> DataFrame:
    """Validate CSV files without loading them, and write reports under `quality/`.

    The default rules use the current UTC date as `as_of`.
    """
    rules = rules or QualityRules(as_of=datetime.now(UTC).date())
    report_dir = f"{resolve_output_folder(spark, output_dir, 'elt')}/quality"
    reports = validate_files(
        parse_csv_files(read_landed_files(spark, data_dir)), report_dir, rules
    )
    return reports.select(
        "path", "generated_at", "passed", "problem", "row_count", "failures", "warnings"
    )


def load_csv_path(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert CSV files into the raw table under `raw/` without validation, and return the per-file load log."""
    initial_tables = {
        "raw_jobs": with_null_delivery_key(empty_table(spark, "raw_jobs"), "file_id")
    }
    tables = open_store(
        spark, f"{resolve_output_folder(spark, output_dir, 'elt')}/raw", initial_tables
    )
    if "job_skills" not in tables:
        tables = tables.prepare({"job_skills": empty_table(spark, "job_skills")})
    return load_files(tables, parse_csv_files(read_landed_files(spark, data_dir)))[
        "file_log"
    ]
