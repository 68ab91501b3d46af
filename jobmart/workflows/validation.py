"""Validate batches and files without loading them: save quality reports and quarantine invalid rows."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, format_string, regexp_replace

from jobmart.operators.gate import (
    REPORT_FIELDS,
    batch_reports,
    with_file_report,
    with_quarantine_reasons,
)
from jobmart.operators.skew import latest_per_key
from jobmart.rules import DEFAULT_RULES, QualityRules
from jobmart.sources.reports import save_reports
from jobmart.sources.store import Snapshot
from jobmart.workspace import materialize

log = logging.getLogger(__name__)

FILE_REPORT_COLUMNS = (
    "file_id",
    "file_name",
    "path",
    "landed_at",
    "problem",
    *REPORT_FIELDS,
)


def validate_batches(
    feed: DataFrame, report_dir: str, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Save and return a quality report for every batch, whether it passed or failed."""
    reports = materialize(batch_reports(feed, rules))
    save_batch_reports(reports, report_dir)
    return reports


def validate_files(
    parsed_files: DataFrame, report_dir: str, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return a quality report for every parsed CSV file, saving only the reports of readable files."""
    reports = materialize(
        with_file_report(parsed_files, rules).select(*FILE_REPORT_COLUMNS)
    )
    save_file_reports(reports.where(col("problem").isNull()), report_dir)
    return reports


def save_batch_reports(reports: DataFrame, report_dir: str) -> None:
    """Save each report as `batch_<id>_quality.json`."""
    save_reports(reports, report_dir, format_string("batch_%d", "batch_id"))


def save_file_reports(reports: DataFrame, report_dir: str) -> None:
    """Save each report under its file name stem. For duplicate names, keep the most recently landed file's report."""
    latest_reports = latest_per_key(
        reports.select(*FILE_REPORT_COLUMNS), ["file_name"], ["landed_at", "file_id"]
    )
    save_reports(
        latest_reports, report_dir, regexp_replace("file_name", r"\.csv\z", "")
    )


def quarantine_invalid_rows(
    tables: Snapshot, feed: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> Snapshot:
    """Split the feed into the `quarantined_rows` and `valid_rows` tables.

    For each batch with quarantined rows, write a row to `quarantine_alerts` and log a warning.
    """
    flagged_df = with_quarantine_reasons(feed, rules)
    is_valid = col("reasons") == ""
    tables = tables.prepare(
        {
            "quarantined_rows": flagged_df.where(~is_valid),
            "valid_rows": flagged_df.where(is_valid).drop("reasons"),
        }
    )
    alerts = (
        tables["quarantined_rows"]
        .groupBy("batch_id")
        .agg(count("*").alias("quarantined_rows"))
    )
    tables = tables.commit({"quarantine_alerts": alerts})
    for alert in tables["quarantine_alerts"].toLocalIterator():
        log.warning(
            "Batch %d has %d quarantined row(s).",
            alert.batch_id,
            alert.quarantined_rows,
        )
    return tables
