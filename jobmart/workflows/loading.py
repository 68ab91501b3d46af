"""Merge incoming batches and files into the stored raw table.

The merged rows and the log of accepted and rejected deliveries are written in one commit, so each
load is atomic. Loads are also idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from jobmart.operators import merging
from jobmart.operators.skew import SizedTable
from jobmart.rules import DEFAULT_RULES, QualityRules
from jobmart.sources.json_files import parse_json_lines
from jobmart.sources.store import Snapshot, Upsert
from jobmart.workspace import materialize


def build_jobs_upsert(latest_jobs: DataFrame) -> Upsert:
    """Build an upsert into `raw_jobs`, keyed by `job_id`."""
    return Upsert(latest_jobs, ["job_id"], bucket_by="job_id")


def build_file_rows_upsert(tables: Snapshot, accepted_df: DataFrame) -> Upsert:
    """Build an upsert of each job's latest accepted record, skipping jobs whose stored record landed later."""
    latest_jobs = merging.deduplicate_by_latest_file(accepted_df)
    landing_order = struct("ingested_at", "file_id")
    if tables.is_stored("raw_jobs"):
        existing_jobs = tables.matching(
            "raw_jobs", SizedTable.of(accepted_df.select("job_id").distinct())
        )
        existing_versions = existing_jobs.where(col("file_id").isNotNull()).select(
            "job_id", landing_order.alias("stored")
        )
        is_current = col("stored").isNull() | (landing_order >= col("stored"))
        latest_jobs = (
            latest_jobs.join(existing_versions, "job_id", "left")
            .where(is_current)
            .drop("stored")
        )
    return build_jobs_upsert(latest_jobs)


def build_feed_changes(
    feed: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> dict[str, Upsert]:
    """Build the upserts that load the feed into `raw_jobs` and record each batch decision in `batch_log`."""
    decisions = merging.get_batch_decisions(feed, rules)
    latest_jobs = merging.deduplicate_by_latest_batch(
        merging.accepted_feed_rows(feed, decisions)
    )
    return {
        "raw_jobs": build_jobs_upsert(latest_jobs),
        "batch_log": Upsert(decisions.rows, ["batch_id"]),
    }


def load_feed(
    tables: Snapshot, feed: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> Snapshot:
    """Merge the batches that pass the quality gate and length limits into `raw_jobs`."""
    return tables.commit(build_feed_changes(feed, rules))


def load_files(tables: Snapshot, parsed_files: DataFrame) -> Snapshot:
    """Merge parsed CSV files into `raw_jobs`, bypassing the quality gate and logging each outcome in `file_log`."""
    evaluated_files = materialize(
        merging.evaluate_files(parsed_files).drop("file_text")
    )
    jobs_upsert = build_file_rows_upsert(
        tables, merging.accepted_file_rows(evaluated_files)
    )
    return tables.commit(
        {
            "raw_jobs": jobs_upsert,
            "file_log": Upsert(
                evaluated_files.select(*merging.FILE_LOG_COLUMNS), ["file_id"]
            ),
        }
    )


def load_json_files(tables: Snapshot, files: DataFrame) -> Snapshot:
    """Merge landed JSON Lines files into `raw_jobs`, quarantining malformed lines in `corrupt_lines`.

    Each file's well-formed lines are loaded all-or-nothing. Constraint violations are logged in `json_file_log`.
    """
    lines = materialize(parse_json_lines(files, "landed_at"))
    well_formed_lines = lines.where("NOT is_corrupt")
    violation_counts = SizedTable.of(
        merging.count_constraint_violations(well_formed_lines, "file_id")
    )
    line_key = ["file_id", "line_no"]
    changes = {
        "raw_jobs": build_file_rows_upsert(
            tables, merging.filter_loadable_lines(well_formed_lines, violation_counts)
        ),
        "json_file_log": Upsert(violation_counts.rows, ["file_id"]),
        "corrupt_lines": Upsert(
            lines.where("is_corrupt").select(*line_key, "corrupt_text"), line_key
        ),
    }
    return tables.commit(changes)
