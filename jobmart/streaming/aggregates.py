"""Streaming aggregations over the posting feed, backed by Spark's state store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    size,
    struct,
    window,
)

from jobmart.functions.cleaning import is_missing
from jobmart.operators.gate import row_failure_reasons
from jobmart.operators.history import FETCH_ORDER, drop_missing_job_ids
from jobmart.rules import DEFAULT_RULES, QualityRules
from jobmart.schemas import CONTENT_FIELDS
from jobmart.sources.store import Change, Snapshot, Upsert
from jobmart.streaming.runner import TableStream


def latest_postings(feed: DataFrame) -> TableStream:
    """Maintain `current_postings`: each job's latest fetched row, first and last seen times, and observation count."""
    job_aggregates = (
        drop_missing_job_ids(feed)
        .groupBy("job_id")
        .agg(
            F.max(struct(*FETCH_ORDER, *CONTENT_FIELDS)).alias("newest"),
            F.min("fetched_at").alias("first_seen"),
            count("*").alias("sightings"),
        )
    )
    current_postings = job_aggregates.select(
        "job_id",
        *(f"newest.{name}" for name in (*CONTENT_FIELDS, "row_id")),
        "first_seen",
        col("newest.fetched_at").alias("last_seen"),
        "sightings",
    )
    return TableStream(
        current_postings,
        lambda rows, _: {
            "current_postings": Upsert(rows, ["job_id"], bucket_by="job_id")
        },
    )


def source_quality(
    feed: DataFrame, sources: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> TableStream:
    """Maintain `source_quality`: invalid and missing-salary row counts per source in seven-day sliding windows."""
    flagged_rows = feed.select(
        "source_name",
        "fetched_at",
        (size(row_failure_reasons(rules)) > 0).alias("is_bad"),
        (is_missing("salary_min") & is_missing("salary_max")).alias("has_no_salary"),
    )
    windowed_counts = flagged_rows.groupBy(
        "source_name", window("fetched_at", "7 days", "1 day")
    ).agg(
        count("*").alias("row_count"),
        count_if("is_bad").alias("bad_rows"),
        count_if("has_no_salary").alias("no_salary_rows"),
    )

    def build_changes(updated_counts: DataFrame, _: Snapshot) -> dict[str, Change]:
        metrics = updated_counts.join(sources, "source_name", "left").select(
            "source_name",
            col("window.start").cast("date").alias("window_start"),
            coalesce("is_expected", lit(False)).alias("is_expected"),
            "row_count",
            "bad_rows",
            (col("bad_rows") / col("row_count")).alias("bad_share"),
            "no_salary_rows",
        )
        return {"source_quality": Upsert(metrics, ["source_name", "window_start"])}

    return TableStream(windowed_counts, build_changes)
