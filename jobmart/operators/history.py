"""Posting history across deliveries: versions, salary changes and listing sessions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    flatten,
    lit,
    make_dt_interval,
    struct,
)

from jobmart.functions.keys import fingerprint
from jobmart.functions.labels import matching_labels
from jobmart.functions.numbers import midpoint
from jobmart.operators.sequences import SLICE, slice_hot_keys, with_adjacent_rows
from jobmart.operators.staging import clean_postings
from jobmart.schemas import CONTENT_FIELDS, SALARY_BOUNDS

JOB = ["job_id"]
FETCH_ORDER = ["fetched_at", "row_id"]

SESSION_GAP_HOURS = 168


def drop_missing_job_ids(feed: DataFrame) -> DataFrame:
    """Drop feed rows with a null job_id."""
    return feed.where(col("job_id").isNotNull())


def build_posting_versions(feed: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: one row per run of identical job observations, with validity and changed fields."""
    fields = (
        fingerprint(col(name)).alias(name) if name == "job_description" else name
        for name in CONTENT_FIELDS
    )
    observations = drop_missing_job_ids(feed).select(
        *JOB, *FETCH_ORDER, struct(*fields).alias("content")
    )
    sequenced = with_adjacent_rows(
        slice_hot_keys(observations, JOB, FETCH_ORDER), JOB, FETCH_ORDER, col("content")
    )

    content = col("content")
    previous = col("previous")
    change_flags = {
        name: previous.isNotNull() & ~content[name].eqNullSafe(previous[name])
        for name in CONTENT_FIELDS
    }
    version_starts = sequenced.where(~content.eqNullSafe(previous)).select(
        *JOB,
        *FETCH_ORDER,
        SLICE,
        (col("key_rows") - col("position") + 1).alias("rows_left"),
        array_join(matching_labels(change_flags), ",").alias("changed_fields"),
    )
    return with_adjacent_rows(
        version_starts, JOB, FETCH_ORDER, struct("fetched_at", "rows_left")
    ).select(
        "job_id",
        col("position").alias("version_no"),
        col("row_id").alias("first_row_id"),
        col("fetched_at").alias("valid_from"),
        col("following.fetched_at").alias("valid_to"),
        (col("rows_left") - coalesce("following.rows_left", lit(0))).alias("sightings"),
        "changed_fields",
    )


def extract_salary_observations(feed: DataFrame) -> DataFrame:
    """Return the currency and salary midpoint of each feed row with a job_id and two parseable salary bounds."""
    cleaned = clean_postings(
        drop_missing_job_ids(feed).select(
            *JOB, *FETCH_ORDER, "currency", *SALARY_BOUNDS
        )
    )
    return cleaned.select(
        *JOB, *FETCH_ORDER, "currency", midpoint().alias("midpoint")
    ).dropna(subset="midpoint")


def compute_salary_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Compare salary observations with their predecessors wherever `incoming` rows alter the sequence.

    Returns a row for each incoming observation and for each `existing` one that now directly follows
    an incoming one. `is_change` is true if the midpoint changed and the currency did not.
    """
    observations = existing.withColumn("is_new", lit(False)).unionByName(
        incoming.withColumn("is_new", lit(True))
    )
    sliced = slice_hot_keys(observations, JOB, FETCH_ORDER)
    sequenced = with_adjacent_rows(
        sliced, JOB, FETCH_ORDER, struct("currency", "midpoint", "is_new")
    )
    previous = col("previous")
    is_change = previous["currency"].eqNullSafe(col("currency")) & (
        previous["midpoint"] != col("midpoint")
    )
    return sequenced.where(col("is_new") | previous["is_new"]).select(
        "row_id",
        "job_id",
        col("fetched_at").alias("changed_at"),
        "currency",
        previous["midpoint"].alias("old_midpoint"),
        col("midpoint").alias("new_midpoint"),
        coalesce(is_change, lit(False)).alias("is_change"),
        "is_new",
    )


def build_daily_sessions(feed: DataFrame) -> DataFrame:
    """Pre-aggregate the feed into one session per job and day. This is safe as the session gap exceeds a day."""
    by_job_day = drop_missing_job_ids(feed).groupBy(
        "job_id", col("fetched_at").cast("date").alias("day")
    )
    return by_job_day.agg(
        F.min("fetched_at").alias("spell_start"),
        F.max("fetched_at").alias("spell_end"),
        count("*").alias("sightings"),
        collect_set("source_name").alias("sources"),
    ).drop("day")


def merge_sessions(
    sessions: DataFrame, gap_hours: int = SESSION_GAP_HOURS
) -> DataFrame:
    """Merge a job's sessions that overlap or are at most `gap_hours` apart."""
    job_window = Window.partitionBy("job_id").orderBy("spell_start", "spell_end")
    max_previous_end = F.max("spell_end").over(
        job_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = col("spell_start") > max_previous_end + make_dt_interval(
        hours=lit(gap_hours)
    )
    numbered = sessions.withColumn("opens", is_new_session).withColumn(
        "spell", count_if("opens").over(job_window)
    )
    return (
        numbered.groupBy("job_id", "spell")
        .agg(
            F.min("spell_start").alias("spell_start"),
            F.max("spell_end").alias("spell_end"),
            F.sum("sightings").alias("sightings"),
            array_distinct(flatten(collect_list("sources"))).alias("sources"),
        )
        .drop("spell")
    )
