"""Stateful streams that depend on each job's history.

State is kept in the stored tables. Each micro-batch reads the existing rows for the affected jobs,
computes their new state, and commits only the changes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct

from jobmart.functions.cleaning import clean_label_sql
from jobmart.functions.labels import explode_structs, build_struct, week_start
from jobmart.operators import history
from jobmart.operators.history import FETCH_ORDER, JOB
from jobmart.operators.matching import match_keywords
from jobmart.operators.skew import SizedTable, latest_per_key
from jobmart.rules import UNKNOWN, UNKNOWN_LABELS
from jobmart.sources.store import Append, Change, Snapshot, Upsert
from jobmart.streaming.runner import TableStream
from jobmart.workspace import materialize

_GROUP_COLUMNS = ["country", "work_type"]


def live_openings(feed: DataFrame, raw_jobs: DataFrame) -> TableStream:
    """Maintain `openings`: job counts by country and work type, using only the latest version of each job.

    `job_groups` tracks each job's current group, so an update decrements the old group and increments the new one.
    """
    null_fetch_cols = {
        "fetched_at": lit(None).cast("timestamp_ntz"),
        "row_id": lit(None).cast("bigint"),
    }
    initial_groups = _job_groups(raw_jobs.withColumns(null_fetch_cols))
    initial_counts = initial_groups.groupBy(*_GROUP_COLUMNS).agg(
        count("*").alias("job_count"), count("row_id").alias("feed_jobs")
    )
    return TableStream(
        _job_groups(history.drop_missing_job_ids(feed)),
        _update_openings,
        {"job_groups": initial_groups, "openings": initial_counts},
    )


def salary_changes(feed: DataFrame) -> TableStream:
    """Maintain `salary_changes`: observations whose salary midpoint differs from the job's previous one.

    All salary observations are retained in `salary_sightings` so that late data can be ordered correctly.
    """
    return TableStream(
        history.extract_salary_observations(feed), _update_salary_changes
    )


def listing_spells(feed: DataFrame) -> TableStream:
    """Maintain `listing_spells`: each job's observations grouped into sessions separated by inactivity gaps."""
    return TableStream(
        feed.select("job_id", "fetched_at", "source_name"), _update_listing_spells
    )


def weekly_skill_demand(feed: DataFrame) -> TableStream:
    """Maintain `weekly_skill_demand`: row and distinct job counts per fetch week and default skill.

    `counted_jobs` tracks which jobs each count already includes. A streaming `dropDuplicates` would also
    deduplicate them, but it would cause skew by shuffling every observation of a hot job to the same task.
    """
    postings_with_week = history.drop_missing_job_ids(feed).withColumn(
        "week_start", week_start(col("fetched_at"))
    )
    return TableStream(
        match_keywords(postings_with_week, ["week_start", "job_id"]),
        _update_skill_demand,
    )


def _get_stored_rows_for_batch(
    tables: Snapshot, name: str, batch: SizedTable
) -> DataFrame:
    """Return a stored table's rows for the jobs in `batch`.

    If the table does not exist yet, return an empty DataFrame with the schema of `batch`.
    """
    if name not in tables:
        return batch.rows.limit(0)
    return tables.matching(name, batch.select(*JOB).distinct())


def _job_groups(postings: DataFrame) -> DataFrame:
    return postings.select(
        "job_id",
        *FETCH_ORDER,
        expr(clean_label_sql("country", UNKNOWN_LABELS["country"])).alias("country"),
        expr(clean_label_sql("work_type", UNKNOWN)).alias("work_type"),
    )


def _update_openings(batch: DataFrame, tables: Snapshot) -> dict[str, Change]:
    incoming = SizedTable.of(latest_per_key(batch, JOB, FETCH_ORDER))
    existing_groups = _get_stored_rows_for_batch(tables, "job_groups", incoming).select(
        *JOB, struct(*FETCH_ORDER, *_GROUP_COLUMNS).alias("old")
    )
    old = col("old")
    is_newer = old["row_id"].isNull() | (
        struct(*FETCH_ORDER) > struct(*(f"old.{name}" for name in FETCH_ORDER))
    )
    updated_jobs = materialize(
        incoming.rows.join(existing_groups, JOB, "left").where(is_newer)
    )
    increment = build_struct(
        country=col("country"), work_type=col("work_type"), job_count=1, feed_jobs=1
    )
    old_feed_count = old["row_id"].isNotNull().cast("int")
    decrement = build_struct(
        country=old["country"],
        work_type=old["work_type"],
        job_count=-1,
        feed_jobs=-old_feed_count,
    )
    openings = _add_to_totals(
        tables,
        "openings",
        _GROUP_COLUMNS,
        updated_jobs.select(explode_structs([increment, decrement])).dropna(),
    )
    groups_upsert = Upsert(updated_jobs.drop("old"), JOB, bucket_by="job_id")
    return {
        "job_groups": groups_upsert,
        "openings": openings.where(col("job_count") > 0),
    }


def _update_skill_demand(matches: DataFrame, tables: Snapshot) -> dict[str, Change]:
    key = ["week_start", "skill_name"]
    incoming = SizedTable.of(
        matches.groupBy(*JOB, *key).count(), first_week=F.min("week_start")
    )
    counted_jobs = _get_stored_rows_for_batch(tables, "counted_jobs", incoming)
    recent_counted_jobs = counted_jobs.where(
        col("week_start") >= incoming.metrics["first_week"]
    )
    uncounted_jobs = materialize(
        incoming.rows.drop("count").join(recent_counted_jobs, [*JOB, *key], "left_anti")
    )
    increments = incoming.rows.selectExpr(
        *key, "count AS sightings", "0L AS job_count"
    ).union(uncounted_jobs.selectExpr(*key, "0L AS sightings", "1L AS job_count"))
    demand = _add_to_totals(tables, "weekly_skill_demand", key, increments)
    return {
        "counted_jobs": Append(uncounted_jobs, bucket_by="job_id"),
        "weekly_skill_demand": demand,
    }


def _add_to_totals(
    tables: Snapshot, name: str, key: list[str], increments: DataFrame
) -> DataFrame:
    """Sum `increments` and the stored totals, if any, by `key`. Both must have the same schema."""
    combined_counts = (
        increments.unionByName(tables[name]) if name in tables else increments
    )
    return combined_counts.groupBy(*key).agg(
        *(F.sum(column).alias(column) for column in increments.drop(*key).columns)
    )


def _update_salary_changes(batch: DataFrame, tables: Snapshot) -> dict[str, Change]:
    incoming = SizedTable.of(batch)
    comparisons = materialize(
        history.compute_salary_changes(
            _get_stored_rows_for_batch(tables, "salary_sightings", incoming),
            incoming.rows,
        )
    )
    changes = comparisons.where("is_change").drop("is_change", "is_new")
    retractions = comparisons.where("NOT is_change AND NOT is_new")
    # Observations per job are unbounded, so bucketing them by job would risk skew.
    changes_upsert = Upsert(changes, ["row_id"], retractions, bucket_by="row_id")
    return {"salary_sightings": Append(incoming.rows), "salary_changes": changes_upsert}


def _update_listing_spells(batch: DataFrame, tables: Snapshot) -> dict[str, Change]:
    key = ["job_id", "spell_start"]
    incoming = SizedTable.of(history.build_daily_sessions(batch))
    existing_sessions = materialize(
        _get_stored_rows_for_batch(tables, "listing_spells", incoming)
    )
    merged_sessions = materialize(
        history.merge_sessions(existing_sessions.unionByName(incoming.rows))
    )
    return {
        "listing_spells": Upsert(
            merged_sessions,
            key,
            existing_sessions.join(merged_sessions, key, "left_anti"),
            bucket_by="job_id",
        )
    }
