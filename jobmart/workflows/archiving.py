"""Archive stale postings from the raw tables so that the marts reflect the current market."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit, zeroifnull

from jobmart.functions.cleaning import parse_date_sql
from jobmart.operators.skew import SizedTable
from jobmart.rules import DEFAULT_RULES
from jobmart.sources.store import Append, Snapshot, Upsert

ARCHIVE_TABLES = {"raw_jobs": "archived_jobs", "job_skills": "archived_skills"}


def archive_expired(
    tables: Snapshot, as_of: date, max_age_days: int = DEFAULT_RULES.stale_days
) -> Snapshot:
    """Archive jobs posted more than `max_age_days` before `as_of`, along with their job-skill pairs.

    All four tables are updated in one commit, and archived rows get an `archived_on` column. Jobs without
    a parseable date and orphaned pairs are not archived. Nothing is committed if no jobs have expired.
    """
    is_expired = expr(parse_date_sql("posted_date")) < as_of - timedelta(
        days=max_age_days
    )
    expired_jobs = tables["raw_jobs"].where(is_expired)
    expired_ids = SizedTable.of(expired_jobs.select("job_id"))
    if expired_ids.is_empty:
        return tables
    changes = {}
    for name, expired_df in {
        "raw_jobs": expired_jobs,
        "job_skills": tables.matching("job_skills", expired_ids),
    }.items():
        changes[name] = Upsert(
            expired_df.limit(0),
            ["job_id"],
            removed=expired_ids.rows,
            bucket_by="job_id",
        )
        changes[ARCHIVE_TABLES[name]] = Append(
            expired_df.withColumn("archived_on", lit(as_of))
        )
    return tables.commit(changes)


def union_live_and_archived(tables: Snapshot) -> DataFrame:
    """Return all live and archived jobs with `archived_on` (null if live) and their respective `skill_rows` counts."""

    def with_skill_counts(jobs_table: str, skills_table: str) -> DataFrame:
        counts = (
            tables[skills_table].groupBy("job_id").agg(count("*").alias("skill_rows"))
        )
        return tables[jobs_table].join(counts, "job_id", "left")

    all_jobs = with_skill_counts(*ARCHIVE_TABLES).withColumn(
        "archived_on", lit(None).cast("date")
    )
    if "archived_jobs" in tables:
        all_jobs = all_jobs.unionByName(with_skill_counts(*ARCHIVE_TABLES.values()))
    return all_jobs.select(
        *tables["raw_jobs"].columns,
        "archived_on",
        zeroifnull("skill_rows").alias("skill_rows")
    )
