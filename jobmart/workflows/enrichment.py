"""Extract skills from stored postings and keep the job-skill pairs up to date."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, zeroifnull

from jobmart.operators.matching import PAIR_KEY, Matcher, match_keywords
from jobmart.operators.skew import SizedTable
from jobmart.sources.store import Append, SetFlag, Snapshot, Upsert, join_condition_sql

log = logging.getLogger(__name__)

# Marks every pending job in `raw_jobs` as parsed.
MARK_PARSED = SetFlag("is_parsed")


def get_pending_jobs(raw_jobs: DataFrame) -> DataFrame:
    """Return the jobs awaiting skill extraction. Jobs with a null `is_parsed` are excluded."""
    return raw_jobs.where(~col("is_parsed"))


def append_new_job_skills(tables: Snapshot, extracted_pairs: SizedTable) -> Append:
    """Build an append of the pairs not yet in `job_skills`. `extracted_pairs` must already be deduplicated."""
    existing_pairs = tables.matching("job_skills", extracted_pairs.select("job_id"))
    join_condition = expr(join_condition_sql("found", "stored", PAIR_KEY, "job_id"))
    return Append(
        extracted_pairs.rows.alias("found").join(
            existing_pairs.alias("stored"), join_condition, "left_anti"
        ),
        bucket_by="job_id",
    )


def replace_job_skills(
    tables: Snapshot, extracted_pairs: SizedTable, jobs: DataFrame
) -> Upsert:
    """Build an upsert that replaces the stored job-skill pairs of `jobs` with `extracted_pairs`."""
    existing_pairs = tables.matching(
        "job_skills", SizedTable.of(jobs.select("job_id"))
    ).distinct()
    return Upsert(
        extracted_pairs.rows,
        PAIR_KEY,
        removed=existing_pairs.join(extracted_pairs.rows, PAIR_KEY, "left_anti"),
        bucket_by="job_id",
    )


def enrich_pending(
    tables: Snapshot,
    matcher: Matcher = match_keywords,
    replace: bool = False,
    log_by: str | None = None,
) -> Snapshot:
    """Add the skills of all pending jobs to `job_skills` and mark those jobs as parsed, in one commit.

    Existing pairs are kept unless `replace` is set, in which case those jobs keep only the newly extracted
    pairs. The commit notes record `descriptions_processed` and `pairs_found`. If `log_by` names a job column,
    such as the delivery key, both counts are also grouped by it and appended to `enrichment_log`. Nothing
    is committed if no jobs are pending.
    """
    pending_jobs = get_pending_jobs(tables["raw_jobs"])
    pending_count = pending_jobs.count()
    if not pending_count:
        log.info("No description is waiting to be parsed.")
        return tables
    extracted_pairs = SizedTable.of(
        matcher(pending_jobs).select(*PAIR_KEY), pairs=count("*")
    )
    skills_change = (
        replace_job_skills(tables, extracted_pairs, pending_jobs)
        if replace
        else append_new_job_skills(tables, extracted_pairs)
    )
    changes = {"job_skills": skills_change, "raw_jobs": MARK_PARSED}
    if log_by:
        counts_by_job = pending_jobs.select("job_id", log_by).join(
            extracted_pairs.rows.groupBy("job_id").count(), "job_id", "left"
        )
        aggregates = count("*").alias("descriptions_processed"), zeroifnull(
            F.sum("count")
        ).alias("pairs_found")
        version = lit(tables.version + 1).alias("version")
        changes["enrichment_log"] = Append(
            counts_by_job.groupBy(log_by).agg(*aggregates, version)
        )
    enriched = tables.commit(
        changes,
        descriptions_processed=pending_count,
        pairs_found=extracted_pairs.metrics["pairs"],
    )
    log.info(
        "Parsed %d description(s) and found %d job-skill pair(s).",
        pending_count,
        extracted_pairs.metrics["pairs"],
    )
    return enriched


def reparse_all(tables: Snapshot, matcher: Matcher) -> Snapshot:
    """Rebuild `job_skills` by running `matcher` on every stored description."""
    return tables.commit({"job_skills": matcher(tables["raw_jobs"]).select(*PAIR_KEY)})
