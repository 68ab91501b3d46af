"""Jobs that extract skills from descriptions and maintain the skill vocabulary."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from jobmart.functions.text import english_tokens
from jobmart.operators import matching, titles, vocabulary
from jobmart.operators.matching import PAIR_KEY
from jobmart.operators.skew import lookup_join
from jobmart.plans.inputs import (
    read_jobs_and_pairs,
    posting_feed,
    read_raw_tables,
    read_stored_jobs,
)
from jobmart.sources.inputs import read_table
from jobmart.sources.store import Snapshot, open_store
from jobmart.workflows.enrichment import enrich_pending, get_pending_jobs, reparse_all
from jobmart.workspace import resolve_output_folder, spread


def pending_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored descriptions pending skill extraction, replacing nulls with empty strings."""
    pending = get_pending_jobs(read_stored_jobs(spark, data_dir))
    return pending.select("job_id", "job_description").fillna("")


def enrich_pending_jobs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add default skills found in pending postings to `job_skills`, and mark those postings as parsed.

    Returns every stored pair with `is_new` (added by this run) and its job's updated `is_parsed` flag.
    """
    before = _open_raw_store(spark, output_dir, *read_raw_tables(spark, data_dir))
    after = enrich_pending(before)
    pairs = before["job_skills"].withColumn("is_new", lit(False))
    if after is not before:
        existing, added = after.before_and_added("job_skills")
        pairs = existing.withColumn("is_new", lit(False)).union(
            added.withColumn("is_new", lit(True))
        )
    return (
        pairs.distinct()
        .join(after["raw_jobs"], "job_id", "left")
        .select(*PAIR_KEY, "is_new", "is_parsed")
    )


def refresh_pending_skills(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich pending postings from the dictionary, removing skills they no longer mention.

    Returns the pairs that were added or removed.
    """
    before = _open_raw_store(spark, output_dir, *read_raw_tables(spark, data_dir))
    after = enrich_pending(
        before,
        partial(matching.match_aliases, terms=_read_skill_terms(spark, data_dir)),
        replace=True,
    )
    return matching.diff_skill_pairs(before["job_skills"], after["job_skills"]).where(
        col("outcome") != "kept"
    )


def match_default_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find whole-word matches of the default skills in every feed description."""
    return matching.match_keywords(
        spread(posting_feed(spark, data_dir)), ["row_id", "job_id"]
    )


def match_skill_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match stored descriptions against literal dictionary terms and return the canonical skills."""
    return matching.match_aliases(
        spread(read_stored_jobs(spark, data_dir)), _read_skill_terms(spark, data_dir)
    )


def match_skill_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match feed descriptions against dictionary terms as whole token sequences."""
    return matching.match_phrases(
        spread(posting_feed(spark, data_dir)),
        _read_skill_terms(spark, data_dir),
        "row_id",
    )


def match_skills_by_language_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match stored descriptions against the dictionary after full English tokenization.

    "Python's" and "Spark-based" count as mentions. 'R&D' does not match R, skills inside URLs
    are ignored, and phrases cannot span punctuation.
    """
    raw_jobs = spread(read_stored_jobs(spark, data_dir))
    return matching.match_phrases(
        raw_jobs, _read_skill_terms(spark, data_dir), tokenize=english_tokens
    )


def reparse_with_new_dictionary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild all stored job-skill pairs using the current dictionary and return the diff."""
    raw_jobs, job_skills = read_raw_tables(spark, data_dir)
    before = _open_raw_store(spark, output_dir, spread(raw_jobs), job_skills)
    after = reparse_all(
        before,
        partial(matching.match_aliases, terms=_read_skill_terms(spark, data_dir)),
    )
    return matching.diff_skill_pairs(before["job_skills"], after["job_skills"])


def discover_new_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose tool names that appear in feed descriptions but are missing from the dictionary."""
    return vocabulary.discover_skills(
        spread(posting_feed(spark, data_dir)), _read_skill_terms(spark, data_dir)
    )


def standardize_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every stored job's free-text title to a standard role and a seniority level."""
    return titles.standardize_titles(*read_jobs_and_pairs(spark, data_dir))


def standardize_advert_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the free-text title of every employer-site advert to a standard role and a seniority level."""
    adverts = read_table(spark, data_dir, "job_adverts").drop("job_description")
    return lookup_join(adverts, titles.parse_titles(adverts), ["title"])


def _open_raw_store(
    spark: SparkSession,
    output_dir: str | None,
    raw_jobs: DataFrame,
    job_skills: DataFrame,
) -> Snapshot:
    return open_store(
        spark,
        resolve_output_folder(spark, output_dir, "raw"),
        {"raw_jobs": raw_jobs, "job_skills": job_skills},
    )


def _read_skill_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "skill_terms")
