"""Jobs that report on employers, industries and the market as a whole."""

from pyspark.sql import DataFrame, SparkSession

from jobmart.operators import duplicates, market
from jobmart.plans.inputs import (
    read_jobs_and_pairs,
    posting_feed,
    read_staged_jobs,
    read_stored_jobs,
)
from jobmart.rules import DEFAULT_RULES, QualityRules
from jobmart.sources.inputs import read_table


def company_hiring_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per employer with posting volume, locations, remote share, salary disclosure and top skill."""
    return market.hiring_profiles(*read_jobs_and_pairs(spark, data_dir))


def industry_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate job counts, employer counts and median USD salary by industry and company size, with subtotals."""
    profiles, fx_rates = (
        read_table(spark, data_dir, name) for name in ("company_profiles", "fx_rates")
    )
    return market.industry_demand(read_staged_jobs(spark, data_dir), profiles, fx_rates)


def open_postings_daily(
    spark: SparkSession, data_dir: str, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Count open (not yet stale), new and expiring postings by day and country."""
    return market.open_postings_daily(read_staged_jobs(spark, data_dir), rules)


def approx_salary_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate salary percentiles for each currency, by posting month and over all time."""
    return market.salary_percentiles(read_staged_jobs(spark, data_dir))


def approx_feed_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct posting and employer counts for each source, by week and in total."""
    return market.feed_reach(posting_feed(spark, data_dir))


def repost_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate postings that advertise the same vacancy under different ids."""
    return duplicates.find_repost_groups(read_staged_jobs(spark, data_dir))


def skill_demand_by_vacancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the postings for each skill, before and after deduplicating reposts."""
    jobs, pairs = read_jobs_and_pairs(spark, data_dir)
    return duplicates.compute_vacancy_demand(duplicates.find_repost_groups(jobs), pairs)


def company_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the spelling variants of each company name and pick a canonical name."""
    return duplicates.group_company_names(read_stored_jobs(spark, data_dir))
