"""Jobs that build the staging models and marts and impute missing salaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from jobmart.operators import marts, places, salaries, staging, titles
from jobmart.operators.quantiles import approximate_quantiles
from jobmart.plans.inputs import (
    read_jobs_and_pairs,
    read_staged_jobs,
    read_stored_jobs,
    read_stored_pairs,
)
from jobmart.schemas import SALARY_BOUNDS
from jobmart.sources.inputs import read_table
from jobmart.workspace import materialize

_IMPUTED_COLUMNS = (*SALARY_BOUNDS, "salary_midpoint")
_SOURCE_COLUMNS = ("min_source", "max_source")


def stg_jobs(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Clean and cast the stored postings. With `strict`, an unparseable salary or date raises an error."""
    return staging.stage_jobs(read_stored_jobs(spark, data_dir), strict)


def stg_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored job-skill pairs with skill names trimmed."""
    return staging.stage_skills(read_stored_pairs(spark, data_dir))


def staging_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored salaries and dates that would abort a strict build."""
    return staging.find_cast_failures(read_stored_jobs(spark, data_dir))


def dim_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the company dimension: one row per employer, with its surrogate key."""
    return marts.dim_companies(read_staged_jobs(spark, data_dir))


def dim_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location dimension: one row per (city, state, country), with its surrogate key."""
    return marts.dim_locations(read_staged_jobs(spark, data_dir))


def standardize_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each location's spelling and fill in a missing state or country, so its jobs aggregate together."""
    return places.normalize_locations(read_staged_jobs(spark, data_dir))


def dim_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the skill dimension: one row per observed skill, with its surrogate key and category."""
    return marts.dim_skills(stg_skills(spark, data_dir))


def bridge_job_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge table between the job fact table and the skill dimension."""
    return marts.bridge_job_skills(stg_skills(spark, data_dir))


def fct_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the job fact table, with dimension keys and missing salaries imputed from the title or overall median."""
    return marts.fct_jobs(read_staged_jobs(spark, data_dir))


def salary_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact medians of both salary bounds, per title and overall."""
    return salaries.median_report(read_staged_jobs(spark, data_dir))


def impute_title_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing salary bounds from the title median only, leaving null where the title has no median."""
    imputed = salaries.impute_salaries(
        read_staged_jobs(spark, data_dir), salaries.TITLE_ONLY, zero_if_unknown=False
    )
    return imputed.select("job_id", col("title").alias("job_title"), *_IMPUTED_COLUMNS)


def impute_title_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing salary bounds from the median by title and location, falling back to broader groups."""
    imputed = salaries.impute_salaries(
        read_staged_jobs(spark, data_dir), salaries.LOCATION_WITH_FALLBACK
    )
    return imputed.select("job_id", *_IMPUTED_COLUMNS, *_SOURCE_COLUMNS)


def impute_standard_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing salary bounds by standard role, seniority and currency, falling back to broader groups.

    This gives one-off titles a median from comparable jobs, and no median mixes currencies.
    """
    jobs, pairs = read_jobs_and_pairs(spark, data_dir)
    roles = titles.standardize_titles(jobs, pairs).join(
        jobs.select("job_id", "currency", *SALARY_BOUNDS), "job_id"
    )
    imputed = salaries.impute_salaries(
        materialize(roles), salaries.ROLE_WITH_FALLBACK, zero_if_unknown=False
    )
    return imputed.select(
        "job_id",
        "standard_role",
        "seniority",
        "currency",
        *_IMPUTED_COLUMNS,
        *_SOURCE_COLUMNS,
    )


def approx_imputed_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing salary bounds from approximate medians, which need only one shuffle of small sketches."""
    imputed = salaries.impute_salaries(
        read_staged_jobs(spark, data_dir), quantiles=approximate_quantiles
    )
    return imputed.select(
        "job_id", col("title").alias("job_title"), *_SOURCE_COLUMNS, *_IMPUTED_COLUMNS
    )


def salaries_in_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert salaries to USD at the posting date's exchange rate, then impute missing bounds from USD medians."""
    converted = salaries.convert_to_usd(
        read_staged_jobs(spark, data_dir), read_table(spark, data_dir, "fx_rates")
    )
    usd_columns = (col(name).alias(f"{name}_usd") for name in _IMPUTED_COLUMNS)
    return salaries.impute_salaries(converted).select(
        "job_id", "currency", "usd_rate", *usd_columns, salaries.is_imputed()
    )
