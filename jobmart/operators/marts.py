"""Star schema models: three dimensions, the job fact table and the job-skill bridge table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    greatest,
    lit,
    lower,
    sort_array,
    struct,
    unhex,
    when,
)

from jobmart.functions.keys import MD5_KEYS, KeyGenerator
from jobmart.operators.salaries import impute_salaries
from jobmart.operators.skew import USAGE_COUNT, lookup_join
from jobmart.operators.staging import stage_jobs, stage_skills
from jobmart.rules import OTHER_SKILL_CATEGORY, SKILL_CATEGORIES
from jobmart.schemas import LOCATION_FIELDS, SALARY_BOUNDS

STAGING_MODELS = ("stg_jobs", "stg_skills")
MARTS = (
    "dim_companies",
    "dim_locations",
    "dim_skills",
    "fct_jobs",
    "bridge_job_skills",
)

Models = Mapping[str, DataFrame]


def dim_companies(
    jobs: DataFrame, keys: KeyGenerator = MD5_KEYS, counted: bool = False
) -> DataFrame:
    """Return the distinct staged companies with their surrogate keys, plus `USAGE_COUNT` if `counted`."""
    return _dimension_members(jobs, ["company_name"], counted).select(
        keys.company(), "*"
    )


def dim_locations(
    jobs: DataFrame, keys: KeyGenerator = MD5_KEYS, counted: bool = False
) -> DataFrame:
    """Return the distinct staged locations with their surrogate keys, plus `USAGE_COUNT` if `counted`."""
    return _dimension_members(jobs, LOCATION_FIELDS, counted).select(
        keys.location(), "*"
    )


def dim_skills(
    pairs: DataFrame,
    keys: KeyGenerator = MD5_KEYS,
    counted: bool = False,
    categories: Mapping[str, Sequence[str]] = SKILL_CATEGORIES,
) -> DataFrame:
    """Return the distinct non-empty staged skills with surrogate key and category, plus `USAGE_COUNT` if `counted`."""
    name = col("skill_name")
    category_cases = (
        when(name.isin(*skills), category) for category, skills in categories.items()
    )
    category = coalesce(*category_cases, lit(OTHER_SKILL_CATEGORY)).alias(
        "skill_category"
    )
    return (
        _dimension_members(pairs, ["skill_name"], counted)
        .where(name != "")
        .select(keys.skill(), "*", category)
    )


def bridge_job_skills(pairs: DataFrame, keys: KeyGenerator = MD5_KEYS) -> DataFrame:
    """Return the keys of each staged pair. Duplicates and orphans are retained so the assertions can detect them."""
    return pairs.select(keys.job(), keys.skill())


def fct_jobs(
    jobs: DataFrame, *extra_cols: Column | str, keys: KeyGenerator = MD5_KEYS
) -> DataFrame:
    """Build one fact row per staged job, imputing missing salaries from the medians of `jobs`.

    `extra_cols` selects additional columns from the imputed jobs, such as load metadata.
    """
    return impute_salaries(jobs.drop("job_description")).select(
        keys.job(),
        "job_id",
        col("title").alias("job_title"),
        keys.company(),
        keys.location(),
        "posted_date",
        *SALARY_BOUNDS,
        "salary_midpoint",
        "currency",
        "work_type",
        *extra_cols,
    )


def fact_without_salaries(jobs: DataFrame, keys: KeyGenerator = MD5_KEYS) -> DataFrame:
    """Return the fact table's keys and grouping columns, for count-only reports that need no salary imputation."""
    title = col("title").alias("job_title")
    return jobs.select(
        keys.job(), "job_id", title, keys.company(), keys.location(), "work_type"
    )


def fact_with_skills(
    fact: DataFrame, bridge: DataFrame, skills: DataFrame
) -> DataFrame:
    """Add `skills` to a fact table keyed by `MD5_KEYS`: each job's distinct skill names, sorted and joined by '|'.

    Keys are shuffled as binary because their hex strings are twice as long and do not compress in the shuffle.
    """
    key_cols = ("job_key", "company_key", "location_key")
    job_skills = lookup_join(bridge, skills, ["skill_key"], "inner").select(
        unhex("job_key").alias("job_key"), "skill_name"
    )
    skill_names = array_join(sort_array(collect_set("skill_name")), "|").alias("skills")
    skill_lists = job_skills.repartition("job_key").groupBy("job_key").agg(skill_names)
    joined = fact.withColumns({key: unhex(key) for key in key_cols}).join(
        skill_lists.hint("shuffle_hash"), "job_key", "left"
    )
    return joined.withColumns({key: lower(F.hex(key)) for key in key_cols}).fillna(
        "", ["skills"]
    )


def job_models(
    jobs: DataFrame,
    keys: KeyGenerator = MD5_KEYS,
    salaries: bool = True,
    counted: bool = False,
) -> dict[str, DataFrame]:
    """Return the four models of the staged jobs, keyed by name. No medians are computed if `salaries` is false."""
    return {
        "stg_jobs": jobs,
        "dim_companies": dim_companies(jobs, keys, counted),
        "dim_locations": dim_locations(jobs, keys, counted),
        "fct_jobs": (
            fct_jobs(jobs, keys=keys) if salaries else fact_without_salaries(jobs, keys)
        ),
    }


def skill_models(
    pairs: DataFrame, keys: KeyGenerator = MD5_KEYS, counted: bool = False
) -> dict[str, DataFrame]:
    """Return the three models of the staged job-skill pairs, keyed by name."""
    return {
        "stg_skills": pairs,
        "dim_skills": dim_skills(pairs, keys, counted),
        "bridge_job_skills": bridge_job_skills(pairs, keys),
    }


def build_models(
    raw_jobs: DataFrame,
    job_skills: DataFrame,
    strict: bool = False,
    salaries: bool = True,
) -> dict[str, DataFrame]:
    """Build the two staging models and five marts from the raw tables, keyed by name."""
    return job_models(stage_jobs(raw_jobs, strict), salaries=salaries) | skill_models(
        stage_skills(job_skills)
    )


def filter_jobs_after_watermark(fact: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return the staged jobs posted after the fact table's latest posted_date, or all jobs if it is empty.

    This is cheaper than a full refresh, but misses late-arriving, same-day and undated postings.
    """
    row_count, watermark = fact.agg(count("*"), F.max("posted_date")).first()
    return jobs.where(col("posted_date") > lit(watermark)) if row_count else jobs


def detect_fact_changes(
    old_fact: DataFrame, new_fact: DataFrame, tolerance: float = 0.001
) -> DataFrame:
    """Return the jobs whose fact row is new or changed, with their old and new salary midpoints.

    `new_fact` must have a boolean `delivered` column. A job that changed without being delivered was affected
    only by new medians and is marked 'reimputed'. Salary differences within `tolerance` are ignored.
    """
    attribute_cols = (
        "job_title",
        "company_key",
        "location_key",
        "posted_date",
        "currency",
        "work_type",
    )
    salary_cols = (*SALARY_BOUNDS, "salary_midpoint")
    previous = old_fact.select(
        "job_id",
        struct(*attribute_cols).alias("old_fields"),
        struct(*salary_cols).alias("old"),
    )
    is_new = col("old").isNull()
    max_salary_diff = greatest(
        *(F.abs(col(name) - col("old")[name]) for name in salary_cols)
    )
    change_type = (
        when(is_new, "inserted")
        .when(col("delivered"), "updated")
        .otherwise("reimputed")
    )
    return (
        new_fact.join(previous, "job_id", "left")
        .where(
            is_new
            | (struct(*attribute_cols) != col("old_fields"))
            | (max_salary_diff > tolerance)
        )
        .select(
            "job_id",
            change_type.alias("change_type"),
            col("old.salary_midpoint").alias("old_midpoint"),
            col("salary_midpoint").alias("new_midpoint"),
        )
    )


def _dimension_members(
    df: DataFrame, columns: Sequence[str], counted: bool
) -> DataFrame:
    members = df.groupBy(*columns).agg(count("*").alias(USAGE_COUNT))
    return members if counted else members.drop(USAGE_COUNT)
