"""Skill demand reports by job, country, month and taxonomy category."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_contains,
    array_union,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    flatten,
    lag,
    posexplode,
    size,
    sort_array,
    to_json,
    trunc,
    try_divide,
    when,
)

from jobmart.functions.numbers import has_positive_bounds, midpoint
from jobmart.operators.graphs import find_ancestors
from jobmart.operators.quantiles import exact_quantiles
from jobmart.operators.skew import lookup_join, top_per_key
from jobmart.operators.staging import stage_skills
from jobmart.rules import DEFAULT_SKILLS
from jobmart.workspace import materialize


def skill_sets(
    jobs: DataFrame, job_skills: DataFrame, *columns: str, how: str = "inner"
) -> DataFrame:
    """Return job_id, `columns` and a sorted `skills` array of each job's distinct non-blank skills.

    Skills are deduplicated before the shuffle, and the array size is bounded by the vocabulary size.
    With `how='left'`, jobs without skills are kept with an empty array.
    """
    non_blank_skills = stage_skills(job_skills).where(col("skill_name") != "")
    skills_by_job = non_blank_skills.groupBy("job_id").agg(
        sort_array(collect_set("skill_name")).alias("skills")
    )
    return jobs.join(skills_by_job, "job_id", how).select(
        "job_id", *columns, coalesce("skills", array()).alias("skills")
    )


def explode_skill_sets(
    jobs: DataFrame, job_skills: DataFrame, *columns: str
) -> DataFrame:
    """Explode `skill_sets` into one row per job and skill_name."""
    return skill_sets(jobs, job_skills, *columns).select(
        "job_id", *columns, explode("skills").alias("skill_name")
    )


def skills_as_json(jobs: DataFrame, job_skills: DataFrame) -> DataFrame:
    """Return every job with its skill_count and its skills as a sorted JSON array."""
    return skill_sets(jobs, job_skills, how="left").select(
        "job_id",
        size("skills").cast("bigint").alias("skill_count"),
        to_json("skills").alias("skills_json"),
    )


def presence_matrix(
    jobs: DataFrame, job_skills: DataFrame, skills: Sequence[str] = DEFAULT_SKILLS
) -> DataFrame:
    """Return every job with a `has_<skill>` flag for each of `skills` and a count of its other skills."""
    flags = (
        array_contains("skills", skill).alias(f"has_{skill.lower()}")
        for skill in skills
    )
    other_count = size(F.filter("skills", lambda name: ~name.isin(*skills))).cast(
        "bigint"
    )
    return skill_sets(jobs, job_skills, how="left").select(
        "job_id", *flags, other_count.alias("other_skills")
    )


def top_skills_by_country(
    jobs: DataFrame, job_skills: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each country's top skills, with their share of its jobs and the ratio to their overall share."""
    demand = materialize(
        explode_skill_sets(jobs, job_skills, "country")
        .groupBy("country", "skill_name")
        .agg(count("*").alias("job_count"))
    )
    country_totals = jobs.groupBy("country").agg(count("*").alias("country_jobs"))
    skill_totals = demand.groupBy("skill_name").agg(
        F.sum("job_count").alias("skill_jobs")
    )
    top_skills = top_per_key(
        demand, ["country"], [desc("job_count"), "skill_name"], top_n, "skill_rank"
    )
    share = col("job_count") / col("country_jobs")
    overall_share = col("skill_jobs") / jobs.agg(count("*")).scalar()
    return (
        top_skills.join(country_totals, "country")
        .join(skill_totals, "skill_name")
        .select(
            "country",
            "skill_rank",
            "skill_name",
            "job_count",
            share.alias("job_share"),
            (share / overall_share).alias("concentration"),
        )
    )


def monthly_demand(jobs: DataFrame, job_skills: DataFrame) -> DataFrame:
    """Count jobs per skill and posting month, with their share of the month and month-over-month growth."""
    job_months = jobs.select(
        "job_id", trunc("posted_date", "month").alias("month_start")
    )
    demand = (
        explode_skill_sets(job_months, job_skills, "month_start")
        .groupBy("skill_name", "month_start")
        .count()
    )
    monthly_totals = job_months.groupBy("month_start").agg(
        count("*").alias("month_jobs")
    )

    skill_window = Window.partitionBy("skill_name").orderBy("month_start")
    is_consecutive_month = add_months(lag("month_start").over(skill_window), 1) == col(
        "month_start"
    )
    previous_count = when(
        is_consecutive_month, lag("count").over(skill_window)
    ).otherwise(0)
    # Years have four digits, so there are at most 120,000 months to broadcast.
    return demand.join(broadcast(monthly_totals), "month_start").select(
        "skill_name",
        "month_start",
        col("count").alias("job_count"),
        (col("count") / col("month_jobs")).alias("job_share"),
        previous_count.alias("previous_count"),
        (try_divide("count", previous_count) - 1).alias("growth"),
    )


def salary_premium(jobs: DataFrame, job_skills: DataFrame) -> DataFrame:
    """Compute each skill's median ratio of job pay to peer median pay (same title, country and currency)."""
    peer_keys = ["title", "country", "currency"]
    job_pay = materialize(
        jobs.where(has_positive_bounds()).select(
            "job_id", *peer_keys, midpoint().alias("pay")
        )
    )
    peer_medians = (
        exact_quantiles(job_pay, peer_keys, ["pay"])
        .where(col("row_count") > 1)
        .select(*peer_keys, "pay.median")
    )
    pay_ratios = lookup_join(job_pay, peer_medians, peer_keys, "inner").withColumn(
        "ratio", col("pay") / col("median")
    )
    return exact_quantiles(
        explode_skill_sets(pay_ratios, job_skills, "ratio"), ["skill_name"], ["ratio"]
    ).select(
        "skill_name",
        col("row_count").alias("job_count"),
        col("ratio.median").alias("median_pay_ratio"),
    )


def taxonomy_rollup(
    jobs: DataFrame, job_skills: DataFrame, taxonomy: DataFrame
) -> DataFrame:
    """Return distinct job and skill counts and minimum path length for each in-demand skill and its ancestors."""
    ancestors = find_ancestors(taxonomy.select("node_name", "parent_name")).toDF(
        "skill_name", "node_name", "steps"
    )
    ancestors_by_skill = ancestors.groupBy("skill_name").agg(
        collect_list("node_name").alias("headings")
    )
    # Deduplicate nodes per job first, so the distinct job count is a plain count with map-side aggregation.
    job_counts = materialize(
        lookup_join(
            explode_skill_sets(jobs, job_skills), ancestors_by_skill, ["skill_name"]
        )
        .groupBy("job_id")
        .agg(
            collect_list("skill_name").alias("skills"),
            flatten(collect_list("headings")).alias("headings"),
        )
        .select(
            "skills",
            posexplode(array_union("skills", "headings")).alias("index", "node_name"),
        )
        .groupBy("node_name")
        .agg(
            count("*").alias("job_count"),
            bool_or(col("index") < size("skills")).alias("is_skill"),
        )
    )
    in_demand = job_counts.where("is_skill").selectExpr(
        "node_name AS skill_name", "node_name", "0 AS steps"
    )
    skill_paths = in_demand.union(ancestors.join(in_demand, "skill_name", "left_semi"))
    node_stats = skill_paths.groupBy("node_name").agg(
        count("*").alias("skill_count"), F.min("steps").alias("min_steps")
    )
    return job_counts.drop("is_skill").join(node_stats, "node_name")
