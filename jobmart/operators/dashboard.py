"""Metrics for the dashboard and the reporting workbook, computed from the marts.

Reports pre-aggregate the fact table by location key before joining the location dimension, so a
city with most of the jobs does not skew the join. Joins on `job_key` need no skew handling: stored
job-skill pairs are unique, so a job has at most one bridge row per skill name in the vocabulary.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, count, desc, lit, when

from jobmart.functions.labels import (
    explode_filter_values,
    explode_structs,
    build_struct,
)
from jobmart.functions.numbers import mean_to_cents
from jobmart.operators.marts import Models
from jobmart.operators.quantiles import Fractions, exact_quantiles, exact_quantiles_sql
from jobmart.operators.sequences import number_rows
from jobmart.operators.skew import USAGE_COUNT, lookup_join, top_per_key
from jobmart.rules import ALL
from jobmart.schemas import LOCATION_FIELDS, SALARY_BOUNDS
from jobmart.workspace import materialize

DETAIL_COLUMNS = (
    "job_id",
    "job_title",
    "company_name",
    *LOCATION_FIELDS,
    "posted_date",
    *SALARY_BOUNDS,
    "salary_midpoint",
    "currency",
    "work_type",
)
BOX_PLOT_QUANTILES = {
    "min_salary": 0.0,
    "q1": 0.25,
    "median_salary": 0.5,
    "q3": 0.75,
    "max_salary": 1.0,
}
TOP_LOCATIONS = 15

# Box plot fences lie this many interquartile ranges below Q1 and above Q3. The tolerance prevents
# floating-point error from turning a value exactly on a fence into an outlier.
IQR_MULTIPLIER = 1.5
FENCE_TOLERANCE = 0.00001


@dataclass(frozen=True)
class Selection:
    """The values of the dashboard's three filters. 'All' disables a filter."""

    country: str = ALL
    work_type: str = ALL
    job_title: str = ALL

    def apply(self, df: DataFrame) -> DataFrame:
        """Apply each active filter whose column exists in `df`."""
        conditions = (
            col(name) == value
            for name, value in vars(self).items()
            if value != ALL and name in df.columns
        )
        return reduce(DataFrame.where, conditions, df)


NO_FILTERS = Selection()


def join_locations(
    df: DataFrame, locations: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add city, state and country. Rows fan out when several locations share a location key."""
    return lookup_join(df, locations, ["location_key"], how)


def get_job_details(marts: Models, filters: Selection = NO_FILTERS) -> DataFrame:
    """Return the filtered fact rows with their location and company name."""
    return _join_job_dimensions(marts, filters, "inner").select(*DETAIL_COLUMNS)


def compute_kpis(marts: Models) -> DataFrame:
    """Return one row with the job, company and skill counts and the mean of the positive salary midpoints."""
    midpoint = col("salary_midpoint")
    totals = marts["fct_jobs"].agg(
        count("*").alias("total_jobs"),
        mean_to_cents(when(midpoint > 0, midpoint)).alias("avg_salary"),
    )
    return totals.select(
        "total_jobs",
        marts["dim_companies"].agg(count("*")).scalar().alias("total_companies"),
        marts["dim_skills"].agg(count("*")).scalar().alias("total_skills"),
        "avg_salary",
    )


def compute_skill_totals(marts: Models) -> DataFrame:
    """For each skill, count the bridge rows that match a job (job_count) and average their salary midpoints."""
    totals = (
        marts["bridge_job_skills"]
        .join(marts["fct_jobs"], "job_key")
        .groupBy("skill_key")
        .agg(
            count("*").alias("job_count"),
            mean_to_cents(col("salary_midpoint")).alias("avg_salary"),
        )
    )
    return marts["dim_skills"].join(totals, "skill_key").drop("skill_key", USAGE_COUNT)


def skill_demand(marts: Models) -> DataFrame:
    """Return the output of `compute_skill_totals` with a `demand_rank`, highest job count first."""
    ranked = number_rows(
        materialize(compute_skill_totals(marts)),
        [desc("job_count"), "skill_name"],
        "demand_rank",
    )
    return ranked.orderBy("demand_rank")


def get_filter_options(marts: Models) -> DataFrame:
    """Return the options for each filter. Titles are listed per combination of country and work type filters."""
    job_counts = _count_by_location(marts, "work_type", "job_title")
    facets = {"country": "country", "work_type": "work_type", "title": "job_title"}
    options = (
        build_struct(facet=facet, option_value=col(name))
        for facet, name in facets.items()
    )
    is_unfiltered = (col("country_filter") == ALL) & (col("work_type_filter") == ALL)
    return (
        _explode_filters(job_counts, "country", "work_type")
        .select("country_filter", "work_type_filter", explode_structs(options))
        .where(
            col("option_value").isNotNull()
            & ((col("facet") == "title") | is_unfiltered)
        )
        .select("facet", "country_filter", "work_type_filter", "option_value")
        .distinct()
    )


def compute_salary_box_stats(marts: Models) -> DataFrame:
    """Compute salary midpoint quartiles, whiskers and outlier counts by country filter, title and work type."""
    group_keys = ["country_filter", "job_title", "work_type"]
    job_counts = _count_by_location(marts, "job_title", "work_type", "salary_midpoint")
    midpoint_counts = _explode_filters(
        materialize(job_counts.drop("location_key", "city", "state")), "country"
    )
    quartiles = _summarize_midpoints(
        midpoint_counts, group_keys, BOX_PLOT_QUANTILES, "job_count"
    )
    midpoint = col("salary_midpoint")
    fence_offset = IQR_MULTIPLIER * (col("q3") - col("q1")) + FENCE_TOLERANCE
    within_fences = midpoint.between(col("q1") - fence_offset, col("q3") + fence_offset)
    return (
        lookup_join(
            midpoint_counts.withColumnRenamed("job_count", "jobs"),
            quartiles.withColumn(USAGE_COUNT, col("job_count")),
            group_keys,
            "inner",
        )
        .groupBy(*quartiles.columns)
        .agg(
            F.min(when(within_fences, midpoint)).alias("lower_whisker"),
            F.max(when(within_fences, midpoint)).alias("upper_whisker"),
            F.sum(when(within_fences, 0).otherwise(col("jobs"))).alias("outlier_count"),
        )
    )


def compute_work_type_share(marts: Models) -> DataFrame:
    """Compute the job count and share of each non-null work type, per country filter."""
    location_counts = _count_by_location(marts, "work_type").where(
        col("work_type").isNotNull()
    )
    work_type_counts = _sum_job_counts(
        _explode_filters(location_counts, "country"), "country_filter", "work_type"
    )
    filter_total = F.sum("job_count").over(Window.partitionBy("country_filter"))
    return work_type_counts.withColumn("job_share", col("job_count") / filter_total)


def get_top_locations(marts: Models, top_n: int = TOP_LOCATIONS) -> DataFrame:
    """Return the `top_n` cities by job count for each combination of country and work type filters."""
    filter_columns = ["country_filter", "work_type_filter"]
    location_counts = _explode_filters(
        _count_by_location(marts, "work_type"), "country", "work_type"
    )
    city_counts = _sum_job_counts(location_counts, *filter_columns, "city", "country")
    top_cities = top_per_key(
        city_counts, filter_columns, _location_sort_order(), top_n, "location_rank"
    )
    return top_cities.select(
        *filter_columns, "location_rank", "city", "country", "job_count"
    )


def compute_city_salary_stats(marts: Models) -> DataFrame:
    """Compute the job count and exact median salary midpoint for each city and state."""
    jobs_with_location = join_locations(
        marts["fct_jobs"].select("job_id", "location_key", "salary_midpoint"),
        marts["dim_locations"],
    )
    return _summarize_midpoints(
        jobs_with_location, ["city", "state"], {"median_salary": 0.5}
    )


def salary_distribution_sql(fact_table: str, num_partitions: int) -> str:
    """Return SQL for the count, min, max, quartiles and mean of the salary midpoint by title and currency."""
    summary_sql = exact_quantiles_sql(
        fact_table,
        ["job_title", "currency"],
        ["salary_midpoint"],
        BOX_PLOT_QUANTILES,
        num_partitions,
    )
    quantile_columns = ", ".join(
        f"salary_midpoint.{name} AS {name}" for name in BOX_PLOT_QUANTILES
    )
    return f"""
        SELECT job_title, currency, row_count AS job_count, {quantile_columns}, salary_midpoint.mean AS mean_salary
        FROM ({summary_sql})
    """


def build_page_panels(marts: Models, filters: Selection = NO_FILTERS) -> DataFrame:
    """Return all dashboard panels as (panel, label, sub_label, job_count, amount).

    The 'kpi' and 'skill' panels ignore the filters, and the title filter applies only to the 'salary' panel.
    """
    fact = marts["fct_jobs"].select(
        "job_id", "location_key", "job_title", "work_type", "salary_midpoint"
    )
    filtered_jobs = join_locations(
        replace(filters, job_title=ALL).apply(fact),
        filters.apply(marts["dim_locations"]),
    )

    kpis = compute_kpis(marts)
    kpi_structs = (
        build_struct(label=name, amount=col(name).cast("double"))
        for name in kpis.columns
    )
    median_salaries = _summarize_midpoints(
        filters.apply(filtered_jobs), ["job_title", "work_type"], {"amount": 0.5}
    )
    work_type_counts = (
        filtered_jobs.where(col("work_type").isNotNull()).groupBy("work_type").count()
    )
    share = col("count") / work_type_counts.agg(F.sum("count")).scalar()
    city_counts = filtered_jobs.groupBy("city", "country").agg(
        count("*").alias("job_count")
    )
    panels = {
        "skill": compute_skill_totals(marts).toDF(
            "label", "sub_label", "job_count", "amount"
        ),
        "kpi": kpis.select(explode_structs(kpi_structs)),
        "salary": median_salaries.toDF("label", "sub_label", "job_count", "amount"),
        "work_type": work_type_counts.withColumn("amount", share).toDF(
            "label", "job_count", "amount"
        ),
        "location": city_counts.orderBy(*_location_sort_order())
        .limit(TOP_LOCATIONS)
        .toDF("label", "sub_label", "job_count"),
    }
    tagged_panels = (
        df.select(lit(name).alias("panel"), "*") for name, df in panels.items()
    )
    return reduce(
        lambda acc, panel: acc.unionByName(panel, allowMissingColumns=True),
        tagged_panels,
    )


def build_workbook_extract(marts: Models) -> DataFrame:
    """Return job details with one row per job-skill bridge row. A job without skills keeps one row."""
    skills = lookup_join(marts["bridge_job_skills"], marts["dim_skills"], ["skill_key"])
    jobs = _join_job_dimensions(marts, NO_FILTERS, "left")
    return jobs.join(skills, "job_key", "left").select(
        *DETAIL_COLUMNS, "skill_name", "skill_category"
    )


def get_job_ids(marts: Models) -> DataFrame:
    """Return the distinct job ids for the workbook. The fact table and the extract both retain every staged job."""
    return marts.get("stg_jobs", marts["fct_jobs"]).select("job_id").distinct()


def sum_salary_by_title(marts: Models) -> DataFrame:
    """Sum salary midpoints by title, both over the workbook extract and counting each job once.

    Each job's fan-out is computed from counts, without building the extract.
    """
    location_counts = (
        marts["dim_locations"].groupBy("location_key").agg(count("*").alias("places"))
    )
    bridge_counts = (
        marts["bridge_job_skills"].groupBy("job_key").agg(count("*").alias("pairs"))
    )
    fact = marts["fct_jobs"].select(
        "job_key", "job_title", "location_key", "salary_midpoint"
    )
    jobs = lookup_join(
        fact, location_counts.where(col("places") > 1), ["location_key"]
    ).join(bridge_counts, "job_key", "left")
    fan_out = coalesce("places", lit(1)) * coalesce("pairs", lit(1))
    return jobs.groupBy("job_title").agg(
        F.sum(fan_out).alias("extract_rows"),
        F.sum(fan_out * col("salary_midpoint")).alias("salary_sum"),
        count("*").alias("job_count"),
        F.sum("salary_midpoint").alias("salary_sum_per_job"),
    )


def _join_job_dimensions(marts: Models, filters: Selection, how: str) -> DataFrame:
    fact = filters.apply(marts["fct_jobs"])
    jobs_with_location = join_locations(
        fact, filters.apply(marts["dim_locations"]), how
    )
    return lookup_join(
        jobs_with_location, marts["dim_companies"], ["company_key"], how, census=fact
    )


def _count_by_location(marts: Models, *columns: str) -> DataFrame:
    job_counts = (
        marts["fct_jobs"]
        .groupBy("location_key", *columns)
        .agg(count("*").alias("job_count"))
    )
    return join_locations(job_counts, marts["dim_locations"])


def _explode_filters(df: DataFrame, *columns: str) -> DataFrame:
    """Explode each row into one row per `<column>_filter` value that matches it."""
    for name in columns:
        df = df.withColumn(f"{name}_filter", explode_filter_values(col(name)))
    return df


def _sum_job_counts(job_counts: DataFrame, *keys: str) -> DataFrame:
    return job_counts.groupBy(*keys).agg(F.sum("job_count").alias("job_count"))


def _location_sort_order() -> list[Column]:
    return [desc("job_count"), asc("city"), asc("country")]


def _summarize_midpoints(
    df: DataFrame, keys: Sequence[str], quantiles: Fractions, weight: str = "1"
) -> DataFrame:
    summary = exact_quantiles(df, keys, ["salary_midpoint"], quantiles, weight)
    quantile_columns = (f"salary_midpoint.{name}" for name in quantiles)
    return summary.select(*keys, col("row_count").alias("job_count"), *quantile_columns)
