"""Market-level reports: employers, industries, open postings and feed reach."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lead,
    lit,
    nullif,
    sequence,
    trim,
    when,
    xxhash64,
)

from jobmart.functions.labels import (
    explode_filter_values,
    month_label,
    explode_structs,
    build_struct,
    week_start,
)
from jobmart.functions.numbers import has_positive_bounds, midpoint
from jobmart.operators.quantiles import approximate_quantiles, exact_quantiles
from jobmart.operators.salaries import convert_to_usd
from jobmart.operators.skew import lookup_join, top_per_key
from jobmart.operators.skills import explode_skill_sets
from jobmart.rules import ALL, DEFAULT_RULES, UNKNOWN, QualityRules
from jobmart.schemas import LOCATION_FIELDS, SALARY_BOUNDS
from jobmart.workspace import materialize

PERCENTILES = (10, 25, 50, 75, 90)

# 2^14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
SKETCH_LOG_SIZE = 14


def hiring_profiles(jobs: DataFrame, job_skills: DataFrame) -> DataFrame:
    """Summarize each employer's job, title and location counts, remote share, salary disclosure and top skill."""
    profiles = jobs.groupBy("company_name").agg(
        F.count("*").alias("job_count"),
        count_distinct("title").alias("title_count"),
        count_distinct(*LOCATION_FIELDS).alias("location_count"),
        avg(col("work_type").eqNullSafe("Remote").cast("double")).alias("remote_share"),
        avg(midpoint().isNotNull().cast("double")).alias("disclosed_share"),
        F.min("posted_date").alias("first_posted"),
        F.max("posted_date").alias("last_posted"),
    )
    skill_counts = (
        explode_skill_sets(jobs, job_skills, "company_name")
        .groupBy("company_name", "skill_name")
        .count()
    )
    top_skills = top_per_key(
        skill_counts, ["company_name"], [desc("count"), "skill_name"], 1, "place"
    )
    return profiles.join(
        top_skills.select("company_name", col("skill_name").alias("top_skill")),
        "company_name",
        "left",
    )


def industry_demand(
    jobs: DataFrame, profiles: DataFrame, fx_rates: DataFrame
) -> DataFrame:
    """Roll up job count, employer count and median disclosed USD salary by industry and size, industry, and overall."""
    dimensions = ["industry", "size_range"]
    grouping_sets = {"size": dimensions, "industry": ["industry"], "total": []}
    usd_jobs = convert_to_usd(
        jobs.select(
            "job_id", "company_name", "currency", "posted_date", *SALARY_BOUNDS
        ),
        fx_rates,
    )
    salary_counts = usd_jobs.groupBy("company_name", midpoint().alias("pay")).count()
    enriched = materialize(
        lookup_join(salary_counts, profiles, ["company_name"]).fillna(
            UNKNOWN, dimensions
        )
    )

    # Each employer has one industry and size range, so the counts are additive and subtotals need no extra distinct.
    employers = enriched.groupBy("company_name", *dimensions).agg(
        F.sum("count").alias("jobs")
    )
    counts = (
        employers.select(_explode_grouping_sets(grouping_sets, dimensions), "jobs")
        .groupBy("grain", *dimensions)
        .agg(F.sum("jobs").alias("job_count"), F.count("*").alias("company_count"))
    )
    group_cols = ["grain", *dimensions]
    salaries = enriched.select(
        _explode_grouping_sets(grouping_sets, dimensions), "pay", "count"
    )
    medians = exact_quantiles(salaries, group_cols, ["pay"], weight="count")
    return counts.join(
        medians.select(*group_cols, col("pay.median").alias("median_usd")), group_cols
    )


def open_postings_daily(
    jobs: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Count open, new and expiring jobs per country and day, up to `rules.as_of`.

    The open count is a running sum over the days on which it changes, forward-filled across the
    days in between. Jobs are pre-aggregated by day, so no later step processes individual jobs.
    """
    posted_date = col("posted_date")
    count = col("count")
    stale_days = rules.stale_days
    events = (
        build_struct(day=posted_date, change=count, new_jobs=count, expiring_jobs=0),
        build_struct(
            day=date_add(posted_date, stale_days),
            change=0,
            new_jobs=0,
            expiring_jobs=count,
        ),
        build_struct(
            day=date_add(posted_date, stale_days + 1),
            change=-count,
            new_jobs=0,
            expiring_jobs=0,
        ),
    )
    country_window = Window.partitionBy("country").orderBy("day")
    intervals = (
        jobs.groupBy("country", "posted_date")
        .count()
        .select("country", explode_structs(events))
        .where(col("day") <= rules.as_of)
        .groupBy("country", "day")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("change", "new_jobs", "expiring_jobs")
            )
        )
        .withColumn("open_jobs", F.sum("change").over(country_window))
        .withColumn(
            "until",
            coalesce(date_sub(lead("day").over(country_window), 1), lit(rules.as_of)),
        )
        .where(col("open_jobs") > 0)
    )
    is_event_day = col("calendar_day") == col("day")
    event_counts = (
        when(is_event_day, col(name)).otherwise(0).alias(name)
        for name in ("new_jobs", "expiring_jobs")
    )
    return (
        intervals.withColumn(
            "offset", explode(sequence(lit(0), datediff("until", "day")))
        )
        .withColumn("calendar_day", date_add("day", "offset"))
        .select("country", "calendar_day", "open_jobs", *event_counts)
    )


def salary_percentiles(
    jobs: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles of disclosed salaries per currency, by posting month and for 'All'."""
    salaries = jobs.where((col("currency") != "") & has_positive_bounds()).select(
        "currency",
        month_label(col("posted_date")).alias("month"),
        midpoint().alias("pay"),
    )
    period_salaries = salaries.withColumn(
        "posting_period", explode_filter_values(col("month"))
    )
    probabilities = {f"p{pct}": pct / 100 for pct in percentiles}
    summary = approximate_quantiles(
        period_salaries, ["currency", "posting_period"], ["pay"], probabilities
    )
    structs = (
        build_struct(pct=pct, job_count=col("row_count"), salary=col(f"pay.p{pct}"))
        for pct in percentiles
    )
    return summary.select("currency", "posting_period", explode_structs(structs))


def feed_reach(feed: DataFrame) -> DataFrame:
    """Estimate distinct postings and employers by source and week, by source, by week and overall.

    HyperLogLog sketches are built once at the finest grain, then unioned to produce the subtotals.
    """
    dimensions = ["source_name", "fetch_week"]
    grouping_sets = {
        "source_week": dimensions,
        "source": ["source_name"],
        "week": ["fetch_week"],
        "total": [],
    }
    measures = {
        "distinct_jobs": col("job_id"),
        "distinct_companies": nullif(trim("company_name"), lit("")),
    }

    def build_sketch(value: Column) -> Column:
        # Hash first: the sketch would otherwise ignore empty strings, which are valid ids.
        return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), SKETCH_LOG_SIZE)

    sketches = (
        feed.groupBy("source_name", week_start(col("fetched_at")).alias("week"))
        .agg(
            F.count("*").alias("row_count"),
            *(build_sketch(value).alias(name) for name, value in measures.items()),
        )
        .withColumn("fetch_week", col("week").cast("string"))
    )
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in measures
    )
    return (
        sketches.select(
            _explode_grouping_sets(grouping_sets, dimensions), "row_count", *measures
        )
        .groupBy("grain", *dimensions)
        .agg(F.sum("row_count").alias("row_count"), *estimates)
    )


def _explode_grouping_sets(
    grouping_sets: Mapping[str, Sequence[str]], columns: Sequence[str]
) -> Column:
    """Return a generator column that emits one row per grouping set, with 'All' in the rolled-up `columns`."""
    return explode_structs(
        build_struct(
            grain=grain,
            **{name: col(name) if name in group_cols else ALL for name in columns},
        )
        for grain, group_cols in grouping_sets.items()
    )
