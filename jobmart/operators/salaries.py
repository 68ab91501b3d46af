"""Median imputation of missing salary bounds, and salary conversion to US dollars."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, last, lit, struct, when

from jobmart.functions.labels import explode_structs, build_struct
from jobmart.functions.numbers import midpoint
from jobmart.operators.quantiles import exact_quantiles
from jobmart.operators.skew import USAGE_COUNT, SizedTable, lookup_join
from jobmart.rules import ALL
from jobmart.schemas import LOCATION_FIELDS, SALARY_BOUNDS

# Maps each scope name to its grouping columns, in fallback order with the most specific first.
Scopes = Mapping[str, Sequence[str]]
TITLE_ONLY: Scopes = {"title": ("title",)}
TITLE_WITH_FALLBACK: Scopes = {**TITLE_ONLY, "overall": ()}
LOCATION_WITH_FALLBACK: Scopes = {
    "title_location": ("title", *LOCATION_FIELDS),
    **TITLE_WITH_FALLBACK,
}
ROLE_WITH_FALLBACK: Scopes = {
    "role_seniority": ("standard_role", "seniority", "currency"),
    "role": ("standard_role", "currency"),
    "currency": ("currency",),
}

QuantileFunction = Callable[[DataFrame, Sequence[str], Sequence[str]], DataFrame]

SOURCE_OWN = "own"
SOURCE_COLUMNS = {"salary_min": "min_source", "salary_max": "max_source"}


def salary_medians(
    jobs: DataFrame,
    scopes: Scopes = TITLE_WITH_FALLBACK,
    quantiles: QuantileFunction = exact_quantiles,
) -> DataFrame:
    """Compute counts and medians of both salary bounds per scope and group, in one scan of staged jobs.

    Grouping columns that a scope does not use are null in its rows.
    """
    keys = list(
        dict.fromkeys(key for scope_keys in scopes.values() for key in scope_keys)
    )
    grouping_sets = (
        build_struct(
            scope=scope,
            **{key: col(key) if key in scope_keys else None for key in keys},
        )
        for scope, scope_keys in scopes.items()
    )
    exploded = jobs.select(explode_structs(grouping_sets), *SALARY_BOUNDS)
    return quantiles(exploded, ["scope", *keys], SALARY_BOUNDS).select(
        "scope",
        *keys,
        col("row_count").alias("job_count"),
        col("salary_min.count").alias("min_count"),
        col("salary_max.count").alias("max_count"),
        col("salary_min.median").alias("median_min"),
        col("salary_max.median").alias("median_max"),
    )


def median_report(jobs: DataFrame) -> DataFrame:
    """Return `salary_medians` by title, plus an overall row titled 'All' even when the input is empty."""
    medians = salary_medians(jobs).fillna(ALL, ["title"])
    zero_counts = (
        lit(0).alias(name) for name in ("job_count", "min_count", "max_count")
    )
    row_if_empty = jobs.groupBy().count().where(col("count") == 0)
    overall = row_if_empty.select(
        lit("overall").alias("scope"), lit(ALL).alias("title"), *zero_counts
    )
    return medians.unionByName(overall, allowMissingColumns=True)


def impute_salaries(
    jobs: DataFrame,
    scopes: Scopes = TITLE_WITH_FALLBACK,
    zero_if_unknown: bool = True,
    quantiles: QuantileFunction = exact_quantiles,
) -> DataFrame:
    """Impute each missing bound of staged jobs with the median of the most specific scope that has one.

    Both bounds are cast to double and imputed independently, so the minimum may exceed the maximum.
    Adds `salary_midpoint`, plus `min_source` and `max_source` ('own', a scope name or 'zero').
    """
    # Only groups with both null and non-null values can impute anything. Filtering out the rest removes
    # the long tail of one-off titles, which usually makes the medians small enough to broadcast.
    can_impute = expr(
        "min_count BETWEEN 1 AND job_count - 1 OR max_count BETWEEN 1 AND job_count - 1"
    )
    medians = SizedTable.of(salary_medians(jobs, scopes, quantiles).where(can_impute))

    candidates = {
        SOURCE_OWN: struct(
            *(col(bound).cast("double").alias(bound) for bound in SALARY_BOUNDS)
        )
    }
    candidates |= {scope: col(f"_{scope}") for scope in scopes}
    if zero_if_unknown:
        candidates["zero"] = build_struct(salary_min=0.0, salary_max=0.0)

    imputed = {}
    for bound, source in SOURCE_COLUMNS.items():
        imputed[bound] = coalesce(*(salary[bound] for salary in candidates.values()))
        imputed[source] = coalesce(
            *(
                when(salary[bound].isNotNull(), name)
                for name, salary in candidates.items()
            )
        )
    return (
        _with_medians(jobs, medians, scopes)
        .withColumns(imputed)
        .select(
            *jobs.columns, *SOURCE_COLUMNS.values(), midpoint().alias("salary_midpoint")
        )
    )


def is_imputed() -> Column:
    """Flag rows where `impute_salaries` imputed at least one salary bound."""
    return (
        (col("min_source") != SOURCE_OWN) | (col("max_source") != SOURCE_OWN)
    ).alias("is_imputed")


def convert_to_usd(jobs: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Convert the salary bounds of staged jobs at the rate effective on the posting date, added as `usd_rate`.

    Jobs with no effective rate get null bounds. The as-of join runs on each currency's distinct
    dates, so window size is bounded by the number of dates rather than the number of jobs.
    """
    join_keys = ["currency", "posted_date"]
    valid_rates = fx_rates.where(col("usd_rate") > 0).withColumnRenamed(
        "rate_date", "posted_date"
    )
    latest_rate = last("usd_rate", ignorenulls=True).over(
        Window.partitionBy("currency").orderBy("posted_date")
    )
    daily_rates = (
        valid_rates.unionByName(jobs.select(*join_keys), allowMissingColumns=True)
        .groupBy(*join_keys)
        .agg(F.max("usd_rate").alias("usd_rate"))
        .withColumn("usd_rate", latest_rate)
        .dropna()
    )
    rate = when(col("currency") == "USD", 1).otherwise(col("usd_rate"))
    converted = {bound: (col(bound) * rate).cast("double") for bound in SALARY_BOUNDS}
    return lookup_join(jobs, daily_rates, join_keys).withColumns(
        {**converted, "usd_rate": rate.cast("double")}
    )


def _with_medians(jobs: DataFrame, medians: SizedTable, scopes: Scopes) -> DataFrame:
    """Add a `_<scope>` struct for each scope, holding both medians of the job's group.

    If the medians are too large to broadcast, only jobs with a missing bound are shuffled.
    """
    is_missing = midpoint().isNull()
    missing_count_sql = f"job_count - least(min_count, max_count) AS {USAGE_COUNT}"
    joined = jobs if medians.is_small else jobs.where(is_missing)
    for scope, keys in scopes.items():
        median_struct = build_struct(
            salary_min=col("median_min"), salary_max=col("median_max")
        ).alias(f"_{scope}")
        scope_medians = medians.where(col("scope") == scope)
        if keys:
            joined = lookup_join(
                joined,
                scope_medians.select(*keys, median_struct, missing_count_sql),
                keys,
            )
        else:
            joined = joined.withColumn(
                f"_{scope}", scope_medians.rows.select(median_struct).scalar()
            )
    return (
        joined
        if medians.is_small
        else joined.unionByName(jobs.where(~is_missing), allowMissingColumns=True)
    )
