"""Forecast the weekly number of postings for each skill."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    datediff,
    floor,
    greatest,
    lit,
    try_divide,
    when,
)

from jobmart.functions.labels import explode_structs, build_struct
from jobmart.operators.skills import explode_skill_sets
from jobmart.workspace import materialize_and_measure

# Default start (a Monday) of the first forecast week.
FORECAST_START_DATE = date(2026, 5, 4)

# Historical job count at which a skill's own trend and the market trend are weighted equally.
TREND_PRIOR_JOBS = 1000


def forecast_demand(
    jobs: DataFrame,
    job_skills: DataFrame,
    start: date = FORECAST_START_DATE,
    weeks: int = 4,
    history_weeks: int = 40,
) -> DataFrame:
    """Return weekly forecast, baseline and actual job counts over the next `weeks` for skills seen before `start`.

    The baseline is the mean over the last `history_weeks`. The forecast extrapolates a least-squares
    trend over that window, shrinking the slopes of rare skills toward the overall market growth.
    The fit needs only two sums, so weeks without postings do not need to be zero-filled.
    """
    week = floor(datediff("posted_date", lit(start)) / 7)
    mean_week = -(history_weeks + 1) / 2
    sum_of_squares = history_weeks * (history_weeks**2 - 1) / 12
    is_recent = week.between(-history_weeks, -1)
    trends_df, market_metrics = materialize_and_measure(
        explode_skill_sets(jobs, job_skills, "posted_date")
        .groupBy("skill_name")
        .agg(
            count_if(is_recent).alias("recent"),
            (
                F.sum(when(is_recent, week - mean_week).otherwise(0.0)) / sum_of_squares
            ).alias("slope"),
            array(*(count_if(week == offset) for offset in range(weeks))).alias(
                "actual"
            ),
            F.min(week).alias("first_week"),
        )
        .where(col("first_week") < 0),
        slope_per_job=try_divide(F.sum("slope"), F.sum("recent")),
    )
    recent_jobs = col("recent")
    skill_weight = recent_jobs / (recent_jobs + TREND_PRIOR_JOBS)
    slope = skill_weight * col("slope") + (1 - skill_weight) * recent_jobs * (
        market_metrics["slope_per_job"] or 0.0
    )
    forecasts = (
        build_struct(
            week_start=lit(start + timedelta(weeks=offset)),
            actual_jobs=col("actual")[offset],
            baseline_jobs=recent_jobs / history_weeks,
            forecast_jobs=greatest(
                recent_jobs / history_weeks + slope * (offset - mean_week), lit(0.0)
            ),
        )
        for offset in range(weeks)
    )
    return trends_df.select("skill_name", explode_structs(forecasts))
