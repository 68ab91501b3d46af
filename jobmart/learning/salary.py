"""Salary models. Both use log salary, because currency, seniority and skills have multiplicative effects."""

import math
from collections.abc import Sequence
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_position,
    avg,
    coalesce,
    collect_set,
    concat,
    concat_ws,
    count,
    exp,
    explode,
    lit,
    log,
    lower,
    posexplode,
    sort_array,
    stddev_pop,
    transform,
    trim,
    when,
)

from jobmart.functions.numbers import has_positive_bounds, midpoint
from jobmart.functions.text import technical_tokens
from jobmart.learning.evaluation import (
    TEST_START_DATE,
    EvaluationResult,
    data_split,
    in_split,
)
from jobmart.learning.features import (
    get_num_features,
    with_hashed_features,
    with_feature_indices,
)
from jobmart.learning.ridge import BlockPartitioner, RidgeModel, fit_ridge
from jobmart.operators.quantiles import approximate_quantiles, exact_quantiles
from jobmart.operators.skew import SizedTable, lookup_join
from jobmart.operators.skills import skill_sets
from jobmart.rules import DEFAULT_SKILLS
from jobmart.workspace import materialize, materialize_and_measure

CATEGORICAL_FIELDS = ("currency", "country", "city", "company_name", "work_type")

# The ridge penalty shrinks each coefficient as if there were `prior_jobs` extra jobs on which the
# feature had no effect. This keeps rare features from overfitting.
INITIAL_FIT_PARAMS = {"prior_jobs": 200, "iterations": 8}
FINAL_FIT_PARAMS = {"prior_jobs": 10, "iterations": 30}

# Salaries that differ from the initial fit by more than this factor are treated as data errors, e.g. hourly rates.
OUTLIER_FACTOR = 3.0

# Spark's solver collects a dense vector on every iteration. Models with more features use the table-based solver.
MAX_DENSE_SLOTS = 2**16


def predict_salaries(
    jobs: DataFrame, job_skills: DataFrame, test_from: date = TEST_START_DATE
) -> EvaluationResult:
    """Predict each staged job's salary midpoint from its title tokens, location, employer, currency and skills.

    The metric is median relative error. The baseline predicts the median training midpoint for the title.
    """
    actual = when(has_positive_bounds(), midpoint())
    passthrough_cols = ["title", "data_split", "actual_midpoint"]
    labelled = jobs.withColumns(
        {"actual_midpoint": actual, "data_split": data_split(actual, test_from)}
    )
    examples = materialize(
        skill_sets(
            labelled, job_skills, *passthrough_cols, *CATEGORICAL_FIELDS, how="left"
        ).select(
            "job_id",
            *passthrough_cols,
            "currency",
            log("actual_midpoint").alias("label"),
            _build_feature_tokens().alias("traits"),
        )
    )
    predicted_midpoint = exp("prediction").alias("predicted_midpoint")
    predictions = materialize(
        _fit_and_predict(examples).select(
            "job_id", *passthrough_cols, predicted_midpoint
        )
    )
    return EvaluationResult(
        predictions.drop("title"),
        "median relative error",
        *_compute_test_errors(predictions),
    )


def estimate_skill_pay_factors(
    jobs: DataFrame, job_skills: DataFrame, skills: Sequence[str] = DEFAULT_SKILLS
) -> DataFrame:
    """Return (skill_name, job_count, pay_factor) from a ridge regression of log salary on `skills`.

    Each (title, country, currency) group has a fixed effect. Demeaning within groups removes these
    effects, so Spark only needs to aggregate a small matrix with one row per skill.
    """
    group_cols = ["title", "country", "currency"]
    num_skills = len(skills)
    salaries = jobs.where(has_positive_bounds()).select(
        "job_id", *group_cols, log(midpoint()).alias("target")
    )
    skill_index = (array_position(lit(list(skills)), trim("skill_name")) - 1).cast(
        "int"
    )
    skills_by_job = (
        job_skills.where(skill_index >= 0)
        .groupBy("job_id")
        .agg(sort_array(collect_set(skill_index)).alias("held"))
    )
    cells = materialize(
        salaries.join(skills_by_job, "job_id", "left")
        .groupBy(*group_cols, "held")
        .agg(count("*").alias("jobs"), F.sum("target").alias("target"))
    )

    # Represent each cell or group as a vector of job counts per skill, followed by the target sum.
    skill_counts = [
        when(array_contains("held", i), F.col("jobs")).otherwise(0)
        for i in range(num_skills)
    ]
    vector = [col.cast("double") for col in (*skill_counts, F.col("target"))]
    cell_sums = cells.select(
        array(*vector).alias("sums"), (1 / F.col("jobs")).alias("scale")
    )
    group_sums = cells.groupBy(*group_cols).agg(
        array(*map(F.sum, vector)).alias("sums"), (-1 / F.sum("jobs")).alias("scale")
    )
    cross_products = (
        F.sum(F.col("amount") * F.col("sums")[j] * F.col("scale"))
        for j in range(num_skills + 1)
    )
    rows = (
        cell_sums.union(group_sums.drop(*group_cols))
        .select(
            "sums",
            "scale",
            posexplode(F.slice("sums", 1, num_skills)).alias("skill", "amount"),
        )
        .where(F.col("amount") > 0)
        .groupBy("skill")
        .agg(
            F.sum(when(F.col("scale") > 0, F.col("amount"))).alias("jobs"),
            array(*cross_products).alias("moments"),
        )
        .take(num_skills)
    )
    moments = np.zeros((num_skills, num_skills + 1))
    counts = np.zeros(num_skills, np.int64)
    for row in rows:
        moments[row.skill], counts[row.skill] = row.moments, row.jobs
    coefficients = np.linalg.solve(
        moments[:, :num_skills] + np.eye(num_skills), moments[:, num_skills]
    )
    factors = pa.table(
        {
            "skill_name": list(skills),
            "job_count": counts,
            "pay_factor": np.exp(coefficients),
        }
    )
    return jobs.sparkSession.createDataFrame(factors)


def _build_feature_tokens() -> Column:
    """Encode a job's categorical fields, title tokens and skills as strings such as 'currency=eur'."""
    field_tokens = (
        concat_ws("=", lit(name), lower(name)) for name in CATEGORICAL_FIELDS
    )
    market_token = concat_ws("=", lit("market"), lower("country"), lower("currency"))
    title_tokens = array_distinct(technical_tokens(F.col("title")))
    return concat(
        array(*field_tokens, market_token),
        _prefix_values("title", title_tokens),
        _prefix_values("skill", F.col("skills")),
    )


def _prefix_values(prefix: str, values: Column) -> Column:
    return transform(values, lambda value: concat(lit(f"{prefix}="), value))


def _fit_and_predict(examples: DataFrame) -> DataFrame:
    """Fit a regression, refit it without outliers, and add a log-scale `prediction` column.

    Labels are centered on the median for their currency. Otherwise the dominant currency effect
    would be partly absorbed by every city and employer coefficient.
    """
    medians = approximate_quantiles(
        examples.where(in_split("train")), ["currency"], ["label"]
    )
    with_medians = lookup_join(
        examples, medians.selectExpr("currency", "label.median AS base"), ["currency"]
    )
    offset = coalesce(
        "base", examples.where(in_split("train")).agg(avg("label")).scalar(), lit(0.0)
    )
    centered = with_medians.withColumn("base", offset).withColumn(
        "label", F.col("label") - F.col("base")
    )
    train_labels = when(in_split("train"), F.col("label"))
    hashed = with_hashed_features(centered, "traits").drop("traits")
    is_wide = get_num_features(hashed) > MAX_DENSE_SLOTS
    encoded, stats = materialize_and_measure(
        with_feature_indices(hashed) if is_wide else hashed,
        size=count("*"),
        jobs=count(train_labels),
        spread=stddev_pop(train_labels),
    )
    if not stats["spread"]:
        return encoded.withColumn("prediction", F.col("base"))

    def fit(
        train: DataFrame, prior_jobs: int, iterations: int
    ) -> LinearRegressionModel | RidgeModel:
        # Spark divides the penalty by the labels' standard deviation.
        penalty = prior_jobs / stats["jobs"] * stats["spread"]
        if is_wide:
            return fit_ridge(
                train, penalty, iterations, BlockPartitioner("job_id", stats["size"])
            )
        ridge = LinearRegression(
            regParam=penalty, maxIter=iterations, solver="l-bfgs", standardization=False
        )
        return ridge.fit(train)

    train = encoded.where(in_split("train")).select(
        "job_id", "label", "slots" if is_wide else "features"
    )
    is_inlier = F.abs(F.col("label") - F.col("prediction")) <= math.log(OUTLIER_FACTOR)
    inliers, inlier_stats = materialize_and_measure(
        fit(train, **INITIAL_FIT_PARAMS)
        .transform(train)
        .where(is_inlier)
        .drop("prediction"),
        jobs=count("*"),
    )
    predictions = fit(
        inliers if inlier_stats["jobs"] else train, **FINAL_FIT_PARAMS
    ).transform(encoded)
    return predictions.withColumn("prediction", F.col("base") + F.col("prediction"))


def _compute_test_errors(
    predictions: DataFrame,
) -> tuple[int, float | None, float | None]:
    """Return the test job count and the median relative errors of the model and the baseline."""
    train = predictions.where(in_split("train"))
    by_title_and_overall = train.withColumn("title", explode(array("title", lit(None))))
    medians = SizedTable.of(
        exact_quantiles(by_title_and_overall, ["title"], ["actual_midpoint"]).select(
            "title", "actual_midpoint.median"
        )
    )
    overall_median = (
        medians.rows.where(F.col("title").isNull()).select("median").scalar()
    )
    prediction_cols = {
        "model": F.col("predicted_midpoint"),
        "baseline": coalesce("median", overall_median),
    }
    errors = lookup_join(
        predictions.where(in_split("test")), medians, ["title"]
    ).withColumns(
        {
            name: F.abs(prediction / F.col("actual_midpoint") - 1)
            for name, prediction in prediction_cols.items()
        }
    )
    summary = exact_quantiles(errors, ["data_split"], list(prediction_cols))
    return tuple(
        summary.select("row_count", "model.median", "baseline.median").first()
        or (0, None, None)
    )
