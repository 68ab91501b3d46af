"""Integrity assertions for the staging models and marts, and sanity checks on the fact table."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    inline_outer,
    least,
    lit,
)

from jobmart.functions.labels import explode_filter_values, month_label, explode_structs
from jobmart.operators.marts import Models
from jobmart.operators.salaries import is_imputed

UNIQUE = "unique"
NOT_NULL = "not_null"
RELATIONSHIPS = "relationships"


@dataclass(frozen=True)
class Assertion:
    """A column-level check. A relationship check requires each value to exist in the same column of `parent`."""

    model: str
    column: str
    check: str
    parent: str | None = None


_UNIQUE_KEYS = (
    ("stg_jobs", "job_id"),
    ("dim_companies", "company_key"),
    ("dim_locations", "location_key"),
    ("dim_skills", "skill_key"),
    ("dim_skills", "skill_name"),
    ("fct_jobs", "job_key"),
)
_NOT_NULL_COLUMNS = (
    ("stg_jobs", "title"),
    ("stg_skills", "job_id"),
    ("stg_skills", "skill_name"),
    ("dim_companies", "company_name"),
    ("fct_jobs", "salary_min"),
    ("fct_jobs", "salary_max"),
)
_FOREIGN_KEYS = {
    ("fct_jobs", "company_key"): "dim_companies",
    ("fct_jobs", "location_key"): "dim_locations",
    ("bridge_job_skills", "job_key"): "fct_jobs",
    ("bridge_job_skills", "skill_key"): "dim_skills",
}
MODEL_ASSERTIONS = (
    *(Assertion(*target, UNIQUE) for target in _UNIQUE_KEYS),
    *(
        Assertion(*target, NOT_NULL)
        for target in (*_UNIQUE_KEYS, *_NOT_NULL_COLUMNS, *_FOREIGN_KEYS)
    ),
    *(
        Assertion(*target, RELATIONSHIPS, parent)
        for target, parent in _FOREIGN_KEYS.items()
    ),
)

# Assertions whose failures can be traced to specific key values in the marts.
KEY_ASSERTIONS = tuple(
    a for a in MODEL_ASSERTIONS if a.column.endswith("_key") and a.check != NOT_NULL
)


def run_assertions(
    models: Models, assertions: Sequence[Assertion] = MODEL_ASSERTIONS
) -> DataFrame:
    """Return (model, column_name, check_name, failures, passed) for each assertion.

    `failures` counts duplicated values for uniqueness checks and failing rows for all other checks.
    """

    def result_sql(assertion: Assertion) -> str:
        failure_count = 1 if assertion.check == UNIQUE else assertion.model
        return _assertion_struct_sql(
            assertion,
            f"coalesce(sum(if({_violation_sql(assertion)}, {failure_count}, 0)), 0) AS failures",
        )

    totals = _count_values_by_model(models, assertions).selectExpr(
        f"array({', '.join(map(result_sql, assertions))}) AS results"
    )
    return totals.select(inline_outer("results")).withColumn(
        "passed", col("failures") == 0
    )


def find_violating_values(
    models: Models, assertions: Sequence[Assertion] = MODEL_ASSERTIONS
) -> DataFrame:
    """Return (model, column_name, check_name, key_value, row_count) for each value that fails an assertion."""
    violation_structs = (
        _assertion_struct_sql(
            assertion,
            f"value AS key_value, if({_violation_sql(assertion)}, {assertion.model}, 0) AS row_count",
        )
        for assertion in assertions
    )
    violations = _count_values_by_model(models, assertions).where(
        " OR ".join(map(_violation_sql, assertions))
    )
    return violations.select(explode_structs(map(expr, violation_structs))).where(
        col("row_count") > 0
    )


def find_unaccepted_values(
    jobs: DataFrame, column: str, accepted_values: Sequence[str]
) -> DataFrame:
    """Return the non-null values of `column` not in `accepted_values`, with their job_count and first_job_id."""
    return (
        jobs.where(~col(column).isin(*accepted_values))
        .groupBy(column)
        .agg(count("*").alias("job_count"), F.min("job_id").alias("first_job_id"))
    )


def find_salary_range_violations(
    imputed_jobs: DataFrame, tolerance: float = 0.001
) -> DataFrame:
    """Return jobs whose salary range after imputation is inverted by more than `tolerance` or is not positive."""
    return imputed_jobs.select(
        "job_id",
        col("title").alias("job_title"),
        "salary_min",
        "salary_max",
        (col("salary_min") - col("salary_max") > tolerance).alias("is_inverted"),
        (least("salary_min", "salary_max") <= 0).alias("is_not_positive"),
        is_imputed(),
    ).where(col("is_inverted") | col("is_not_positive"))


def compute_bridge_density(raw_jobs: DataFrame, job_skills: DataFrame) -> DataFrame:
    """Compute stored job-skill pairs per job, by load month and for 'All'. A drop suggests broken extraction."""
    skill_count = coalesce("count", lit(0))
    jobs_by_month = (
        raw_jobs.join(job_skills.groupBy("job_id").count(), "job_id", "left")
        .select(
            month_label(col("ingested_at")).alias("month"), skill_count.alias("pairs")
        )
        .withColumn("load_month", explode_filter_values(col("month")))
    )
    return jobs_by_month.groupBy("load_month").agg(
        count("*").alias("job_count"),
        F.sum("pairs").alias("bridge_rows"),
        avg("pairs").alias("mean_skills_per_job"),
        avg((col("pairs") == 0).cast("double")).alias("share_without_skills"),
        F.max("pairs").alias("max_skills"),
    )


def _count_values_by_model(
    models: Models, assertions: Sequence[Assertion]
) -> DataFrame:
    """Count the rows in each model for every column name and value.

    This single aggregate serves all three check types, so each model is scanned once and skewed
    foreign keys are partially aggregated before the shuffle. A column that only has a not-null
    check contributes only its nulls.
    """
    needs_values: dict[str, dict[str, bool]] = defaultdict(lambda: defaultdict(bool))
    for assertion in assertions:
        for model in filter(None, (assertion.model, assertion.parent)):
            needs_values[model][assertion.column] |= assertion.check != NOT_NULL

    def unpivot_model(model: str) -> DataFrame:
        column_structs = (
            (
                f"struct('{name}' AS name, string({name}) AS value, true AS matters)"
                if include_values
                else f"struct('{name}' AS name, string(NULL) AS value, {name} IS NULL AS matters)"
            )
            for name, include_values in needs_values[model].items()
        )
        return (
            models[model]
            .select(
                lit(model).alias("model"), explode_structs(map(expr, column_structs))
            )
            .where("matters")
        )

    count_exprs = (
        expr(f"count_if(model = '{model}') AS {model}") for model in needs_values
    )
    return (
        reduce(DataFrame.union, map(unpivot_model, needs_values))
        .groupBy("name", "value")
        .agg(*count_exprs)
    )


def _violation_sql(assertion: Assertion) -> str:
    """Return a SQL predicate matching the rows of `_count_values_by_model` that violate the assertion."""
    predicates = {
        NOT_NULL: f"value IS NULL AND {assertion.model} > 0",
        UNIQUE: f"value IS NOT NULL AND {assertion.model} > 1",
        RELATIONSHIPS: f"value IS NOT NULL AND {assertion.model} > 0 AND {assertion.parent} = 0",
    }
    return f"name = '{assertion.column}' AND {predicates[assertion.check]}"


def _assertion_struct_sql(assertion: Assertion, extra_fields: str) -> str:
    """Return SQL for a struct of the assertion's identifying fields followed by `extra_fields`."""
    id_fields = f"'{assertion.model}' AS model, '{assertion.column}' AS column_name, '{assertion.check}' AS check_name"
    return f"struct({id_fields}, {extra_fields})"
