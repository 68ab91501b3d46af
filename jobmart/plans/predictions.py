"""Jobs that fit a model. Those with a holdout set log their scores and save them to `model_scores`."""

import logging

from pyspark.sql import DataFrame, SparkSession

from jobmart.learning.evaluation import EvaluationResult
from jobmart.learning.forecast import forecast_demand
from jobmart.learning.roles import cluster_roles
from jobmart.learning.salary import predict_salaries, estimate_skill_pay_factors
from jobmart.learning.suggestions import suggest_skills
from jobmart.learning.work_type import predict_work_types
from jobmart.operators.staging import stage_jobs
from jobmart.plans.inputs import read_jobs_and_pairs, read_stored_jobs
from jobmart.sources.store import Append, open_store
from jobmart.workspace import resolve_output_folder, spread

log = logging.getLogger(__name__)


def learned_salary_imputation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict every posting's salary from its other fields, to improve on title-median imputation."""
    return _report(
        spark, predict_salaries(*read_jobs_and_pairs(spark, data_dir)), output_dir
    )


def learned_work_type(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify every posting as Remote, Hybrid or Onsite from its text."""
    jobs = stage_jobs(spread(read_stored_jobs(spark, data_dir)))
    return _report(spark, predict_work_types(jobs), output_dir)


def skill_suggestions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Suggest five skills that each posting probably needs but does not list."""
    return _report(
        spark, suggest_skills(*read_jobs_and_pairs(spark, data_dir)), output_dir
    )


def skill_pay_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each default skill's effect on salary, controlling for title, country, currency and other skills."""
    return estimate_skill_pay_factors(*read_jobs_and_pairs(spark, data_dir))


def role_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster postings into ten role types by their required skills."""
    return cluster_roles(*read_jobs_and_pairs(spark, data_dir))


def skill_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast four weeks of posting counts for every skill, alongside a baseline and the actuals."""
    return forecast_demand(*read_jobs_and_pairs(spark, data_dir))


def _report(
    spark: SparkSession, result: EvaluationResult, output_dir: str | None
) -> DataFrame:
    log.info(
        "%s on %d test job(s): model %s, baseline %s",
        result.metric,
        result.test_jobs,
        result.model,
        result.baseline,
    )
    open_store(spark, resolve_output_folder(spark, output_dir, "scores")).commit(
        {"model_scores": Append(result.scores())}
    )
    return result.predictions
