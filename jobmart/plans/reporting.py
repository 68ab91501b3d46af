"""Jobs that serve the dashboard and the reporting workbook.

If `marts_dir` is set, a job reads the marts published there. Otherwise, it builds the marts it needs
from the raw tables.
"""

from pyspark.sql import DataFrame, SparkSession

from jobmart.functions.keys import NATURAL_KEYS
from jobmart.operators import dashboard
from jobmart.operators.dashboard import Selection
from jobmart.operators.marts import Models, fct_jobs, job_models, skill_models
from jobmart.operators.staging import stage_skills
from jobmart.plans.inputs import read_raw_tables, read_staged_jobs, read_stored_pairs
from jobmart.sources.store import open_store
from jobmart.workflows.publishing import (
    Namespaces,
    prepare_marts,
    register_salary_distribution,
    read_marts,
)
from jobmart.workspace import resolve_output_folder

# Initial filters for the dashboard page and its job list.
DEFAULT_PAGE_SELECTION = Selection(country="Norvessia")
DEFAULT_JOB_LIST_SELECTION = Selection(
    country="Norvessia", work_type="Remote", job_title="Lakehouse Engineer"
)


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    marts_dir: str | None = None,
    selection: Selection = DEFAULT_PAGE_SELECTION,
) -> DataFrame:
    """Compute all dashboard panels for the selected filters from a single snapshot of the marts."""
    snapshot = open_store(spark, resolve_output_folder(spark, marts_dir, "analytics"))
    if not marts_dir:
        snapshot = prepare_marts(
            snapshot, *read_raw_tables(spark, data_dir)
        ).tables.publish()
    return dashboard.build_page_panels(read_marts(snapshot), selection)


def dashboard_kpis(
    spark: SparkSession, data_dir: str, marts_dir: str | None = None
) -> DataFrame:
    """Compute the dashboard KPIs: posting, company and skill counts, and mean salary."""
    return dashboard.compute_kpis(_get_all_marts(spark, data_dir, marts_dir))


def skill_demand(
    spark: SparkSession, data_dir: str, marts_dir: str | None = None
) -> DataFrame:
    """Rank skills by demand and compute the average salary for each."""
    return dashboard.skill_demand(_get_all_marts(spark, data_dir, marts_dir))


def job_details(
    spark: SparkSession, data_dir: str, marts_dir: str | None = None
) -> DataFrame:
    """Return the dashboard's base dataset: each fact row with its company name and location."""
    return dashboard.get_job_details(_get_job_marts(spark, data_dir, marts_dir))


def filtered_jobs(
    spark: SparkSession,
    data_dir: str,
    marts_dir: str | None = None,
    selection: Selection = DEFAULT_JOB_LIST_SELECTION,
) -> DataFrame:
    """Return job details filtered by the selected country, work type and title."""
    return dashboard.get_job_details(
        _get_job_marts(spark, data_dir, marts_dir), selection
    )


def filter_options(
    spark: SparkSession, data_dir: str, marts_dir: str | None = None
) -> DataFrame:
    """Return the country, work type and title options for every filter combination."""
    return dashboard.get_filter_options(
        _get_job_marts(spark, data_dir, marts_dir, salaries=False)
    )


def salary_box_stats(
    spark: SparkSession, data_dir: str, marts_dir: str | None = None
) -> DataFrame:
    """Compute salary box plot statistics by title and work type for each country filter."""
    return dashboard.compute_salary_box_stats(
        _get_job_marts(spark, data_dir, marts_dir)
    )


def work_type_share(
    spark: SparkSession, data_dir: str, marts_dir: str | None = None
) -> DataFrame:
    """Compute the count and share of openings by work type for each country filter."""
    return dashboard.compute_work_type_share(
        _get_job_marts(spark, data_dir, marts_dir, salaries=False)
    )


def top_locations(
    spark: SparkSession, data_dir: str, marts_dir: str | None = None
) -> DataFrame:
    """Return the top 15 cities by openings for each combination of country and work type filters."""
    return dashboard.get_top_locations(
        _get_job_marts(spark, data_dir, marts_dir, salaries=False)
    )


def city_salary_stats(
    spark: SparkSession, data_dir: str, marts_dir: str | None = None
) -> DataFrame:
    """Compute the job count and median salary by city and state."""
    return dashboard.compute_city_salary_stats(
        _get_job_marts(spark, data_dir, marts_dir)
    )


def salary_distribution(
    spark: SparkSession,
    data_dir: str,
    marts_dir: str | None = None,
    namespaces: Namespaces | None = None,
) -> DataFrame:
    """Publish the salary distribution by title and currency as the view `v_salary_distribution`."""
    snapshot = open_store(spark, resolve_output_folder(spark, marts_dir, "analytics"))
    if not marts_dir:
        snapshot = snapshot.commit(
            {"fct_jobs": fct_jobs(read_staged_jobs(spark, data_dir))}
        )
    return spark.table(
        register_salary_distribution(
            snapshot, namespaces or Namespaces.for_folder(snapshot.root)
        )
    )


def workbook_extract(
    spark: SparkSession,
    data_dir: str,
    marts_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the denormalized job-skill table `workbook_extract`, along with `workbook_job_ids`."""
    marts = _get_all_marts(spark, data_dir, marts_dir)
    extract_tables = {
        "workbook_extract": dashboard.build_workbook_extract(marts),
        "workbook_job_ids": dashboard.get_job_ids(marts),
    }
    return open_store(
        spark, resolve_output_folder(spark, output_dir, "workbook")
    ).commit(extract_tables)["workbook_extract"]


def workbook_job_ids(
    spark: SparkSession, data_dir: str, marts_dir: str | None = None
) -> DataFrame:
    """Return the distinct job IDs for the workbook."""
    return dashboard.get_job_ids(
        _get_job_marts(spark, data_dir, marts_dir, salaries=False)
    )


def salary_by_title(
    spark: SparkSession, data_dir: str, marts_dir: str | None = None
) -> DataFrame:
    """Sum salaries by title, both over all workbook rows and counting each job once."""
    return dashboard.sum_salary_by_title(_get_all_marts(spark, data_dir, marts_dir))


def _get_all_marts(spark: SparkSession, data_dir: str, marts_dir: str | None) -> Models:
    if marts_dir:
        return read_marts(open_store(spark, marts_dir))
    job_skills_df = stage_skills(read_stored_pairs(spark, data_dir))
    return {
        **_get_job_marts(spark, data_dir, None),
        **skill_models(job_skills_df, NATURAL_KEYS, counted=True),
    }


def _get_job_marts(
    spark: SparkSession, data_dir: str, marts_dir: str | None, salaries: bool = True
) -> Models:
    if marts_dir:
        return read_marts(open_store(spark, marts_dir))
    return job_models(
        read_staged_jobs(spark, data_dir), NATURAL_KEYS, salaries, counted=True
    )
