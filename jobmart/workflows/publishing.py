"""Store, test and publish the marts."""

import hashlib
import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    format_string,
    lit,
    when,
)

from jobmart.operators.assertions import run_assertions
from jobmart.operators.dashboard import salary_distribution_sql
from jobmart.operators.marts import (
    MARTS,
    STAGING_MODELS,
    Models,
    fct_jobs,
    job_models,
    filter_jobs_after_watermark,
    skill_models,
)
from jobmart.operators.staging import STG_JOBS, STG_SKILLS, stage_jobs, stage_skills
from jobmart.schemas import RAW_TABLES
from jobmart.sources import catalog
from jobmart.sources.database import Database
from jobmart.sources.store import Append, Snapshot, Upsert
from jobmart.workspace import (
    materialize_and_measure,
    materialize_as_table,
    scratch_folder,
    get_shuffle_partitions,
)

log = logging.getLogger(__name__)

_STAGING_VIEWS = {
    "stg_jobs": (STG_JOBS, "raw_jobs"),
    "stg_skills": (STG_SKILLS, "job_skills"),
}


@dataclass(frozen=True)
class MartBuild:
    """Written but unpublished marts, plus all seven models to run assertions against."""

    tables: Snapshot
    models: Models


@dataclass(frozen=True)
class AssertionResults:
    """The result of every assertion, and the names of those that failed."""

    results: DataFrame
    failed: list[str]

    @property
    def passed(self) -> bool:
        """Whether all assertions passed."""
        return not self.failed


@dataclass(frozen=True)
class Namespaces:
    """The catalog databases that hold the raw tables and the models."""

    raw: str = "raw"
    analytics: str = "analytics"

    @classmethod
    def for_folder(cls, folder: str) -> "Namespaces":
        """Derive namespaces from the output folder so that separate runs do not collide."""
        suffix = hashlib.sha256(folder.encode()).hexdigest()[:10]
        return cls(f"raw_{suffix}", f"analytics_{suffix}")


def prepare_marts(
    analytics: Snapshot,
    raw_jobs: DataFrame,
    job_skills: DataFrame,
    strict: bool = False,
) -> MartBuild:
    """Write all five marts without publishing them. Committing `MartBuild.tables` publishes them atomically."""
    staging_models = {
        "stg_jobs": stage_jobs(raw_jobs, strict),
        "stg_skills": stage_skills(job_skills),
    }
    with scratch_folder(analytics.spark) as scratch:
        # Materialize the cleaned jobs once: three marts and the medians read them, and none needs the descriptions.
        jobs = materialize_as_table(
            staging_models["stg_jobs"].drop("job_description", "ingested_at"),
            f"{scratch}/jobs",
        )
        models = job_models(jobs) | skill_models(staging_models["stg_skills"])
        tables = analytics.prepare({name: models[name] for name in MARTS})
    return MartBuild(tables, staging_models | read_marts(tables))


def read_marts(analytics: Snapshot) -> dict[str, DataFrame]:
    """Return the snapshot's five marts, keyed by name."""
    if not all(name in analytics for name in MARTS):
        raise LookupError(f"No marts have been published in {analytics.root}.")
    return {name: analytics[name] for name in MARTS}


def check_models(models: Models) -> AssertionResults:
    """Run every assertion and log the ones that fail."""
    label = format_string("%s(%s.%s)", "check_name", "model", "column_name")
    results, metrics = materialize_and_measure(
        run_assertions(models), failed=collect_list(when(~col("passed"), label))
    )
    assertions = AssertionResults(results, sorted(metrics["failed"]))
    if not assertions.passed:
        log.error(
            "The marts failed %d assertion(s): %s",
            len(assertions.failed),
            ", ".join(assertions.failed),
        )
    return assertions


def record_assertion_results(
    tables: Snapshot, assertions: AssertionResults, **notes: object
) -> Snapshot:
    """Publish `tables` with the `assertion_results` table and the commit notes `passed` and `failed_assertions`."""
    changes = {"assertion_results": assertions.results}
    return tables.commit(
        changes, passed=assertions.passed, failed_assertions=assertions.failed, **notes
    )


def refresh_marts(
    raw: Snapshot, analytics: Snapshot, names: Namespaces | None = None
) -> Snapshot:
    """Rebuild and test the marts if they are out of date with the raw tables, then register them.

    Assertion failures are recorded but do not block publishing.
    """
    unstored_tables = {
        name: raw[name] for name in RAW_TABLES if not raw.is_stored(name)
    }
    if unstored_tables:
        raw = raw.commit(unstored_tables)
    if analytics.notes.get("raw_version") != raw.version:
        build = prepare_marts(analytics, raw["raw_jobs"], raw["job_skills"])
        analytics = record_assertion_results(
            build.tables, check_models(build.models), raw_version=raw.version
        )
    raw_queries = {name: raw.as_sql(name) for name in RAW_TABLES}
    register_models(
        analytics, raw_queries, names or Namespaces.for_folder(analytics.root)
    )
    return analytics


def publish_if_valid(
    live: Snapshot, build: MartBuild
) -> tuple[Snapshot, AssertionResults]:
    """Publish `build` only if it passes every assertion.

    Otherwise, keep the `live` marts and append the failed assertions to the `alerts` table.
    """
    assertions = check_models(build.models)
    if assertions.passed:
        return record_assertion_results(build.tables, assertions), assertions
    alerts = (
        assertions.results.where(~col("passed"))
        .drop("passed")
        .withColumn("version", lit(live.version + 1))
    )
    return live.commit({"alerts": Append(alerts)}), assertions


def publication_summary(
    build: MartBuild, assertions: AssertionResults, live: Snapshot
) -> DataFrame:
    """Return each mart's candidate row count, publication outcome and live row count."""

    def tag_rows(df: DataFrame, model: str, in_build: int, in_live: int) -> DataFrame:
        return df.select(
            lit(model).alias("model"),
            lit(in_build).alias("built"),
            lit(in_live).alias("live"),
        )

    tagged_dfs = [
        tag_rows(live.spark.range(1, numPartitions=1), name, 0, 0) for name in MARTS
    ]
    tagged_dfs += [tag_rows(build.models[name], name, 1, 0) for name in MARTS]
    tagged_dfs += [tag_rows(live[name], name, 0, 1) for name in MARTS if name in live]
    return (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("model")
        .agg(
            F.sum("built").alias("candidate_rows"),
            lit(len(assertions.failed)).cast("bigint").alias("failed_checks"),
            lit(assertions.passed).alias("published"),
            F.sum("live").alias("live_rows"),
        )
    )


def build_fact_upsert(fact_rows: DataFrame) -> Upsert:
    """Build an upsert into the fact table, keyed by `job_key`."""
    return Upsert(fact_rows, ["job_key"], bucket_by="job_key")


def merge_into_fact(analytics: Snapshot, jobs: DataFrame) -> tuple[Snapshot, DataFrame]:
    """Upsert staged jobs dated after the fact table's watermark, and return the snapshot and their fact rows.

    Missing values are imputed from the new jobs' own medians, so the result can differ from a full rebuild.
    """
    new_jobs, metrics = materialize_and_measure(
        filter_jobs_after_watermark(
            analytics["fct_jobs"], jobs.drop("job_description")
        ),
        jobs=count("*"),
    )
    if not metrics["jobs"]:
        return analytics, analytics["fct_jobs"].limit(0)
    fact_rows = fct_jobs(new_jobs)
    return analytics.commit({"fct_jobs": build_fact_upsert(fact_rows)}), fact_rows


def register_models(
    analytics: Snapshot, raw_queries: Mapping[str, str], names: Namespaces
) -> None:
    """Register the raw tables, their staging views and the stored marts in the catalog.

    `raw_queries` holds the SQL that reads `raw_jobs` and `job_skills`.
    """
    spark = analytics.spark
    for namespace in (names.raw, names.analytics):
        catalog.create_namespace(analytics, namespace)
    for view, (columns, source) in _STAGING_VIEWS.items():
        catalog.create_or_replace_view(
            spark, f"{names.raw}.{source}", raw_queries[source]
        )
        select_list = ", ".join(f"{sql} AS {column}" for column, sql in columns.items())
        catalog.create_or_replace_view(
            spark,
            f"{names.analytics}.{view}",
            f"SELECT {select_list} FROM {names.raw}.{source}",
        )
    catalog.release_tables(analytics, MARTS, names.analytics)


def register_salary_distribution(analytics: Snapshot, names: Namespaces) -> str:
    """Create the `v_salary_distribution` reporting view over the fact table and return its qualified name.

    The view reads `fct_jobs` from the catalog, so it reflects later rebuilds.
    """
    fact_table = f"{names.analytics}.fct_jobs"
    view = f"{names.analytics}.v_salary_distribution"
    catalog.release_tables(
        analytics, [mart for mart in MARTS if mart in analytics], names.analytics
    )
    catalog.create_or_replace_view(
        analytics.spark,
        view,
        salary_distribution_sql(fact_table, get_shuffle_partitions(analytics.spark)),
    )
    return view


def describe_models(spark: SparkSession, names: Namespaces) -> DataFrame:
    """Return each registered model's relation type, row count, and the distinct count and range of its first column."""
    release = catalog.get_current_release(spark, names.analytics)

    def describe_model(model: str) -> DataFrame:
        qualified_name = f"{release if model in MARTS else names.analytics}.{model}"
        table = spark.table(qualified_name)
        key_counts = table.groupBy(col(table.columns[0]).alias("key")).count()
        return key_counts.agg(
            lit(model).alias("model"),
            lit(catalog.get_relation_type(spark, qualified_name)).alias("kind"),
            coalesce(F.sum("count"), lit(0)).alias("row_count"),
            count("key").alias("key_count"),
            F.min("key").alias("min_key"),
            F.max("key").alias("max_key"),
        )

    return reduce(DataFrame.union, map(describe_model, STAGING_MODELS + MARTS))


def publish_to_database(models: Models, database: Database) -> None:
    """Replace the five marts in a relational database, all in one transaction."""
    database.replace_tables({name: models[name] for name in MARTS})
