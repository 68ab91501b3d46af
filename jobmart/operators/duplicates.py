"""Entity resolution for reposted jobs and company name variants.

Rows that share a blocking key are linked to one representative of their block instead of pairwise,
so the number of edges grows linearly with the row count rather than quadratically.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    lag,
    length,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    substr,
    to_json,
    trim,
    try_element_at,
    when,
)

from jobmart.functions.keys import fingerprint
from jobmart.functions.labels import build_struct
from jobmart.operators.graphs import connected_components, relabel
from jobmart.operators.skew import lookup_join
from jobmart.operators.skills import explode_skill_sets
from jobmart.rules import UNKNOWN_LABELS
from jobmart.schemas import LOCATION_FIELDS
from jobmart.workspace import materialize

# Legal entity suffixes stripped when normalizing company names.
LEGAL_FORMS = ("ltd", "inc", "llc", "gmbh", "co")


def find_repost_groups(
    jobs: DataFrame, max_days_apart: int = 30, min_text_length: int = 100
) -> DataFrame:
    """Return (job_id, group_id, group_size) for each staged job; group_id is the group's lowest job_id.

    Two jobs from the same known company are linked if they share a title and location and were posted
    within `max_days_apart` days, or if they share a description of at least `min_text_length` characters.
    """

    def blocking_key(condition: Column, *fields: str) -> Column:
        is_known_company = col("company_name") != UNKNOWN_LABELS["company_name"]
        return when(
            is_known_company & condition,
            fingerprint(to_json(array("company_name", *fields))),
        )

    fingerprints = materialize(
        jobs.select(
            "job_id",
            "posted_date",
            blocking_key(
                col("posted_date").isNotNull(), "title", *LOCATION_FIELDS
            ).alias("opening"),
            blocking_key(
                length("job_description") >= min_text_length, "job_description"
            ).alias("text"),
        )
    )
    # Date runs need no graph traversal, so connected components only processes edges between different runs.
    date_runs = materialize(
        _label_date_runs(fingerprints, max_days_apart).select("job_id", "text", "group")
    )
    grouped_jobs = relabel(
        date_runs.drop("text"),
        "group",
        connected_components(_find_same_text_edges(date_runs)),
    )
    group_stats = grouped_jobs.groupBy("group").agg(
        F.min("job_id").alias("group_id"), count("*").alias("group_size")
    )
    return lookup_join(
        grouped_jobs, group_stats.where(col("group_size") > 1), ["group"]
    ).select(
        "job_id",
        coalesce("group_id", "job_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def compute_vacancy_demand(
    repost_groups: DataFrame, job_skills: DataFrame
) -> DataFrame:
    """Count jobs and distinct vacancies per skill, given the output of `find_repost_groups`."""
    counts = (
        explode_skill_sets(repost_groups, job_skills, "group_id")
        .groupBy("skill_name")
        .agg(
            count("*").alias("job_count"),
            count_distinct("group_id").alias("vacancy_count"),
        )
    )
    return counts.withColumn(
        "repost_share", 1 - col("vacancy_count") / col("job_count")
    )


def group_company_names(raw_jobs: DataFrame, min_fuzzy_length: int = 10) -> DataFrame:
    """Return each company name variant with its job_count and its group's standard_name and group_jobs.

    Names are normalized for case, punctuation and legal suffix, then linked if equal, or if at least
    `min_fuzzy_length` long and at edit distance 1. The variant with the most jobs is the standard_name.
    """
    tokens = regexp_extract_all(lower("company_name"), lit(r"[\p{L}\p{N}]+"), 0)
    base_token_count = size("words") - when(
        try_element_at("words", lit(-1)).isin(*LEGAL_FORMS), 1
    ).otherwise(0)
    names = materialize(
        raw_jobs.groupBy(trim("company_name").alias("company_name"))
        .agg(count("*").alias("job_count"))
        .where(col("company_name") != "")
        .withColumn("words", tokens)
        .select(
            "company_name",
            "job_count",
            array_join(F.slice("words", 1, base_token_count), "").alias("core"),
        )
    )
    fuzzy_candidates = (
        names.select("core").where(length("core") >= min_fuzzy_length).distinct()
    )
    # Normalized names have no spaces, so a leading space gives a name that normalizes to "" its own group.
    initial_group = when(col("core") == "", concat(lit(" "), "company_name")).otherwise(
        col("core")
    )
    grouped_names = relabel(
        names.withColumn("group", initial_group),
        "group",
        connected_components(find_one_edit_edges(fuzzy_candidates)),
    )
    most_frequent_name = F.min(
        build_struct(fewest=-col("job_count"), name=col("company_name"))
    )["name"]
    group_stats = grouped_names.groupBy("group").agg(
        most_frequent_name.alias("standard_name"),
        F.sum("job_count").alias("group_jobs"),
    )
    return lookup_join(grouped_names, group_stats, ["group"]).select(
        "company_name", "job_count", "standard_name", "group_jobs"
    )


def find_one_edit_edges(strings: DataFrame) -> DataFrame:
    """Return edges (a, b) connecting values at edit distance 1 in a single-column DataFrame of distinct strings.

    Uses single-character deletions: an insertion is found when a deletion yields another input string,
    and a substitution when deleting the same position makes two strings equal. Each substitution block
    holds at most one string per character of the alphabet.
    """
    text, position = col("a"), col("position")
    deletions = (
        strings.toDF("a")
        .withColumn("position", explode(sequence(lit(1), length(text))))
        .withColumn(
            "b", concat(substr(text, lit(1), position - 1), substr(text, position + 1))
        )
    )
    insertions = deletions.join(strings.toDF("b"), "b", "left_semi").select("a", "b")
    substitutions = deletions.select(
        "a", F.min("a").over(Window.partitionBy("b", "position")).alias("b")
    )
    return insertions.union(substitutions)


def _label_date_runs(fingerprints: DataFrame, max_days_apart: int) -> DataFrame:
    """Add `group`: the lowest job_id in the job's date run (gaps and islands). Windows use daily aggregates."""
    day_keys = ["opening", "posted_date"]
    date_window = Window.partitionBy("opening").orderBy("posted_date")
    run_window = Window.partitionBy("opening", "run")
    run_labels = (
        fingerprints.where(col("opening").isNotNull())
        .groupBy(*day_keys)
        .agg(F.min("job_id").alias("anchor"), count("*").alias("jobs"))
        .withColumn(
            "gap", datediff("posted_date", lag("posted_date").over(date_window))
        )
        .withColumn("run", count_if(col("gap") > max_days_apart).over(date_window))
        .withColumns(
            {
                "anchor": F.min("anchor").over(run_window),
                "jobs": F.sum("jobs").over(run_window),
            }
        )
        .where(col("jobs") > 1)
    )
    return lookup_join(
        fingerprints, run_labels.select(*day_keys, "anchor"), day_keys
    ).withColumn("group", coalesce("anchor", "job_id"))


def _find_same_text_edges(date_runs: DataFrame) -> DataFrame:
    """Return edges (a, b) from each group to the lowest group that shares one of its descriptions."""
    jobs_with_text = date_runs.where(col("text").isNotNull())
    group_bounds = jobs_with_text.groupBy("text").agg(
        F.min("group").alias("lowest"), F.max("group").alias("highest")
    )
    shared_texts = group_bounds.where("lowest != highest").drop("highest")
    return (
        lookup_join(jobs_with_text, shared_texts, ["text"], "inner")
        .select("group", "lowest")
        .toDF("a", "b")
    )
