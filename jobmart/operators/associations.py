"""Skill association analysis: pair co-occurrence, frequent itemsets and graph centrality."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
)

from jobmart.operators.graphs import page_rank
from jobmart.operators.skew import SizedTable, lookup_join
from jobmart.operators.skills import skill_sets
from jobmart.workspace import (
    materialize,
    materialize_and_measure,
    get_shuffle_partitions,
)

# Skill sets larger than this are repartitioned to spread their pair counting across tasks.
LARGE_SET_THRESHOLD = 256


def count_skill_sets(jobs: DataFrame, job_skills: DataFrame) -> DataFrame:
    """Return (skills, jobs): each distinct sorted skill set and the number of jobs with exactly that set."""
    return materialize(
        skill_sets(jobs, job_skills).groupBy("skills").agg(count("*").alias("jobs"))
    )


def count_jobs_per_skill(set_counts: DataFrame) -> DataFrame:
    """Return (skill, jobs) for each skill in the output of `count_skill_sets`."""
    return (
        set_counts.select(explode("skills").alias("skill"), "jobs")
        .groupBy("skill")
        .agg(F.sum("jobs").alias("jobs"))
    )


def count_skill_pairs(set_counts: DataFrame) -> DataFrame:
    """Return (skill_a, skill_b, jobs_both) for each co-occurring pair in the output of `count_skill_sets`.

    Pairs are generated within each set, so no work is spent on candidates that are later discarded.
    Each distinct set is exploded once, and pair counts are partially aggregated before the shuffle.
    """

    def explode_with_suffixes(df: DataFrame) -> DataFrame:
        exploded = df.select(
            "jobs", "skills", posexplode("skills").alias("index", "skill_a")
        )
        return exploded.select(
            "jobs",
            "skill_a",
            F.slice("skills", col("index") + 2, size("skills")).alias("later"),
        )

    is_large = size("skills") > LARGE_SET_THRESHOLD
    suffixes = explode_with_suffixes(set_counts.where(~is_large)).union(
        explode_with_suffixes(set_counts.where(is_large)).repartition(
            "skill_a", "later"
        )
    )
    pairs = suffixes.select("jobs", "skill_a", explode("later").alias("skill_b"))
    return pairs.groupBy("skill_a", "skill_b").agg(F.sum("jobs").alias("jobs_both"))


def compute_cooccurrence(jobs: DataFrame, job_skills: DataFrame) -> DataFrame:
    """Return the output of `count_skill_pairs` with each skill's job count and the pair's lift."""
    set_counts = count_skill_sets(jobs, job_skills)
    skill_counts = SizedTable.of(count_jobs_per_skill(set_counts))
    pairs = lookup_join(
        count_skill_pairs(set_counts),
        skill_counts.select("skill AS skill_a", "jobs AS jobs_a"),
        ["skill_a"],
    )
    pairs = lookup_join(
        pairs, skill_counts.select("skill AS skill_b", "jobs AS jobs_b"), ["skill_b"]
    )
    lift_numerator = col("jobs_both").cast("double") * jobs.agg(count("*")).scalar()
    return pairs.withColumn(
        "lift", lift_numerator / (col("jobs_a").cast("double") * col("jobs_b"))
    )


def compute_centrality(jobs: DataFrame, job_skills: DataFrame) -> DataFrame:
    """Return (skill_name, neighbours, score) from PageRank on the skill graph, weighted by co-occurrence count."""
    edges = count_skill_pairs(count_skill_sets(jobs, job_skills)).toDF(
        "a", "b", "weight"
    )
    return page_rank(edges).withColumnRenamed("node", "skill_name")


def find_frequent_itemsets(
    jobs: DataFrame,
    job_skills: DataFrame,
    min_jobs: int = 10,
    support_divisor: int = 500,
) -> DataFrame:
    """Return sets of two or more skills found in at least `min_jobs` jobs, with support >= 1 / `support_divisor`."""
    transactions, metrics = materialize_and_measure(
        skill_sets(jobs, job_skills).select("skills"), jobs=count("*")
    )
    total_jobs = max(metrics["jobs"], 1)
    min_count = max(min_jobs, math.ceil(total_jobs / support_divisor))
    # FP-growth's threshold is ceil(minSupport * rows), so subtracting 0.5 makes it exactly min_count.
    fp_growth = FPGrowth(
        itemsCol="skills",
        minSupport=min(1.0, (min_count - 0.5) / total_jobs),
        numPartitions=get_shuffle_partitions(jobs.sparkSession),
    )
    itemsets = fp_growth.fit(
        transactions.where(lit(min_count <= total_jobs))
    ).freqItemsets
    return itemsets.where(size("items") >= 2).select(
        array_join(sort_array("items"), "|").alias("skill_set"),
        size("items").alias("set_size"),
        col("freq").alias("job_count"),
        (col("freq") / total_jobs).alias("support"),
    )
