"""Identify role types by clustering jobs on their required skills."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    sqrt,
    when,
)

from jobmart.functions.labels import build_struct
from jobmart.learning.features import with_hashed_features
from jobmart.operators.skew import USAGE_COUNT, SizedTable, lookup_join
from jobmart.operators.skills import skill_sets
from jobmart.workspace import materialize, materialize_and_measure, run_concurrently

# K-means can converge to a poor local optimum, so run it with several seeds and keep the best fit.
SEEDS = (1, 2, 3)
INITIAL_FIT_PARAMS = {"maxIter": 30, "tol": 1e-3, "solver": "row"}
INITIAL_FIT_HASH_BITS = 16

_DISTANCE_TOLERANCE = 1e-9


def cluster_roles(
    jobs: DataFrame,
    job_skills: DataFrame,
    num_clusters: int = 10,
    max_misassigned_ratio: float = 0.01,
) -> DataFrame:
    """Return (job_id, skill_count, cluster_id, distance) for every job with at least one skill.

    Each job is represented as a unit vector of its skills, and `distance` is the squared distance to its
    centroid. Identical skill sets are deduplicated into one weighted point. An initial fit on hashed
    skills is refined using exact centroids, stored as a DataFrame with one row per skill, until the
    fraction of jobs closer to another centroid is at most `max_misassigned_ratio`.
    """
    job_skill_sets = materialize(skill_sets(jobs, job_skills))
    points = _fit_initial_clusters(
        job_skill_sets.groupBy("skills").agg(count("*").alias("jobs")), num_clusters
    )
    while True:
        misassigned_ratio = F.sum(
            when(col("nearest") != col("cluster_id"), col("jobs"))
        ) / F.sum("jobs")
        points, metrics = materialize_and_measure(
            _with_distances(points), strays=misassigned_ratio
        )
        if (metrics["strays"] or 0) <= max_misassigned_ratio:
            break
        points = points.select("skills", "jobs", col("nearest").alias("cluster_id"))
    return lookup_join(
        job_skill_sets, points.withColumnRenamed("jobs", USAGE_COUNT), ["skills"]
    ).select(
        "job_id",
        F.size("skills").cast("bigint").alias("skill_count"),
        "cluster_id",
        "distance",
    )


def _fit_initial_clusters(skill_sets_df: DataFrame, num_clusters: int) -> DataFrame:
    """Assign an initial `cluster_id` to each distinct skill set using k-means on hashed features."""
    skill_sets_df, metrics = materialize_and_measure(skill_sets_df, points=count("*"))
    if metrics["points"] < 2:
        return skill_sets_df.withColumn("cluster_id", lit(0))
    hashed_df = with_hashed_features(
        skill_sets_df, "skills", INITIAL_FIT_HASH_BITS
    ).withColumnRenamed("features", "flags")
    points = materialize(
        Normalizer(inputCol="flags", outputCol="features")
        .transform(hashed_df)
        .drop("flags")
    )

    params = {
        "k": num_clusters,
        "weightCol": "jobs",
        "predictionCol": "cluster_id",
        **INITIAL_FIT_PARAMS,
    }
    fit_tasks = [partial(KMeans(seed=seed, **params).fit, points) for seed in SEEDS]
    best_model = min(
        run_concurrently(skill_sets_df.sparkSession, fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    return materialize(best_model.transform(points).drop("features"))


def _with_distances(points: DataFrame) -> DataFrame:
    """Add `distance` to the assigned centroid m, using |x - m|^2 = 1 - 2 x.m + |m|^2, and the `nearest` cluster."""
    cluster_sizes = dict(points.groupBy("cluster_id").sum("jobs").collect()) or {0: 1}
    exploded_df = points.withColumns({"value": 1 / sqrt(F.size("skills"))}).withColumn(
        "skill", explode("skills")
    )
    centroid_exprs = (
        f"sum(if(cluster_id = {cluster}, jobs * value, 0)) / {size} AS mean_{cluster}"
        for cluster, size in cluster_sizes.items()
    )
    sq_norms = {
        f"square_{cluster}": F.sum(F.pow(f"mean_{cluster}", 2))
        for cluster in cluster_sizes
    }
    centroids = SizedTable.of(
        exploded_df.groupBy("skill").agg(
            *map(expr, centroid_exprs), count("*").alias(USAGE_COUNT)
        ),
        **sq_norms,
    )

    dot_products = {
        cluster: F.sum(col("value") * col(f"mean_{cluster}"))
        for cluster in cluster_sizes
    }
    distances = {
        cluster: 1
        - 2 * dot_products[cluster]
        + (centroids.metrics[f"square_{cluster}"] or 0)
        for cluster in cluster_sizes
    }
    assigned_distance = coalesce(
        *(
            when(col("cluster_id") == cluster, distance)
            for cluster, distance in distances.items()
        )
    )
    best = array_min(
        array(
            *(
                build_struct(distance=distance, cluster=cluster)
                for cluster, distance in distances.items()
            )
        )
    )
    nearest = when(
        best["distance"] < assigned_distance - _DISTANCE_TOLERANCE, best["cluster"]
    ).otherwise(col("cluster_id"))
    by_skill_set = lookup_join(exploded_df, centroids, ["skill"]).groupBy(
        "skills", "jobs", "cluster_id"
    )
    return by_skill_set.agg(
        greatest(assigned_distance, lit(0.0)).alias("distance"),
        nearest.alias("nearest"),
    )
