"""Exact k-nearest-neighbour search over titles by skill cosine similarity, without comparing all pairs.

1. Score each title against a few seed candidates. The k-th best score is a threshold (`floor`)
   that its true k nearest neighbours must reach.
2. Bucket titles into rings by angular distance from a few pivot titles. Angles obey the triangle
   inequality, so a title's angle to a pivot prunes whole rings without scanning their members.
3. Apply prefix filtering, with skills ordered from rare to common. The cosine of two titles is at
   most the product of their unit vectors' suffix norms from the first shared skill onward. Only
   pairs whose bound reaches the threshold become candidates, so the common skills that nearly all
   titles share generate few pairs.
4. Compute a partial dot product over the skills on which each pair matched, and bound the rest
   with the remaining suffix norms. Pairs that can still reach the threshold are scored in full.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    log1p,
    row_number,
    sequence,
    sha2,
    sort_array,
    sqrt,
    struct,
    to_json,
    when,
    zeroifnull,
)

from jobmart.operators.skew import SizedTable, lookup_join, top_per_key
from jobmart.operators.skills import explode_skill_sets
from jobmart.workspace import (
    materialize,
    materialize_and_measure,
    get_shuffle_partitions,
)

RANK_DECIMALS = 9
SIMILARITY_TOLERANCE = 1e-8

# Number of top-weighted skills per title used to find seed candidates. A higher value raises
# the threshold and saves work later; it does not affect the result.
SEED_SKILLS = 5

# Angular width of a ring. Rings are part of the join key, so pruned rings cost nothing.
RING_WIDTH = math.radians(15)
ANGLE_TOLERANCE = 1e-6


def find_similar_titles(
    jobs: DataFrame, job_skills: DataFrame, top_k: int = 5, min_jobs: int = 5
) -> DataFrame:
    """Return each title's `top_k` most similar titles by skills, among titles with at least `min_jobs` jobs."""
    profiles = build_title_profiles(jobs, job_skills, min_jobs)
    candidate_pairs = generate_candidate_pairs(profiles, top_k)
    nearest = _rank_nearest_neighbours(
        candidate_pairs.where(col("bound") >= col("floor")), profiles, top_k
    )
    return nearest.select(
        col("title").alias("job_title"),
        "similarity_rank",
        col("partner").alias("similar_title"),
        "similarity",
    )


def build_title_profiles(
    jobs: DataFrame, job_skills: DataFrame, min_jobs: int
) -> SizedTable:
    """Build normalized skill vectors, one row per title and skill, for titles with at least `min_jobs` jobs."""
    eligible_titles = (
        jobs.groupBy("title").count().where(col("count") >= min_jobs).select("title")
    )
    skill_counts = (
        explode_skill_sets(jobs, job_skills, "title")
        .groupBy("title", "skill_name")
        .count()
    )
    return SizedTable.of(
        _normalize_profiles(
            materialize(skill_counts.join(eligible_titles, "title", "left_semi"))
        )
    )


def generate_candidate_pairs(profiles: SizedTable, top_k: int) -> DataFrame:
    """Return candidate pairs with the title's similarity threshold (`floor`) and an upper `bound` on their cosine."""
    candidates = materialize(_candidate_profiles(profiles.rows, top_k))
    seed_neighbours = _rank_nearest_neighbours(
        _seed_pairs(profiles.rows, candidates, top_k), profiles, top_k
    )
    kth_score = F.max(when(col("similarity_rank") == top_k, col("similarity")))
    seed_stats = seed_neighbours.groupBy("title").agg(
        kth_score.alias("floor"), F.max("partner_skills").alias("rival")
    )
    all_titles = (
        profiles.rows.where(col("after") == 0)
        .select("title", "skills")
        .join(seed_stats, "title", "left")
    )
    threshold = greatest(col("floor") - SIMILARITY_TOLERANCE, lit(0.0))
    titles, metrics = materialize_and_measure(
        all_titles.withColumn("floor", threshold), titles=count("*")
    )

    angles = materialize(
        _angles_to_pivots(profiles.rows, titles, math.isqrt(metrics["titles"]))
    )
    assignments = top_per_key(angles, ["title"], ["angle", "pivot"], 1, "place")
    assignments = SizedTable.of(
        assignments.selectExpr(
            "title AS partner", "pivot", f"floor(angle / {RING_WIDTH}) AS ring"
        )
    )
    angle_lower_bound = col("angle") - (col("ring") + 1) * RING_WIDTH
    rings = lookup_join(
        angles, assignments.select("pivot", "ring").distinct(), ["pivot"], "inner"
    )
    candidate_rings = rings.where(
        angle_lower_bound <= acos("floor") + ANGLE_TOLERANCE
    ).drop("angle")
    return _prefix_filter_pairs(
        profiles.rows,
        lookup_join(candidates, assignments, ["partner"]),
        candidate_rings,
    )


def _angles_to_pivots(
    profiles: DataFrame, titles: DataFrame, num_pivots: int
) -> DataFrame:
    """Return (title, floor, pivot, angle) for each title and each of `num_pivots` pivots.

    Pivot selection does not affect the final result. Titles with many skills are preferred because
    they tend to be central to their cluster, especially if they have more skills than their neighbours.
    """
    pivot_titles = titles.orderBy(
        (col("skills") >= col("rival")).desc(), desc("skills"), "title"
    ).limit(num_pivots)
    pivot_ids = pivot_titles.select(
        "title", row_number().over(Window.orderBy("title")).alias("pivot")
    )
    pivot_weights = lookup_join(profiles, pivot_ids, ["title"], "inner").selectExpr(
        "skill_name", "pivot", "weight AS pivot_weight"
    )
    shared_skills = lookup_join(
        profiles, pivot_weights, ["skill_name"], "inner"
    ).groupBy("title", "pivot")
    cosines = shared_skills.agg(
        F.sum(col("weight") * col("pivot_weight")).alias("cosine")
    )
    pivot_pairs = titles.select(
        "title", "floor", explode(sequence(lit(1), lit(num_pivots))).alias("pivot")
    )
    angle = acos(least(zeroifnull("cosine"), lit(1.0)))
    return (
        pivot_pairs.join(cosines, ["title", "pivot"], "left")
        .withColumn("angle", angle)
        .drop("cosine")
    )


def _normalize_profiles(skill_counts: DataFrame) -> DataFrame:
    """Add the L2-normalized `weight`, the suffix norms and the title's number of `skills`.

    `left` is the suffix norm including the current skill, and `after` is the one excluding it.
    """
    titles_per_skill = skill_counts.groupBy("skill_name").agg(
        count("*").alias("titles")
    )
    title_window = Window.partitionBy("title")
    squared_count = F.pow("count", 2)
    l2_norm = sqrt(F.sum(squared_count).over(title_window))
    suffix_sum_squares = F.sum(squared_count).over(
        title_window.orderBy(desc("titles"), "skill_name")
    )
    return lookup_join(skill_counts, titles_per_skill, ["skill_name"]).select(
        "title",
        "skill_name",
        "count",
        (col("count") / l2_norm).alias("weight"),
        (sqrt(suffix_sum_squares) / l2_norm).alias("left"),
        (sqrt(suffix_sum_squares - squared_count) / l2_norm).alias("after"),
        count("*").over(title_window).alias("skills"),
    )


def _candidate_profiles(profiles: DataFrame, top_k: int) -> DataFrame:
    """Return the profiles that can rank among another title's nearest neighbours.

    Titles with the same unit vector always tie, and ties are broken by name, so only the first
    `top_k` + 1 of them are needed. The extra one allows for excluding the query title itself.
    """
    skill_weight = struct("skill_name", F.round("weight", 12))
    hashes = profiles.groupBy("title").agg(
        sha2(to_json(sort_array(collect_list(skill_weight))), 256).alias("shape")
    )
    eligible_titles = top_per_key(hashes, ["shape"], ["title"], top_k + 1, "twin")
    renames = {"title": "partner"} | {
        name: f"partner_{name}" for name in ("weight", "left", "after", "skills")
    }
    return profiles.join(eligible_titles, "title", "left_semi").withColumnsRenamed(
        renames
    )


def _seed_pairs(profiles: DataFrame, candidates: DataFrame, top_k: int) -> DataFrame:
    """Pair each title with the top candidates for its highest-weighted skills and its most common skill."""
    top_skills = top_per_key(
        profiles, ["title"], [desc("weight"), desc("left")], SEED_SKILLS, "place"
    ).drop("place")
    order_by = [desc(col("partner_weight") * log1p("count")), "partner"]
    top_candidates = top_per_key(
        candidates, ["skill_name"], order_by, top_k + 1, "place"
    )
    return lookup_join(
        top_skills.union(profiles.where(col("after") == 0)).select(
            "title", "skills", "skill_name"
        ),
        top_candidates.select("skill_name", "partner", "partner_skills"),
        ["skill_name"],
        "inner",
    )


def _prefix_filter_pairs(
    profiles: DataFrame, candidates: DataFrame, rings: DataFrame
) -> DataFrame:
    """Return pairs in each title's `rings` whose suffix norm product at a shared skill reaches its threshold."""
    probes = (
        lookup_join(profiles, rings, ["title"], "inner")
        .withColumn("needed", col("floor") / col("left"))
        .where(col("needed") <= 1)
        .transform(_repartition_for_join, "title")
    )
    partial_dot_product = F.sum(col("weight") * col("partner_weight"))
    suffix_bound = F.min(col("after") * col("partner_after"))
    return (
        lookup_join(
            probes, candidates.drop("count"), ["skill_name", "pivot", "ring"], "inner"
        )
        .where(col("partner_left") >= col("needed"))
        .groupBy("title", "partner", "skills", "partner_skills", "floor")
        .agg((partial_dot_product + suffix_bound).alias("bound"))
    )


def _rank_nearest_neighbours(
    pairs: DataFrame, profiles: SizedTable, top_k: int
) -> DataFrame:
    """Return the `top_k` pairs per title by exact cosine similarity, expanding the shorter profile of each pair."""
    is_shorter = col("skills") <= col("partner_skills")
    distinct_pairs = (
        pairs.where(col("title") != col("partner"))
        .select("title", "partner", "partner_skills", is_shorter.alias("is_shorter"))
        .transform(_repartition_for_join, "title", "partner")
        .distinct()
        .withColumn("short", expr("if(is_shorter, title, partner)"))
        .withColumn("long", expr("if(is_shorter, partner, title)"))
    )

    def select_weights(side: str) -> SizedTable:
        return profiles.select(
            f"title AS {side}", "skill_name", f"weight AS {side}_weight"
        )

    pair_skills = lookup_join(
        distinct_pairs, select_weights("short"), ["short"], "inner"
    )
    scored = (
        lookup_join(
            pair_skills, select_weights("long"), ["long", "skill_name"], "inner"
        )
        .groupBy("title", "partner", "partner_skills")
        .agg(F.sum(col("short_weight") * col("long_weight")).alias("similarity"))
    )
    order_by = [F.round("similarity", RANK_DECIMALS).desc(), "partner"]
    return top_per_key(scored, ["title"], order_by, top_k, "similarity_rank")


def _repartition_for_join(rows: DataFrame, *keys: str) -> DataFrame:
    """Pin the partition count before a fan-out join, since Spark would otherwise size it for the smaller input."""
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)
