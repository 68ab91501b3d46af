"""Suggest missing skills for a job posting using association rules mined from other postings."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_except,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    flatten,
    lit,
    md5,
    posexplode,
    size,
    sort_array,
    transform,
    when,
    zeroifnull,
)

from jobmart.functions.labels import build_struct
from jobmart.learning.evaluation import TEST_START_DATE, EvaluationResult
from jobmart.operators.associations import count_skill_pairs
from jobmart.operators.graphs import symmetrize_edges
from jobmart.operators.skew import USAGE_COUNT, SizedTable, lookup_join, top_per_key
from jobmart.operators.skills import skill_sets
from jobmart.workspace import materialize_and_measure, get_shuffle_partitions

# Smoothing term that penalizes rules with low support:
# confidence = rule job count / (antecedent job count + PRIOR_JOBS).
PRIOR_JOBS = 10

# Sentinel for the antecedent that matches every job. Safe because skill names are never empty.
EMPTY_ANTECEDENT = ""

# Target number of (skill set, antecedent) pairs per task, so that their candidates can be sorted in memory.
CANDIDATES_PER_TASK = 200_000


def suggest_skills(
    jobs: DataFrame,
    job_skills: DataFrame,
    count: int = 5,
    test_from: date = TEST_START_DATE,
) -> EvaluationResult:
    """Suggest the top `count` additional skills for each job with at least one skill.

    A candidate's score is the highest confidence of any rule that predicts it, based on either one of
    the job's skills or overall popularity. For evaluation, jobs posted on or after `test_from` with
    two or more skills have one held out from training and scoring. The metric is the hit rate on
    that `hidden_skill`; the baseline suggests the most popular skills.
    """
    hashed_skills = transform(
        "skills",
        lambda skill: build_struct(hash=md5(concat("job_id", skill)), skill=skill),
    )
    is_test = (size("skills") >= 2) & (col("posted_date") >= test_from)
    examples, example_stats = materialize_and_measure(
        skill_sets(jobs, job_skills, "posted_date")
        .withColumn("hidden_skill", when(is_test, array_min(hashed_skills)["skill"]))
        .select(
            "job_id",
            "hidden_skill",
            array_except("skills", array("hidden_skill")).alias("skills"),
        ),
        largest=F.max(size("skills")),
    )
    sets, set_stats = materialize_and_measure(
        examples.groupBy("skills").agg(F.count("*").alias("jobs")),
        offers=zeroifnull(F.sum(size(_antecedents()))),
    )
    rules = SizedTable.of(
        _rank_association_rules(sets, count, example_stats["largest"] or 0)
    )

    popular_skills = rules.where(col("premise") == EMPTY_ANTECEDENT).select(
        "premise", "rules.skill AS popular"
    )
    suggestions = _best_skills(sets, rules, count, set_stats["offers"])
    with_suggestions = lookup_join(examples, suggestions, ["skills"]).withColumn(
        "premise", lit(EMPTY_ANTECEDENT)
    )
    baseline_candidates = array_except(
        F.slice("popular", 1, size("skills") + count), "skills"
    )
    results, metrics = materialize_and_measure(
        lookup_join(with_suggestions, popular_skills, ["premise"]).select(
            "job_id",
            "hidden_skill",
            "suggested",
            _hit_indicator(F.slice(baseline_candidates, 1, count)).alias(
                "baseline_hit"
            ),
        ),
        test_jobs=F.count("hidden_skill"),
        model=avg(_hit_indicator(coalesce("suggested", array()))),
        baseline=avg("baseline_hit"),
    )
    exploded = results.select(
        "job_id", "hidden_skill", posexplode("suggested").alias("index", "skill_name")
    )
    ranked = exploded.select(
        "job_id",
        (col("index") + 1).alias("suggestion_rank"),
        "skill_name",
        "hidden_skill",
    )
    return EvaluationResult(ranked, "hit rate", **metrics)


def _rank_association_rules(
    sets: DataFrame, count: int, max_set_size: int
) -> DataFrame:
    """Return (premise, rules) with each antecedent's top rules, ordered by descending confidence.

    Each keeps up to n + `count` (doubt, skill) structs, where n is the size of the largest set containing it.
    """
    by_antecedent = sets.select(
        explode(_antecedents()).alias("a"), "jobs", size("skills").alias("size")
    ).groupBy("a")
    antecedent_stats = SizedTable.of(
        by_antecedent.agg(
            F.sum("jobs").alias("jobs_a"), (F.max("size") + count).alias("depth")
        )
    )
    popularity = antecedent_stats.rows.where(col("a") != EMPTY_ANTECEDENT).select(
        lit(EMPTY_ANTECEDENT), "a", "jobs_a"
    )
    pair_counts = symmetrize_edges(
        count_skill_pairs(sets).toDF("a", "b", "jobs")
    ).union(popularity)
    top_pairs = top_per_key(
        pair_counts, ["a"], [desc("jobs"), "b"], count + max_set_size, "place"
    )
    rule = build_struct(
        doubt=1 - col("jobs") / (col("jobs_a") + PRIOR_JOBS), skill=col("b")
    )
    pruned_pairs = lookup_join(top_pairs, antecedent_stats, ["a"]).where(
        "place <= depth"
    )
    return pruned_pairs.groupBy(col("a").alias("premise")).agg(
        sort_array(collect_list(rule)).alias("rules")
    )


def _best_skills(
    sets: DataFrame, rules: SizedTable, count: int, offer_count: int
) -> DataFrame:
    """Return (skills, suggested) and a `USAGE_COUNT` column for each distinct skill set.

    A set of n skills excludes at most n consequents per antecedent, so its top `count` candidates
    are always within each antecedent's first n + `count` rules. Truncating there is lossless.

    Sets are repartitioned before the explode, and each rule list is trimmed to its top candidates
    before the aggregation, which sorts entire input rows.
    """
    num_partitions = max(
        get_shuffle_partitions(sets.sparkSession), offer_count // CANDIDATES_PER_TASK
    )
    antecedents = sets.repartition(num_partitions, "skills").select(
        "skills", "jobs", explode(_antecedents()).alias("premise")
    )
    top_rules = F.slice("rules", 1, size("skills") + count)
    new_skill_rules = F.filter(
        top_rules, lambda rule: ~array_contains("skills", rule.skill)
    )
    with_rules = lookup_join(
        antecedents,
        rules,
        ["premise"],
        "inner",
        census=sets.select(explode(_antecedents()).alias("premise")),
    )
    candidates = with_rules.select(
        "skills", "jobs", F.slice(new_skill_rules, 1, count).alias("offer")
    )
    merged = sort_array(flatten(collect_list("offer")))
    suggested = F.slice(array_distinct(merged["skill"]), 1, count)
    return candidates.groupBy("skills").agg(
        suggested.alias("suggested"), F.max("jobs").alias(USAGE_COUNT)
    )


def _antecedents() -> Column:
    return array_append("skills", EMPTY_ANTECEDENT)


def _hit_indicator(suggested: Column) -> Column:
    """Return 1 if `suggested` contains the held-out skill, 0 if not, and null if no skill was held out."""
    return array_contains(suggested, col("hidden_skill")).cast("double")
