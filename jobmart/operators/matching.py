"""Skill extraction from job descriptions.

Small keyword lists are matched with a single regular expression. Dictionaries of any size are matched
with token joins, whose cost scales with the text length rather than the number of terms.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count_distinct,
    explode,
    posexplode_outer,
    size,
    trim,
    when,
)

from jobmart.functions.text import find_keywords, literal_tokens, technical_tokens
from jobmart.operators.skew import SizedTable, lookup_join
from jobmart.rules import DEFAULT_SKILLS

Tokenizer = Callable[[Column], Column]

# Takes rows of (job_id, job_description) and returns rows with job_id and skill_name.
Matcher = Callable[[DataFrame], DataFrame]

PAIR_KEY = ["job_id", "skill_name"]


def match_keywords(
    postings: DataFrame,
    ids: Sequence[str] = ("job_id",),
    skills: Sequence[str] = DEFAULT_SKILLS,
) -> DataFrame:
    """Return a row of `ids` and skill_name for each skill that appears as a whole word in a description."""
    return postings.select(
        *ids, explode(find_keywords(col("job_description"), skills)).alias("skill_name")
    )


def match_aliases(
    postings: DataFrame, terms: DataFrame, key: str = "job_id"
) -> DataFrame:
    """Return (key, skill_name, matched_terms) for literal, case-insensitive matches of dictionary terms.

    Word boundaries are required except where a term starts or ends with a symbol: 'c++' matches in 'c++17'.
    """
    occurrences = find_term_occurrences(postings, key, terms, literal_tokens)
    return _count_distinct(occurrences, key, "term", "matched_terms")


def match_phrases(
    postings: DataFrame,
    terms: DataFrame,
    key: str = "job_id",
    tokenize: Tokenizer = technical_tokens,
) -> DataFrame:
    """Return (key, skill_name, mentions) for dictionary terms that match consecutive whole tokens."""
    occurrences = find_term_occurrences(postings, key, terms, tokenize)
    return _count_distinct(occurrences, key, "position", "mentions")


def find_term_occurrences(
    postings: DataFrame,
    key: str,
    terms: DataFrame,
    tokenize: Tokenizer,
    text: str = "job_description",
) -> DataFrame:
    """Return (key, position, phrase, skill_name, term) for each occurrence of a term in the tokenized `text`.

    `phrase` holds the matched tokens. Terms with identical tokens are deduplicated per skill.

    The first join drops tokens that start no term and assigns candidate phrase lengths to the rest.
    The second joins on the full phrase, so matching stays cheap when many terms share a first token.
    """
    valid_terms = (
        terms.select(tokenize(trim("term")).alias("phrase"), "skill_name", "term")
        .where(col("skill_name").isNotNull() & (size("phrase") > 0))
        .groupBy("phrase", "skill_name")
        .agg(F.min("term").alias("term"))
    )
    phrases = SizedTable.of(valid_terms, longest=F.max(size("phrase")))
    prefix_index = phrases.select(
        "phrase[0] AS token", "size(phrase) AS length"
    ).distinct()
    # The outer explode keeps Spark from adding a size filter that would tokenize a second time.
    tokens = (
        postings.select(key, tokenize(col(text)).alias("tokens"))
        .select(key, "tokens", posexplode_outer("tokens").alias("position", "token"))
        .withColumn(
            "tokens",
            F.slice("tokens", col("position") + 1, phrases.metrics["longest"] or 0),
        )
    )
    candidates = lookup_join(tokens, prefix_index, ["token"], "inner").select(
        key, "position", F.slice("tokens", 1, col("length")).alias("phrase"), "length"
    )
    ngrams = candidates.where(size("phrase") == col("length")).drop("length")
    return lookup_join(ngrams, phrases, ["phrase"], "inner")


def diff_skill_pairs(old_pairs: DataFrame, new_pairs: DataFrame) -> DataFrame:
    """Return each distinct job-skill pair in either table with its `outcome`: 'kept', 'added' or 'removed'."""
    old = old_pairs.selectExpr(*PAIR_KEY, "false AS is_found")
    new = new_pairs.selectExpr(*PAIR_KEY, "true AS is_found")
    outcome = (
        when(bool_and("is_found"), "added")
        .when(bool_or("is_found"), "kept")
        .otherwise("removed")
    )
    return old.union(new).groupBy(*PAIR_KEY).agg(outcome.alias("outcome"))


def with_pair_count(jobs: DataFrame, job_skills: DataFrame) -> DataFrame:
    """Add `skill_pairs`: the number of distinct skill names stored for the job, without normalization."""
    counts = job_skills.groupBy("job_id").agg(
        count_distinct("skill_name").alias("skill_pairs")
    )
    return jobs.join(counts, "job_id", "left").fillna(0, ["skill_pairs"])


def _count_distinct(
    occurrences: DataFrame, key: str, value_col: str, output_col: str
) -> DataFrame:
    # Occurrences per posting are bounded by its text length, so a single shuffle on the grouping key
    # can serve both the deduplication and the count.
    group_cols = [key, "skill_name"]
    return (
        occurrences.repartition(*group_cols)
        .groupBy(*group_cols)
        .agg(count_distinct(value_col).alias(output_col))
    )
