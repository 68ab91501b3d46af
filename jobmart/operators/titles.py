"""Parse free-text job titles into a standard role and a seniority level."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    flatten,
    get,
    isnotnull,
    lit,
    map_from_arrays,
    posexplode_outer,
    regexp_count,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from jobmart.functions.labels import build_struct, string_array
from jobmart.functions.text import WORD_CHAR, technical_tokens
from jobmart.operators.matching import find_term_occurrences
from jobmart.operators.skew import USAGE_COUNT, lookup_join, top_per_key
from jobmart.operators.skills import explode_skill_sets
from jobmart.workspace import materialize

# Regex patterns for each seniority level. If several levels match, the first one listed takes precedence.
SENIORITY_WORDS = {
    "Principal": ("principal", "distinguished", "(?<= )v(?![^ ,])"),
    "Staff": ("staff",),
    "Lead": ("lead", "(?<= )iv"),
    "Senior": ("senior", "sr", "snr", "iii"),
    "Junior": ("junior", "jr", "jnr", "entry[ -]level", "(?<= )i(?![^ ,])"),
    "Trainee": ("trainee", "intern", "apprentice", "graduate"),
    "Mid": ("mid[ -]level", "intermediate", "ii"),
}
DEFAULT_SENIORITY = "Mid"

# These indicate seniority only as a role prefix or standalone segment, not in 'Tech Lead' or a protected phrase.
SENIORITY_NOUNS = ("principal", "staff", "lead")
PROTECTED_PHRASES = (
    "lead generation",
    "principal investigator",
    "staff accountant",
    "staff nurse",
    "staff writer",
)

# Title segments that describe the terms of the offer rather than the role.
NOISE_PATTERNS = (
    "apply now",
    "contract",
    "freelance",
    "full[ -]time",
    "hybrid",
    "new",
    "nights",
    "now hiring",
    "on-?site",
    "part[ -]time",
    "permanent",
    "remote",
    "temporary",
    "urgent",
)

# Abbreviations used in titles, mapped to their expansions.
ROLE_ABBREVIATIONS = {
    "admin": "administrator",
    "asst": "assistant",
    "coord": "coordinator",
    "dev": "developer",
    "eng": "engineer",
    "engr": "engineer",
    "mgr": "manager",
    "spec": "specialist",
}

# Minimum frequency ratio and word length for treating a one-letter difference between roles as a misspelling.
MISSPELLING_RATIO = 10
MISSPELT_WORD_LENGTH = 5

_ANNOTATION = r"\([^)]*\)?|\[[^\]]*\]?|\*\w+\*|#\d\S*"
_SEPARATOR = r"[|:!]|(?<!\S)(?:[-–—/]|(?i:in))(?!\S)"


def standardize_titles(
    jobs: DataFrame, job_skills: DataFrame, min_role_jobs: int = 3
) -> DataFrame:
    """Assign a standard_role and seniority to every staged job using `parse_titles`.

    If the title has no role words, infer the role from skills where possible; `matched_by` is then 'skills'.
    """
    job_roles = materialize(
        lookup_join(
            jobs.select("job_id", "title"), parse_titles(jobs, min_role_jobs), ["title"]
        )
    )
    return job_roles.join(
        _infer_roles_from_skills(job_roles, job_skills), "job_id", "left"
    ).select(
        "job_id",
        col("title").alias("job_title"),
        coalesce("standard_role", "voted").alias("standard_role"),
        "seniority",
        when(col("voted").isNotNull(), "skills")
        .otherwise(col("matched_by"))
        .alias("matched_by"),
    )


def parse_titles(postings: DataFrame, min_role_jobs: int = 3) -> DataFrame:
    """Return (title, standard_role, seniority, matched_by) and `USAGE_COUNT` for each distinct title.

    Each title is split into segments, and the one most often seen as a complete title becomes its role.
    Roles with at least `min_role_jobs` postings are standard and take their most frequent spelling.
    `matched_by` records how the role was matched:

    - 'title': the role words match a standard role exactly;
    - 'spelling': they differ by one letter from a much more frequent role;
    - 'phrase': they contain a standard role (the longest match is used);
    - 'none': no match. The role is the title's own role words, or null if it has none.
    """
    title_counts = materialize(
        postings.groupBy("title").agg(count("*").alias(USAGE_COUNT))
    )
    titles = materialize(
        _select_best_candidates(
            materialize(_extract_role_candidates(title_counts)), min_role_jobs
        )
    )
    spellings = titles.groupBy("role_key", "role_text").agg(
        F.sum(USAGE_COUNT).alias("jobs")
    )
    canonical_spelling = F.min(
        build_struct(fewest=-col("jobs"), text=col("role_text"))
    )["text"]
    roles = materialize(
        spellings.groupBy("role_key").agg(
            canonical_spelling.alias("own"), F.sum("jobs").alias("jobs")
        )
    )

    is_standard = (col("jobs") >= min_role_jobs) & col("intended").isNull()
    roles = materialize(
        roles.join(_find_spelling_corrections(roles), "role_key", "left").withColumn(
            "is_standard", is_standard
        )
    )
    match_conditions = {
        "title": is_standard,
        "spelling": isnotnull("intended"),
        "phrase": isnotnull("contained"),
    }
    resolved = roles.join(_find_contained_roles(roles), "role_key", "left").select(
        "role_key",
        coalesce("intended", "contained", "own").alias("standard_role"),
        coalesce(
            *(when(condition, method) for method, condition in match_conditions.items())
        ).alias("matched_by"),
    )
    parsed = title_counts.join(
        lookup_join(titles.select("title", "role_key"), resolved, ["role_key"]),
        "title",
        "left",
    )
    return parsed.select(
        "title", "standard_role", _seniority(), "matched_by", USAGE_COUNT
    ).fillna("none", ["matched_by"])


def _extract_role_candidates(titles: DataFrame) -> DataFrame:
    """A row for each part of a title that may be its role. 'Manager, Payroll' is also read as 'Payroll Manager'."""
    seniority_noun_pattern = _whole_word_pattern(SENIORITY_NOUNS)
    level_pattern = _whole_word_pattern(
        word
        for words in SENIORITY_WORDS.values()
        for word in words
        if word not in SENIORITY_NOUNS
    )
    prefix_pattern = rf"\A[^\p{{L}}\p{{N}}.]*(?:(?!{_whole_word_pattern(PROTECTED_PHRASES)}){seniority_noun_pattern} )*"

    def is_role(part: Column) -> Column:
        return ~part.rlike(rf"\A{seniority_noun_pattern}\z")

    def parse_segment(segment: Column) -> Column:
        trimmed = transform(
            split(segment, ","),
            lambda part: regexp_replace(
                _normalize_whitespace(part), prefix_pattern, ""
            ),
        )
        parts = F.filter(
            trimmed,
            lambda part: part.rlike(
                rf"\A(?!{_whole_word_pattern(NOISE_PATTERNS)}\z).*\p{{L}}"
            ),
        )
        return flatten(transform(array(parts), build_candidates))

    def build_candidates(parts: Column) -> Column:
        head, qualifier = get(parts, 0), get(parts, 1)
        inverted = build_struct(
            role_text=concat_ws(" ", qualifier, head), is_inverted=True
        )
        candidates = transform(
            F.filter(parts, is_role),
            lambda part: build_struct(role_text=part, is_inverted=False),
        )
        return when(
            ~head.contains(" ") & is_role(qualifier),
            array_prepend(candidates, inverted),
        ).otherwise(candidates)

    cleaned_title = regexp_replace(
        _normalize_whitespace(col("title")), f"{_ANNOTATION}|{level_pattern}", " "
    )
    expansions = map_from_arrays(
        string_array(ROLE_ABBREVIATIONS), string_array(ROLE_ABBREVIATIONS.values())
    )
    words = transform(
        technical_tokens(col("role_text")),
        lambda word: coalesce(expansions[word], word),
    )
    return (
        titles.withColumn(
            "readings",
            flatten(transform(split(cleaned_title, _SEPARATOR), parse_segment)),
        )
        .select(
            "title",
            USAGE_COUNT,
            (size("readings") == 1).alias("is_whole"),
            posexplode_outer("readings"),
        )
        .select("title", USAGE_COUNT, "is_whole", "pos", "col.*")
        .dropna(subset="role_text")
        .withColumn("role_key", array_join(words, " "))
    )


def _select_best_candidates(candidates: DataFrame, min_role_jobs: int) -> DataFrame:
    """Select the best role candidate for each title.

    Support is the number of postings that use the candidate as a complete title. Prefer candidates that
    meet the support threshold, then inversions, higher support, multi-word roles and earlier positions.
    """
    support_counts = (
        candidates.where("is_whole")
        .groupBy("role_key")
        .agg(F.sum(USAGE_COUNT).alias("support"))
    )
    is_known = col("support") >= when(col("is_inverted"), 1).otherwise(min_role_jobs)
    sort_keys = [
        is_known,
        col("is_inverted"),
        col("support"),
        col("role_key").contains(" "),
        -col("pos"),
    ]
    scored_candidates = lookup_join(candidates, support_counts, ["role_key"]).fillna(
        0, ["support"]
    )
    return top_per_key(
        scored_candidates,
        ["title"],
        [column.desc() for column in sort_keys],
        1,
        "place",
    )


def _find_spelling_corrections(roles: DataFrame) -> DataFrame:
    """Return (role_key, intended) for misspelled roles by joining on single-character deletions from either side."""
    variants_sql = f"""
        explode(array_append(flatten(transform(words, (word, n) -> transform(
            if(length(word) < {MISSPELT_WORD_LENGTH}, array(), sequence(1, length(word))),
            letter -> concat_ws(' ', slice(words, 1, n), overlay(word, '', letter, 1), slice(words, n + 2, size(words)))
        ))), role_key)) AS variant
    """
    variants = roles.withColumn("words", split("role_key", " ")).selectExpr(
        "role_key", "own", "jobs", variants_sql
    )
    frequent_variants = variants.where(col("jobs") >= MISSPELLING_RATIO)
    candidates = lookup_join(
        variants,
        frequent_variants.groupBy("variant").agg(
            F.max(struct("jobs", "own")).alias("rival")
        ),
        ["variant"],
    )
    corrections = candidates.where(col("rival.jobs") >= MISSPELLING_RATIO * col("jobs"))
    return corrections.groupBy("role_key").agg(F.max("rival")["own"].alias("intended"))


def _find_contained_roles(roles: DataFrame) -> DataFrame:
    """Return (role_key, contained) with the longest standard role found as a phrase in each non-standard role."""
    dictionary = roles.where("is_standard").select(
        col("role_key").alias("term"), col("own").alias("skill_name")
    )
    matches = find_term_occurrences(
        roles.where("NOT is_standard"),
        "role_key",
        dictionary,
        technical_tokens,
        text="role_key",
    )
    longest_matches = top_per_key(
        matches, ["role_key"], [size("phrase").desc(), "skill_name"], 1, "place"
    )
    return longest_matches.select("role_key", col("skill_name").alias("contained"))


def _infer_roles_from_skills(job_roles: DataFrame, job_skills: DataFrame) -> DataFrame:
    """Return (job_id, voted) for jobs without a role, using a confidence-weighted vote on each skill's top role."""
    pairs = explode_skill_sets(job_roles, job_skills, "standard_role", "matched_by")
    skill_role_counts = (
        pairs.where(col("matched_by") == "title")
        .groupBy("skill_name", "standard_role")
        .count()
    )
    top_role_by_skill = skill_role_counts.groupBy("skill_name").agg(
        F.max(struct("count", "standard_role"))["standard_role"].alias("voted"),
        (F.max("count") / (F.sum("count") + 1))
        .cast("decimal(9,8)")
        .alias("confidence"),
    )
    unmatched_pairs = explode_skill_sets(
        job_roles.where(col("standard_role").isNull()), job_skills
    )
    role_scores = (
        lookup_join(unmatched_pairs, top_role_by_skill, ["skill_name"], "inner")
        .groupBy("job_id", "voted")
        .sum("confidence")
    )
    return top_per_key(
        role_scores, ["job_id"], [desc("sum(confidence)"), "voted"], 1, "place"
    ).select("job_id", "voted")


def _seniority() -> Column:
    """Return the first level with more matches in the title than in `standard_role`, or the default level."""
    title = _normalize_whitespace(col("title"))
    role = coalesce("standard_role", lit(""))
    patterns = {
        level: lit(_whole_word_pattern(words))
        for level, words in SENIORITY_WORDS.items()
    }
    matched_levels = (
        when(regexp_count(title, pattern) > regexp_count(role, pattern), level)
        for level, pattern in patterns.items()
    )
    return coalesce(*matched_levels, lit(DEFAULT_SENIORITY)).alias("seniority")


def _whole_word_pattern(words: Iterable[str]) -> str:
    return rf"(?i:(?<!{WORD_CHAR})(?:{'|'.join(words)})(?!{WORD_CHAR})\.?)"


def _normalize_whitespace(text: Column) -> Column:
    return trim(regexp_replace(text, r"[\s\p{Z}]+", " "))
