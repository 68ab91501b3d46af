"""Discover tools and skills that appear in postings but are missing from the dictionary."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    avg,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    flatten,
    lit,
    log1p,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    to_json,
    trim,
    upper,
)

from jobmart.functions.keys import fingerprint
from jobmart.functions.labels import build_struct
from jobmart.functions.text import TECHNICAL_TOKEN, technical_tokens
from jobmart.operators.matching import find_term_occurrences
from jobmart.workspace import materialize

# A product name is a sequence of words that are capitalized or have a technical marker, as in 'vex.js'.
# It must follow another word or a list separator, because the first word of any sentence is capitalized.
_NAME_WORD = (
    rf"(?=\p{{Lu}}|\p{{L}}++(?:[+#\d]|\.js)|\p{{Ll}}++\p{{Lu}}){TECHNICAL_TOKEN}"
)
_BEFORE_NAME = r"[ /(](?![a-z]+[ ,])(?<=[\p{L}\p{N}+#,;:] |[/(])"
_PRODUCT_NAME = f"{_BEFORE_NAME}({_NAME_WORD}(?: {_NAME_WORD})*+)"
_SENTENCE_BREAK = r"[.!?]\s+|[\r\n]+"

# The plus sign is a separator in 'Python+SQL' but part of the name in 'C++' and 'Network+'.
_PLUS_SEPARATOR = r"\+(?=\p{L})(?<!\+\+)"

# A name is a fragment if a name that extends it by one word is at least this many times as frequent.
FRAGMENT_RATIO = 5


def discover_skills(
    feed: DataFrame,
    terms: DataFrame,
    min_postings: int = 3,
    min_companies: int = 2,
    min_context_share: float = 0.5,
) -> DataFrame:
    """Propose dictionary entries from product-like names that co-occur with known skills in descriptions.

    A name must appear in `min_postings` distinct postings from `min_companies` employers, which excludes
    company-specific jargon. At least `min_context_share` of its mentions must share a sentence with a
    known skill, which excludes places and people. `score` combines company count and context share.
    """
    text = regexp_replace("job_description", _PLUS_SEPARATOR, "/")
    sentences = materialize(
        feed.select(
            coalesce("job_id", col("row_id").cast("string")).alias("posting"),
            nullif(lower(trim("company_name")), lit("")).alias("company"),
            explode(split(text, _SENTENCE_BREAK)).alias("sentence"),
        )
        .where(col("sentence").rlike(_PRODUCT_NAME))
        .distinct()
        .withColumn(
            "usage", fingerprint(to_json(array("posting", "company", "sentence")))
        )
    )
    known_tokens = (
        find_term_occurrences(
            sentences, "usage", terms, technical_tokens, text="sentence"
        )
        .groupBy("usage")
        .agg(flatten(collect_set("phrase")).alias("known_tokens"))
    )
    product_names = array_distinct(
        regexp_extract_all("sentence", lit(_PRODUCT_NAME), 1)
    )
    unknown_mentions = (
        sentences.join(known_tokens, "usage", "left")
        .withColumn("spelling", explode(product_names))
        .withColumn("term", lower("spelling"))
        .where(
            size(array_except(split("term", " "), coalesce("known_tokens", array())))
            > 0
        )
    )
    # Prefer mixed case over all-uppercase or all-lowercase, as it is most likely the official spelling.
    is_single_case = (col("spelling") == upper("spelling")) | (
        col("spelling") == col("term")
    )
    candidates = unknown_mentions.groupBy("term").agg(
        F.min(build_struct(is_plain=is_single_case, text=col("spelling")))[
            "text"
        ].alias("proposed_name"),
        count_distinct("posting").alias("posting_count"),
        count_distinct("company").alias("company_count"),
        avg(col("known_tokens").isNotNull().cast("double")).alias(
            "skill_context_share"
        ),
    )
    eligible_candidates = candidates.where(
        (col("posting_count") >= min_postings)
        & (col("company_count") >= min_companies)
        & (col("skill_context_share") >= min_context_share)
    )
    score = col("skill_context_share") * log1p("company_count")
    return _drop_fragments(materialize(eligible_candidates)).withColumn("score", score)


def _drop_fragments(candidates: DataFrame) -> DataFrame:
    """Drop partial names left when a line break or hyphen splits a word from a more frequent candidate."""
    fragments = array(
        regexp_replace("term", r"\A\S+ ?", ""), regexp_replace("term", r" ?\S+\z", "")
    )
    full_name_counts = (
        candidates.withColumn("term", explode(fragments))
        .groupBy("term")
        .agg(F.max("posting_count").alias("whole"))
    )
    is_fragment = col("posting_count") * FRAGMENT_RATIO <= coalesce("whole", lit(0))
    return (
        candidates.join(full_name_counts, "term", "left")
        .where(~is_fragment)
        .drop("whole")
    )
