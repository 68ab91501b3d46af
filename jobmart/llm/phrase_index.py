"""Positional inverted index with exact phrase and proximity search, implemented entirely in Spark SQL."""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_remove,
    asc_nulls_first,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from jobmart.llm.tables import DOCUMENT_KEY, join_by_document, with_document_key
from jobmart.operators.skew import SizedTable, null_safe_join, lookup_join
from jobmart.workspace import materialize, resolve_output_folder

POSTINGS_SCHEMA = "term bigint, doc_id bigint, variant bigint, position int"

# Listing the characters individually compiles to a table lookup, which is much faster than character ranges.
_SEPARATORS = "[{}]+".format(
    "".join(rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum())
)

# Sentinel appended to every document. It never occurs as a real word, and its position is the word count.
_END_MARKER = ""

_CANDIDATE_KEY = ["phrase_id", *DOCUMENT_KEY, "start"]


def extract_terms(text: Column) -> Column:
    """Tokenize text into runs of ASCII letters, digits and non-ASCII characters, lowercasing only A-Z."""
    return transform(_words(text), _ascii_lower)


@dataclass(frozen=True)
class PhraseIndex:
    """Stored postings (`POSTINGS_SCHEMA`), with one row per term occurrence and its 0-based word position.

    Terms are stored as 64-bit hashes so that sorts, scans and joins never process strings.
    """

    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str | None = None) -> "PhraseIndex":
        """Index every word of `docs` (doc_id, text) into a new folder, by default under the shared folder.

        The index is sharded by document: each task writes the posting lists for the documents it
        reads. This avoids a shuffle and spreads the longest posting lists across all files.
        """
        folder = resolve_output_folder(docs.sparkSession, path, "postings")
        words = posexplode(array_append(_words(col("text")), _END_MARKER)).alias(
            "position", "word"
        )
        occurrences = with_document_key(docs).select(*DOCUMENT_KEY, words)
        postings = occurrences.select(
            xxhash64(_ascii_lower(col("word"))).alias("term"), *DOCUMENT_KEY, "position"
        )
        # A single numeric sort key uses radix sort, which is stable and keeps each posting list in text order.
        postings.sortWithinPartitions("term").write.parquet(folder)
        return cls.open(docs.sparkSession, folder)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PhraseIndex":
        """Load a previously built index from `path`."""
        return cls(spark.read.schema(POSTINGS_SCHEMA).parquet(path))

    def lengths(self) -> DataFrame:
        """Return (doc_id, variant, n_words) for every indexed row."""
        end_markers = self.postings.where(col("term") == xxhash64(lit(_END_MARKER)))
        return end_markers.select(
            *DOCUMENT_KEY, col("position").cast("bigint").alias("n_words")
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Return (phrase_id, doc_id, variant, start, end) for every match of `phrases` (unique phrase_id, terms).

        A match contains the terms in order, with at most `slop` intervening words in total. Each start
        position is returned once, with its earliest end (exclusive). Candidate starts are a term's
        positions minus its offset in the phrase. The posting lists of the two rarest terms are
        intersected first, and the other terms are checked only in the remaining documents.
        A phrase with no terms matches nothing.
        """
        exploded_terms = posexplode(
            transform("terms", lambda term: xxhash64(term))
        ).alias("offset", "term")
        phrase_terms = materialize(
            phrases.select("phrase_id", size("terms").alias("length"), exploded_terms)
        )
        # Size the distinct terms separately: they can still be broadcast when the phrases are far too large.
        query_postings = lookup_join(
            self.postings, phrase_terms.select("term").distinct(), ["term"], "left_semi"
        )
        ranked_terms = _rank_terms_by_rarity(phrase_terms, query_postings)
        rare_terms = ranked_terms.rows.where("rarity <= 2").select("term").distinct()
        postings = materialize(
            lookup_join(self.postings, rare_terms, ["term"], "left_semi")
        )

        rarest = ranked_terms.where("rarity = 1")
        second_rarest = ranked_terms.where("rarity = least(2, length)")
        exact_start = col("position") - col("offset")
        start = explode(sequence(exact_start - slop, exact_start))
        candidates = (
            lookup_join(postings, rarest, ["term"], "inner")
            .withColumn("start", start)
            .select(*_CANDIDATE_KEY)
        )
        candidates = materialize(
            _intersect_postings(candidates, second_rarest, postings, slop)
            .select(*_CANDIDATE_KEY)
            .distinct()
        )

        postings = join_by_document(
            query_postings, candidates.select(*DOCUMENT_KEY).distinct(), "left_semi"
        )
        hits = sort_array(collect_set(struct("offset", "shift")))
        grouped_hits = _intersect_postings(
            candidates, ranked_terms, postings, slop
        ).groupBy(*_CANDIDATE_KEY, "length")
        matches = grouped_hits.agg(_match_ordered_terms(hits).alias("run")).where(
            "run.terms = length"
        )
        return matches.select(
            *_CANDIDATE_KEY, expr("start + length + run.shift").alias("end")
        )


def _rank_terms_by_rarity(terms: DataFrame, postings: DataFrame) -> SizedTable:
    """Add a `rarity` rank within each phrase, where 1 is the term with the shortest posting list."""
    terms_with_counts = lookup_join(terms, postings.groupBy("term").count(), ["term"])
    rarity = row_number().over(
        Window.partitionBy("phrase_id").orderBy(asc_nulls_first("count"), "offset")
    )
    return SizedTable.of(terms_with_counts.withColumn("rarity", rarity).drop("count"))


def _intersect_postings(
    candidates: DataFrame, terms: SizedTable, postings: DataFrame, slop: int
) -> DataFrame:
    """Join candidates to the `terms` that have a posting at start + offset + shift, for shifts up to `slop`."""
    expected = lookup_join(candidates, terms, ["phrase_id"], "inner")
    expected = expected.withColumn("shift", explode(sequence(lit(0), lit(slop)))).where(
        "offset > 0 OR shift = 0"
    )
    expected = expected.withColumn("position", expr("start + offset + shift"))
    return null_safe_join(
        expected, postings, [*DOCUMENT_KEY, "position", "term"], "left_semi"
    )


def _match_ordered_terms(hits: Column) -> Column:
    """Reduce sorted (offset, shift) pairs to the number of `terms` matched in order and the last `shift`."""

    def extend_match(acc: Column, hit: Column) -> Column:
        is_next_term = (hit["offset"] == acc["terms"]) & (hit["shift"] >= acc["shift"])
        extended = struct(
            (acc["terms"] + 1).alias("terms"), hit["shift"].alias("shift")
        )
        return when(is_next_term, extended).otherwise(acc)

    return aggregate(
        hits, struct(lit(0).alias("terms"), lit(0).alias("shift")), extend_match
    )


def _words(text: Column) -> Column:
    return array_remove(split(coalesce(text, lit("")), _SEPARATORS), "")


def _ascii_lower(word: Column) -> Column:
    """Lowercase only A-Z. `lower` is much faster but also changes other letters, so only ASCII words use it."""
    is_ascii = octet_length(word) == length(word)
    return when(is_ascii, lower(word)).otherwise(
        translate(word, ascii_uppercase, ascii_lowercase)
    )
