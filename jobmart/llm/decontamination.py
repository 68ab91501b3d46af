"""Detect benchmark contamination in training documents by searching a corpus index for benchmark n-grams."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    greatest,
    lit,
    md5,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    unhex,
)

from jobmart.llm.phrase_index import PhraseIndex, extract_terms
from jobmart.llm.tables import DOCUMENT_KEY, join_by_document, with_document_key
from jobmart.operators.skew import SizedTable, null_safe_join, lookup_join
from jobmart.workspace import materialize, scratch_folder

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5


def detect_contamination(
    index: PhraseIndex,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: float = MIN_HIT_PERCENT,
    slop: int = 0,
) -> DataFrame:
    """Return (doc_id, variant, n_words, n_hit, spans, item_ids, contaminated) for every row in `index`.

    Each `benchmark` item (item_id, text) is split into n-grams of `window_words` terms; a shorter item
    forms a single n-gram. A document word is a hit if it lies within a match of any n-gram, and a match
    may contain up to `slop` extra words. `spans` lists the runs of hits as 0-based, end-exclusive word
    positions, and `item_ids` lists the matching items in sorted order. A document is contaminated if
    it has any hits and they cover at least `min_hit_percent` of its words.

    Null and empty texts have no words or n-grams, and long texts are not truncated. Duplicate documents
    each get a result row, while duplicate items count once. An item with a null id produces hits but is
    omitted from `item_ids`. Other columns are ignored. An empty benchmark produces no hits.
    """
    if window_words < 1 or slop < 0:
        raise ValueError(
            "A window needs at least one word, and the slop cannot be negative."
        )
    ngrams = _build_benchmark_ngrams(benchmark, window_words)
    matches = materialize(
        index.search(ngrams.select("phrase_id", "terms").distinct(), slop)
    )

    matched_phrases = matches.select(*DOCUMENT_KEY, "phrase_id").distinct()
    matched_items = lookup_join(
        matched_phrases,
        ngrams.select("phrase_id", "item_id").distinct(),
        ["phrase_id"],
        "inner",
    )
    items_by_doc = matched_items.groupBy(*DOCUMENT_KEY).agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    hits = null_safe_join(
        _merge_hit_spans(matches), items_by_doc, DOCUMENT_KEY, "inner"
    )

    n_hit = coalesce("n_hit", lit(0))
    return join_by_document(index.lengths(), hits, "left").select(
        *DOCUMENT_KEY,
        "n_words",
        n_hit.alias("n_hit"),
        coalesce("spans", array()).alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= min_hit_percent * col("n_words"))).alias(
            "contaminated"
        ),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Return the uncontaminated rows of `docs`, unchanged. `options` are passed to `detect_contamination`."""
    with scratch_folder(docs.sparkSession) as scratch_dir:
        report = detect_contamination(
            PhraseIndex.build(docs, f"{scratch_dir}/postings"), benchmark, **options
        )
        contaminated_keys = SizedTable.of(
            report.where("contaminated").select(*DOCUMENT_KEY).distinct()
        )
    return join_by_document(
        with_document_key(docs), contaminated_keys, "left_anti"
    ).select("row.*")


def _build_benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return (item_id, terms, phrase_id) for each n-gram of each item. Identical n-grams share a `phrase_id`."""
    items = benchmark.select(
        "item_id", extract_terms(col("text")).alias("words")
    ).where(size("words") > 0)
    starts = sequence(lit(1), greatest(size("words") - ngram_size + 1, lit(1)))
    terms = explode(
        transform(starts, lambda start: F.slice("words", start, ngram_size))
    )
    ngrams = items.select("item_id", terms.alias("terms"))
    return ngrams.withColumn("phrase_id", unhex(md5(array_join("terms", " "))))


def _merge_hit_spans(matches: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent matches, returning (doc_id, variant, n_hit, spans)."""
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = matches.withColumn("opens", col("start") > prev_max_end)
    runs = flagged.withColumn("run", count_if("opens").over(doc_window)).groupBy(
        *DOCUMENT_KEY, "run"
    )
    spans = runs.agg(F.min("start").alias("start"), F.max("end").alias("end"))
    sorted_spans = sort_array(collect_list(struct("start", "end")))
    return spans.groupBy(*DOCUMENT_KEY).agg(
        F.sum(col("end") - col("start")).alias("n_hit"), sorted_spans.alias("spans")
    )
