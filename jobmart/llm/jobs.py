"""Jobs that run each corpus operator on a directory of tables and return one row per document or page."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from jobmart.llm import pieces
from jobmart.llm.articles import extract_articles
from jobmart.llm.decontamination import detect_contamination
from jobmart.llm.language import LanguageModel
from jobmart.llm.phrase_index import PhraseIndex
from jobmart.llm.quality import Thresholds
from jobmart.llm.sampling import in_fold
from jobmart.llm.sharding import assign_shards, shard_for_key
from jobmart.llm.simhash import find_near_duplicate_groups
from jobmart.llm.substrings import deduplicate_substrings
from jobmart.llm.tables import read_corpus_table
from jobmart.llm.token_files import read_token_files, write_token_files
from jobmart.llm.toxicity import ToxicityModel
from jobmart.llm.vocabularies import vocabulary_path
from jobmart.workspace import resolve_output_folder, spread

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_PAIR_TOKENIZER = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Assign documents to equally weighted shards by id, and report each assignment if one shard were added.

    `size` is the record size in bytes: the UTF-8 text plus a 16-byte header.
    """
    text = coalesce("text", lit(""))
    records = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("bigint") + 16).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("key").alias("law"),
    )
    return assign_shards(records, [1] * shards).withColumn(
        "grown_shard", shard_for_key(col("doc_id"), [1] * (shards + 1))
    )


def segment_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document with a SentencePiece model, including its four best segmentations."""
    model_path = vocabulary_path(PIECE_MODEL, tokenizer_dir)
    return (
        pieces.encode(_read_documents(spark, data_dir), model_path)
        .drop("text")
        .withColumn("n_pieces", size("ids"))
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a third of them from training."""
    held_out = in_fold(3, 1)
    model = LanguageModel.fit(
        read_corpus_table(spark, data_dir, "documents").where(~held_out)
    )
    return model.identify(
        _read_documents(spark, data_dir).withColumn("held_out", held_out)
    ).drop("text")


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and flag documents to keep, using per-language thresholds calibrated on the labels."""
    docs = _read_documents(spark, data_dir, "lang")
    evaluated = Thresholds.calibrate(
        docs, read_corpus_table(spark, data_dir, "labels")
    ).judge(docs)
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return evaluated.select(
        "doc_id", *metric_cols, "base_failed", "kept", "failed_rules"
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def find_contamination(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index the documents and count the words in each that are covered by 13-gram matches with benchmark items."""
    index = PhraseIndex.build(
        read_corpus_table(spark, data_dir, "documents"), output_dir
    )
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    return detect_contamination(
        index, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size(item_ids).cast("bigint").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document, and hash the remaining words."""
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"[\x09-\x0D ]{2,}|[\x09-\x0D]", " ")
    )
    deduplicated = deduplicate_substrings(_read_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from every web page."""
    pages = spread(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return (
        extract_articles(pages)
        .drop("html")
        .withColumn("n_chars", length("text").cast("bigint"))
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and locate its offending sentences, holding out a fifth of the labels."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(5, 0)
    model = ToxicityModel.fit(
        docs, read_corpus_table(spark, data_dir, "labels").where(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "offending"
    )


def store_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents as token ids to seekable Zstandard files, then read back and summarize each document."""
    token_dir = resolve_output_folder(spark, output_dir, "tokens")
    tokenizer_path = vocabulary_path(BYTE_PAIR_TOKENIZER, tokenizer_dir)
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"),
        token_dir,
        tokenizer_path,
        EOS_TOKEN_ID,
    )
    tokenized_docs = read_token_files(spark, token_dir)
    return tokenized_docs.select(
        "doc_id", "start", size("ids").cast("bigint").alias("n_tokens"), "ids_crc32"
    )


JOBS = (
    extract_page_texts,
    identify_languages,
    judge_quality,
    score_toxicity,
    group_near_duplicates,
    remove_repeated_passages,
    find_contamination,
    segment_documents,
    store_token_ids,
    shard_documents,
)


def _read_documents(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return spread(
        read_corpus_table(spark, data_dir, "documents").select(
            "doc_id", "text", *extra_cols
        )
    )
