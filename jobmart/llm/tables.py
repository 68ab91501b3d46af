"""Corpus table schemas and the join key used to match results back to their documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, xxhash64

from jobmart.operators.skew import SizedTable, null_safe_join

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
}

DOCUMENT_KEY = ("doc_id", "variant")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which is expected to have at least the columns in `CORPUS_SCHEMAS`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def with_document_key(docs: DataFrame) -> DataFrame:
    """Return (doc_id, variant, text, row), with all input columns nested in `row` to avoid name collisions.

    `variant` distinguishes different texts that share an id. If all ids are unique it is a
    constant, which takes negligible space in shuffles and files.
    """
    has_duplicate_ids = not docs.groupBy("doc_id").count().where("count > 1").isEmpty()
    variant = xxhash64("text") if has_duplicate_ids else lit(0).cast("bigint")
    return docs.select(
        col("doc_id").cast("bigint"),
        variant.alias("variant"),
        "text",
        struct("*").alias("row"),
    )


def join_by_document(
    df: DataFrame, lookup_table: DataFrame | SizedTable, how: str
) -> DataFrame:
    """Join to a lookup table with one row per `DOCUMENT_KEY`, broadcasting it if it is small enough."""
    sized_table = (
        lookup_table
        if isinstance(lookup_table, SizedTable)
        else SizedTable.of(lookup_table)
    )
    return null_safe_join(df, sized_table.broadcast_if_small(), DOCUMENT_KEY, how)
