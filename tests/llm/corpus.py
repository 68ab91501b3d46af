"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "12 34",
    "a  b\n\n\nc \n d\r\n",
    " no break  here",
    "İstanbul ÉÈ ǅ ß",
    "日本語のテキスト。😀",
    "lower▁block <|endoftext|>  <s>",
    "it's 'll \x00\x1f\x7f \x85 end ",
]

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "row",
    "variant",
    "key",
    "order",
    "range",
    "rank",
    "offset",
    "count",
    "level",
    "levels",
    "stratum",
    "original",
    "label",
    "own",
    "leader",
    "hash",
    "position",
    "positions",
    "term",
    "weight",
    "a.b",
)


def generate_text(seed, num_words, vocabulary=5000):
    """Generate random lowercase pseudo-words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        str(rng.randrange(vocabulary) + 10_000).translate(_DIGITS_TO_LETTERS)
        for _ in range(num_words)
    )


def make_documents_df(spark, rows, partitions=3):
    """Build a repartitioned DataFrame from (doc_id, text) or (doc_id, text, lang) tuples."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    return spark.createDataFrame(table).repartition(partitions)


def with_clashing_columns(docs_df, *output_columns):
    """Add a column with the sentinel value 'mine' for each internal column name and each of `output_columns`."""
    return docs_df.selectExpr(
        "*",
        *(f"'mine' AS `{name}`" for name in (*INTERNAL_COLUMN_NAMES, *output_columns)),
    )


def preserves_clashing_columns(rows):
    """Return whether every internal column name still holds the sentinel set by `with_clashing_columns`."""
    return all(row[name] == "mine" for row in rows for name in INTERNAL_COLUMN_NAMES)


def split_words(text):
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    """Lowercase only the ASCII letters in the text."""
    return (text or "").encode().lower().decode()


def sort_rows(rows):
    return sorted(rows, key=repr)


_DIGITS_TO_LETTERS = str.maketrans("0123456789", "aeioukmnst")
