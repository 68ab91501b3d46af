"""Near-duplicate detection with Charikar's SimHash: similar texts get fingerprints that differ in few bits."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, struct
from xxhash import xxh64_intdigest

from jobmart.llm.arrays import Words, lengths_to_offsets, parent_indices, concat_ranges
from jobmart.llm.batches import Columns, with_computed_columns
from jobmart.llm.hamming import MAX_TREE_NODES, find_hamming_edges
from jobmart.llm.tables import DOCUMENT_KEY, join_by_document, with_document_key
from jobmart.operators.graphs import connected_components
from jobmart.operators.skew import SizedTable, lookup_join, top_per_key
from jobmart.workspace import materialize, materialize_and_measure

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a 64-bit SimHash `fingerprint` column computed from the full `text`.

    Text is split on ASCII whitespace, and only A-Z are lowercased. Each shingle of `shingle_words`
    consecutive words is joined with spaces and hashed with XXH64. A fingerprint bit is set if it is set
    in more than half of the hashes, so ties give 0. A shorter text forms a single shingle. Null text
    and text without words have fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")
    return with_computed_columns(
        docs,
        "text",
        partial(_compute_fingerprints, shingle_words),
        "fingerprint bigint",
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_tree_nodes: int = MAX_TREE_NODES,
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for each row of `docs`. Extra input columns are ignored.

    Fingerprints within Hamming distance `max_distance` are connected, and `component_id` is the smallest
    id in the connected component. `max_tree_nodes` limits the work per task without affecting the result.

    Null and empty texts have fingerprint 0, which is matched like any other. Duplicate rows each get an
    output row. Null ids are included, but `component_id` is null only if the group has no other id.
    Empty input produces empty output.
    """
    members_df = _with_canonical_keys(
        with_document_key(docs), shingle_words, max_distance, max_tree_nodes
    )
    return members_df.select(
        "doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unmodified row, with the smallest id, per group from `find_near_duplicate_groups`."""
    keyed_df = with_document_key(docs)
    members_df = _with_canonical_keys(
        keyed_df, shingle_words, max_distance, MAX_TREE_NODES
    )
    counts_df = members_df.groupBy(
        *DOCUMENT_KEY, (col("leader") == col("own")).alias("leads")
    ).count()
    duplicates = SizedTable.of(
        counts_df.where("NOT leads OR count > 1").drop("count"),
        leaders_repeat=F.max("leads"),
    )
    deduplicated_df = join_by_document(keyed_df, duplicates, "left_anti").select(
        "row.*"
    )
    if duplicates.metrics["leaders_repeat"]:
        canonical_copies_df = join_by_document(
            keyed_df, duplicates.where("leads"), "left_semi"
        )
        deduplicated_df = deduplicated_df.union(
            top_per_key(
                canonical_copies_df,
                DOCUMENT_KEY,
                [col("row").cast("string")],
                1,
                "copy",
            ).select("row.*")
        )
    return deduplicated_df


def _with_canonical_keys(
    keyed_df: DataFrame, shingle_words: int, max_distance: int, max_tree_nodes: int
) -> DataFrame:
    """Return (doc_id, variant, fingerprint, own, leader) for each row.

    `own` is the row's sort key, and `leader` is the canonical (smallest) key in its group. Fingerprints
    are deduplicated before the search, so exact duplicates add no search cost.
    """
    fingerprints_df = materialize(
        with_fingerprints(keyed_df.drop("row"), shingle_words).drop("text")
    )
    fingerprints_df = fingerprints_df.withColumn(
        "own", struct(isnull("doc_id").alias("unnamed"), *DOCUMENT_KEY)
    )
    aggregated_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min("own").alias("first"), count("*").alias("copies")
    )
    distinct_df, metrics = materialize_and_measure(aggregated_df, count=count("*"))

    components_df = connected_components(
        find_hamming_edges(distinct_df, metrics["count"], max_distance, max_tree_nodes)
    )
    labelled_df = distinct_df.join(
        components_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    groups_df = labelled_df.where("copies > 1 OR label IS NOT NULL").withColumn(
        "label", coalesce("label", "fingerprint")
    )
    groups_df = materialize(groups_df)
    canonical_keys_df = lookup_join(
        groups_df,
        groups_df.groupBy("label").agg(F.min("first").alias("leader")),
        ["label"],
    )
    members_df = lookup_join(
        fingerprints_df,
        canonical_keys_df.select("fingerprint", "leader"),
        ["fingerprint"],
    )
    return members_df.withColumn("leader", coalesce("leader", "own"))


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> Columns:
    words = Words.of(texts)
    data = words.data.copy()
    keep_mask = words.in_word.copy()
    data[words.ends], keep_mask[words.ends] = ord(" "), True
    normalized = data[keep_mask].tobytes().lower()
    offsets = lengths_to_offsets(words.ends - words.starts + 1)

    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    text_idx = parent_indices(lengths_to_offsets(shingle_counts))
    first_word_idx = concat_ranges(words.bounds[:-1], shingle_counts)
    starts = offsets[first_word_idx]
    ends = (
        offsets[np.minimum(first_word_idx + shingle_words, words.bounds[text_idx + 1])]
        - 1
    )
    hashes = [
        xxh64_intdigest(normalized[start:end], HASH_SEED)
        for start, end in zip(starts.tolist(), ends.tolist())
    ]

    # Building a histogram per hash byte first is much cheaper than summing 64 bits for every shingle.
    hash_bytes = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8).T
    histograms = (
        np.bincount(256 * text_idx + byte, minlength=256 * len(texts)).reshape(-1, 256)
        for byte in hash_bytes
    )
    bit_counts = np.hstack([histogram @ _BYTE_TO_BITS for histogram in histograms])
    return {
        "fingerprint": np.packbits(
            2 * bit_counts > shingle_counts[:, None], bitorder="little"
        ).view("<i8")
    }
