"""Remove long substrings that also occur in an earlier document, using difference-cover anchors.

A difference cover modulo a period is a set of residues whose differences take every value
(Burkhardt and Kärkkäinen). Wherever two copies of a passage start, both reach a residue of the cover
at some common offset smaller than the period. Only the windows at those positions (about a fifth of
the total) are therefore hashed and shuffled as anchors, and every long match still shares an anchor.

Each shared anchor is then extended in both directions to every full-length window that contains it.
These windows are grouped by a 128-bit hash instead of compared pairwise, so the row count is linear in
the number of copies, and the earliest document is correct even when matches of different lengths overlap.
"""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    lit,
    sort_array,
    struct,
)
from xxhash import xxh3_128_digest

from jobmart.llm.arrays import (
    Words,
    lengths_to_offsets,
    unflatten,
    parent_indices,
    concat_ranges,
)
from jobmart.llm.batches import Columns, map_blocks, with_computed_columns
from jobmart.llm.tables import DOCUMENT_KEY, join_by_document, with_document_key
from jobmart.operators.skew import SizedTable, null_safe_join

MIN_WORDS = 50

TRIMMED_COLUMNS = ("text", "n_words", "n_removed", "removed")

_OCCURRENCE_SCHEMA = "doc_id bigint, variant bigint, position int, settled boolean"

# Odd bases of the two polynomial hashes (modulo 2^64), one for each half of the 128-bit word hashes.
_HASH_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)


@dataclass(frozen=True)
class DifferenceCover:
    """A set of residues whose pairwise differences cover every value modulo `period`."""

    period: int = 31
    residues: Sequence[int] = (0, 1, 3, 8, 12, 18)

    def __post_init__(self) -> None:
        differences = {
            (a - b) % self.period for a, b in itertools.product(self.residues, repeat=2)
        }
        if len(differences) != self.period:
            raise ValueError(
                f"{self.residues} is no difference cover modulo {self.period}."
            )

    def holds(self, positions: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the positions that are in the cover, modulo `period`."""
        return np.isin(np.arange(self.period), np.mod(self.residues, self.period))[
            positions % self.period
        ]


def deduplicate_substrings(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    cover: DifferenceCover = DifferenceCover(),
) -> DataFrame:
    """Return `docs` with `TRIMMED_COLUMNS`, removing passages from `text` that occur in an earlier document.

    Text is split on ASCII whitespace, and words are compared without normalization. A word is removed
    if it is part of `min_words` consecutive words that also occur in the input text of a document with a
    smaller `doc_id`. `removed` lists the removed spans as 0-based, end-exclusive word positions.
    Whitespace following a removed word is also removed; the rest of the text is unchanged.

    Null text stays null and, like empty text, has no words. Long texts are not truncated. Matches within
    a text or between rows with the same id are ignored. Null ids have no ordering, so nothing is removed
    from those rows. Empty input produces empty output.
    """
    if min_words < cover.period:
        raise ValueError(
            "The period of the cover cannot exceed the length of the passages to find."
        )
    keyed_df = with_document_key(docs).withColumn(
        "row", col("row").withField("text", lit(""))
    )

    non_null_id_df = keyed_df.drop("row").dropna(subset="doc_id")
    anchors_df = map_blocks(
        non_null_id_df,
        "text",
        partial(_hash_anchor_windows, min_words, cover),
        f"hash bigint, {_OCCURRENCE_SCHEMA}",
    )
    by_hash = Window.partitionBy("hash")
    shared_anchors = SizedTable.of(
        _collect_matching_runs(
            anchors_df,
            F.min("doc_id").over(by_hash) < F.max("doc_id").over(by_hash),
            cover.period,
        )
    )

    extend_fn = partial(_extend_anchors, min_words, cover)
    schema = f"hash bigint, check bigint, {_OCCURRENCE_SCHEMA}"
    windows_df = map_blocks(
        join_by_document(keyed_df, shared_anchors, "inner"), "text", extend_fn, schema
    )
    is_duplicate = F.min("doc_id").over(Window.partitionBy("hash", "check")) < col(
        "doc_id"
    )
    duplicate_runs_df = _collect_matching_runs(windows_df, is_duplicate, min_words)

    # If the texts must be shuffled, keep both joins in one query so that they reuse the same shuffle.
    if shared_anchors.is_small:
        duplicate_runs_df = SizedTable.of(duplicate_runs_df).broadcast_if_small()
    annotated_df = null_safe_join(
        keyed_df, duplicate_runs_df, DOCUMENT_KEY, "left"
    ).withColumn("removed", coalesce("runs", array()))
    trimmed_df = with_computed_columns(
        annotated_df,
        struct("text", "removed"),
        _remove_spans,
        "text string, n_words bigint, n_removed bigint",
    )
    row = reduce(
        lambda acc, name: acc.withField(name, col(name)), TRIMMED_COLUMNS, col("row")
    )
    return trimmed_df.select(row.alias("row")).select("row.*")


def _collect_matching_runs(
    occurrences_df: DataFrame, condition: Column, length: int
) -> DataFrame:
    """Merge matching occurrences into contiguous runs and return (doc_id, variant, runs).

    An occurrence spans `length` positions, and matches if it is marked `settled` or satisfies `condition`.
    """
    matches_df = occurrences_df.withColumn("holds", condition).where("settled OR holds")
    positions_df = matches_df.groupBy(*DOCUMENT_KEY).agg(
        sort_array(collect_set("position")).alias("places")
    )
    first_positions_expr = f"filter(places, (place, n) -> coalesce(place - get(places, n - 1) > {length}, true))"
    last_positions_expr = f"filter(places, (place, n) -> coalesce(get(places, n + 1) - place > {length}, true))"
    runs_expr = f"zip_with({first_positions_expr}, {last_positions_expr}, (first, last) -> struct(first AS start, last + {length} AS end)) AS runs"
    return positions_df.selectExpr(*DOCUMENT_KEY, runs_expr)


def _hash_anchor_windows(
    min_words: int, cover: DifferenceCover, docs: pa.RecordBatch
) -> Columns:
    """Hash the windows at the cover's positions, sized so that the first aligned window always fits in a match."""
    words = Words.of(docs["text"])
    length = min_words - cover.period + 1
    counts = np.where(words.counts >= min_words, words.counts - length + 1, 0)
    starts = concat_ranges(words.bounds[:-1], counts)[
        cover.holds(concat_ranges(np.zeros_like(counts), counts))
    ]
    return _build_occurrences(
        docs,
        words,
        starts,
        _hash_windows(words, starts, length, ["hash"]),
        settle_first=True,
    )


def _extend_anchors(
    min_words: int, cover: DifferenceCover, docs: pa.RecordBatch
) -> Columns:
    """Hash the full-length windows that contain a shared anchor, i.e. start less than one period before it."""
    words = Words.of(docs["text"])
    run_bounds, *endpoints = _runs(docs["runs"])
    text_idx = parent_indices(run_bounds)
    low, high = (
        np.clip(
            endpoint - (cover.period - 1), 0, words.counts[text_idx] - min_words + 1
        )
        for endpoint in endpoints
    )
    starts = concat_ranges(words.bounds[text_idx] + low, high - low)
    hashes = _hash_windows(words, starts, min_words, ["hash", "check"])
    return _build_occurrences(docs, words, starts, hashes, settle_first=False)


def _hash_windows(
    words: Words, starts: np.ndarray, length: int, names: Sequence[str]
) -> dict[str, np.ndarray]:
    """Compute one independent 64-bit rolling hash per name for the windows at `starts`, using prefix sums."""
    halves = (
        np.frombuffer(
            b"".join(map(xxh3_128_digest, words.data.tobytes().split())), "<u8"
        )
        .reshape(-1, 2)
        .T
    )
    hashes = {}
    for name, half, base in zip(names, halves, _HASH_BASES):
        powers, inverses = (
            np.cumprod(np.full_like(half, factor))
            for factor in (base, pow(base, -1, 2**64))
        )
        prefix_sums = np.cumulative_sum(half * powers, include_initial=True)
        hashes[name] = (
            (prefix_sums[starts + length] - prefix_sums[starts]) * inverses[starts]
        ).view(np.int64)
    return hashes


def _build_occurrences(
    docs: pa.RecordBatch,
    words: Words,
    starts: np.ndarray,
    hashes: dict[str, np.ndarray],
    settle_first: bool,
) -> Columns:
    """Build one row per hashed window, marking matches found within the block as `settled`.

    Only the block's earliest document containing a window is shuffled by the window's hash. The others
    are already resolved and use their document id as the shuffle key, so very common passages do not
    cause partition skew.
    """
    text_idx = parent_indices(words.bounds)[starts]
    doc_ids = docs["doc_id"].to_numpy()[text_idx]
    order = np.argsort(hashes["hash"])
    is_group_start = np.ones(len(order), bool)
    is_group_start[1:] = np.any(
        [np.diff(column[order]) != 0 for column in hashes.values()], axis=0
    )
    group_idx = np.empty_like(order)
    group_idx[order] = np.cumsum(is_group_start) - 1
    min_ids, max_ids = (
        ufunc.reduceat(doc_ids[order], np.flatnonzero(is_group_start))[group_idx]
        for ufunc in (np.minimum, np.maximum)
    )
    return {
        **{
            name: np.where(doc_ids == min_ids, column, doc_ids)
            for name, column in hashes.items()
        },
        "doc_id": doc_ids,
        "variant": docs["variant"].to_numpy()[text_idx],
        "position": (starts - words.bounds[text_idx]).astype(np.int32),
        "settled": min_ids < (max_ids if settle_first else doc_ids),
    }


def _remove_spans(docs: pa.StructArray) -> Columns:
    texts = docs.field("text")
    words = Words.of(texts)
    run_bounds, start, end = _runs(docs.field("removed"))
    text_idx = parent_indices(run_bounds)
    text_ends = words.text_bounds[1:] - 1
    span_starts = words.starts[words.bounds[text_idx] + start]
    span_lengths = (
        np.minimum(
            np.append(words.starts, len(words.data))[words.bounds[text_idx] + end],
            text_ends[text_idx],
        )
        - span_starts
    )

    keep_mask = np.ones(len(words.data), bool)
    keep_mask[text_ends] = keep_mask[concat_ranges(span_starts, span_lengths)] = False
    trimmed = unflatten(
        words.data[keep_mask],
        words.text_bounds
        - np.arange(len(texts) + 1)
        - lengths_to_offsets(span_lengths)[run_bounds],
    )
    return {
        "text": pc.if_else(texts.is_valid(), trimmed.view(pa.string()), None),
        "n_words": words.counts,
        "n_removed": np.diff(lengths_to_offsets(end - start)[run_bounds]),
    }


def _runs(run_lists: pa.ListArray) -> tuple[np.ndarray, ...]:
    """Flatten the per-text lists of runs into (bounds, start, end) arrays."""
    return lengths_to_offsets(run_lists.value_lengths().to_numpy()), *(
        endpoint.to_numpy() for endpoint in run_lists.flatten().flatten()
    )
