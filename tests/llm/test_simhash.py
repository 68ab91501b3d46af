"""Test SimHash fingerprints, BK-trees and near-duplicate groups against brute-force pairwise comparison."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from jobmart.llm import bktree, jobs
from jobmart.llm.hamming import find_hamming_edges, build_shard_masks
from jobmart.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    ascii_lower,
    sort_rows,
    generate_text,
    with_clashing_columns,
    split_words,
)
from tests.support import collect_tuples


def reference_simhash(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def groups(nodes, edges):
    """Map each node to its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return components


def group_by_hamming_distance(fingerprints, radius=4):
    pairs = itertools.combinations(set(fingerprints), 2)
    return groups(
        fingerprints,
        [
            (left, right)
            for left, right in pairs
            if ((left ^ right) % 2**64).bit_count() <= radius
        ],
    )


def expected_rows(rows):
    hashed_rows = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    components = group_by_hamming_distance(
        [fingerprint for _, fingerprint in hashed_rows]
    )
    rows_with_id = [
        (doc_id, fingerprint)
        for doc_id, fingerprint in hashed_rows
        if doc_id is not None
    ]
    return [
        (
            doc_id,
            fingerprint,
            min(
                (
                    other_id
                    for other_id, other in rows_with_id
                    if other in components[fingerprint]
                ),
                default=None,
            ),
        )
        for doc_id, fingerprint in hashed_rows
    ]


def make_fingerprint_cluster(rng, count, max_flips):
    """Generate up to `count` distinct fingerprints within Hamming distance `max_flips` of a random center."""
    center = rng.getrandbits(64)
    return list(
        {
            center
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, max_flips)))
            for _ in range(count)
        }
    )


@pytest.mark.parametrize("radius", [0, 4, 9])
def test_bktree_search_finds_all_matches_and_prunes_most_nodes(radius):
    rng = random.Random(radius)
    trees = [
        [5],
        [0, 2**64 - 1],
        make_fingerprint_cluster(rng, 200, 7)
        + [rng.getrandbits(64) for _ in range(1500)],
    ]
    fingerprints = np.array(sum(trees, []), np.uint64)
    bounds = np.cumsum([0, *map(len, trees)])
    tree_ids = np.repeat(range(3), np.diff(bounds))
    visits = bktree.traverse_trees(
        bktree.build(fingerprints, bounds), bounds, fingerprints, tree_ids, radius
    )
    probe, node, distance = map(np.hstack, zip(*visits))
    is_match = (np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius) & (
        tree_ids[:, None] == tree_ids
    )
    assert sorted(zip(probe[distance <= radius], node[distance <= radius])) == list(
        zip(*np.nonzero(is_match))
    )
    assert radius > 4 or len(node) < len(fingerprints) ** 2 / 2


@pytest.mark.parametrize(("count", "shards"), [(10**5, 5), (10**8, 15), (10**11, 70)])
def test_shard_masks_scale_with_corpus_size_without_missing_pairs(count, shards):
    rng = random.Random(1)
    masks = build_shard_masks(count, 4)
    assert len(masks) == shards
    differences = (
        sum(1 << bit for bit in rng.sample(range(64), 4)) for _ in range(3000)
    )
    assert all(
        any(not mask & difference for mask in masks) for difference in differences
    )


def test_splitting_oversized_shards_preserves_connected_components(
    spark, no_broadcasts
):
    rng = random.Random(2)
    fingerprints = (
        np.array(
            make_fingerprint_cluster(rng, 900, 7)
            + make_fingerprint_cluster(rng, 60, 9),
            np.uint64,
        )
        .view(np.int64)
        .tolist()
    )
    edges = collect_tuples(
        find_hamming_edges(
            spark.createDataFrame(pa.table({"fingerprint": fingerprints})),
            len(fingerprints),
            4,
            200,
        )
    )
    assert groups(fingerprints, edges) == group_by_hamming_distance(fingerprints)
    assert len(edges) < 15 * len(fingerprints)


@pytest.fixture(scope="module")
def odd_rows():
    words = split_words(generate_text(1, 900))
    overlapping_rows = [
        (100 - step, " ".join(words[6 * step :][:700])) for step in range(30)
    ]
    long_text = generate_text(2, 200_000)
    short_text = generate_text(3, 80)
    duplicate_rows = [
        (200, long_text),
        (201, long_text.upper()),
        (300, short_text),
        (300, short_text),
        (None, short_text),
        (300, generate_text(4, 80)),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        *overlapping_rows,
        *duplicate_rows,
        (None, generate_text(5, 80)),
        (None, generate_text(6, 80)),
    ]


def test_groups_match_reference_on_edge_cases(spark, odd_rows):
    actual = collect_tuples(
        find_near_duplicate_groups(
            with_clashing_columns(make_documents_df(spark, odd_rows), "fingerprint")
        )
    )
    assert sort_rows(
        (doc_id, fingerprint % 2**64, canonical_id)
        for doc_id, fingerprint, canonical_id in actual
    ) == sort_rows(expected_rows(odd_rows))


def test_deduplication_keeps_one_row_per_group(spark, odd_rows, no_broadcasts):
    docs_df = with_clashing_columns(make_documents_df(spark, odd_rows), "fingerprint")
    deduplicated_df = drop_near_duplicates(docs_df)
    canonical_rows = {
        row
        for row, (doc_id, _, canonical_id) in zip(odd_rows, expected_rows(odd_rows))
        if doc_id == canonical_id
    }
    assert deduplicated_df.columns == docs_df.columns
    assert sort_rows(collect_tuples(deduplicated_df, "doc_id", "text")) == sort_rows(
        canonical_rows
    )


def test_groups_match_reference_on_sample_data(spark, sample_dir, sample_docs):
    expected = expected_rows(
        [(doc_id, doc["text"]) for doc_id, doc in sorted(sample_docs.items())]
    )
    actual = collect_tuples(jobs.group_near_duplicates(spark, sample_dir))
    assert actual == [
        (doc_id, f"{fingerprint:016x}", canonical_id)
        for doc_id, fingerprint, canonical_id in expected
    ]
