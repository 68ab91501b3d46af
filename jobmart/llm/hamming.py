"""Link 64-bit fingerprints within a small Hamming distance, using one BK-tree per shard.

A single global tree would prune poorly, since unrelated fingerprints are all about 32 bits apart.
Instead, the bits are split into more than `radius` blocks. Two fingerprints within the radius differ
in at most `radius` blocks, so they share a shard keyed on blocks where they match (Manku et al.).
No links are missed, and each probe only has to search the trees of its own shards.
"""

import itertools
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_set,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    transform,
)

from jobmart.llm import bktree
from jobmart.llm.arrays import (
    as_bytes,
    lengths_to_offsets,
    unflatten,
    flatten,
    parent_indices,
)
from jobmart.llm.batches import Columns, map_blocks, with_computed_columns
from jobmart.operators.skew import SizedTable, lookup_join
from jobmart.workspace import (
    materialize,
    materialize_as_table,
    scratch_folder,
    get_shuffle_partitions,
)

MAX_TREE_NODES = 4096
PROBES_PER_BLOCK = 256

# Use the fewest blocks that keep the expected shard size within this target for unrelated fingerprints.
_TARGET_TREE_NODES = 128

# A shard holds the fingerprints where `fingerprint & mask == prefix`.
_SHARD_KEY = ["mask", "prefix"]


def find_hamming_edges(
    fingerprints: DataFrame,
    count: int,
    radius: int,
    max_tree_nodes: int = MAX_TREE_NODES,
) -> DataFrame:
    """Return edges (a, b) that give the same connected components as all pairs within `radius`.

    `count` is the number of distinct `fingerprint` values. Trees are built on the executors, then
    broadcast if small enough, or otherwise shuffle-joined to the probes on the shard key. A large
    tree's probes are split across tasks. Each task reduces its matches to a spanning forest, so a
    cluster of near duplicates never emits all of its pairs.
    """
    if not 0 <= radius < 16:
        raise ValueError("The radius must be between 0 and 15 bits.")
    with scratch_folder(fingerprints.sparkSession) as scratch_dir:
        members = _shard_fingerprints(
            fingerprints, count, radius, max_tree_nodes, scratch_dir
        )
        shards = members.groupBy(*_SHARD_KEY).agg(
            sort_array(collect_set("fingerprint")).alias("members")
        )
        indexed_shards = materialize(
            with_computed_columns(
                shards.where("size(members) > 1"),
                "members",
                _build_trees,
                "tree binary",
            )
        )
    trees = SizedTable.of(indexed_shards.drop("members"))

    batch_starts = sequence(lit(1), size("members"), lit(PROBES_PER_BLOCK))
    probe_batches = posexplode(
        transform(
            batch_starts, lambda start: F.slice("members", start, PROBES_PER_BLOCK)
        )
    )
    probes = indexed_shards.select(
        *_SHARD_KEY, probe_batches.alias("portion", "probes")
    )
    if trees.is_small:
        probes = probes.repartition(
            get_shuffle_partitions(fingerprints.sparkSession), *_SHARD_KEY, "portion"
        )
    searches = probes.join(trees.broadcast_if_small(), _SHARD_KEY).select(
        "tree", "probes"
    )
    return map_blocks(
        searches, "tree", partial(_search_trees, radius), "a bigint, b bigint"
    )


def build_shard_masks(count: int, radius: int) -> list[int]:
    """Return signed 64-bit masks such that any two fingerprints within `radius` match under at least one."""
    num_blocks = radius + 1
    while count > _TARGET_TREE_NODES * 2 ** (64 * (num_blocks - radius) / num_blocks):
        num_blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    return [
        (sum(subset) + 2**63) % 2**64 - 2**63
        for subset in itertools.combinations(block_masks, num_blocks - radius)
    ]


def _shard_fingerprints(
    fingerprints: DataFrame, count: int, radius: int, max_nodes: int, scratch_dir: str
) -> DataFrame:
    """Assign fingerprints to shards, returning (mask, prefix, fingerprint).

    Shards larger than `max_nodes` are split recursively on blocks of the bits that vary among their
    members, as long as more than `radius` bits vary.
    """
    split_masks_expr = f"""
        transform(sequence(0, {radius}), block -> aggregate(
            filter(filter(sequence(0, 63), bit -> getbit(varying, bit) = 1), (bit, n) -> n % {radius + 1} = block),
            mask, (wider, bit) -> wider | shiftleft(1L, bit))) AS masks
    """

    def assign_to_shards(df: DataFrame) -> DataFrame:
        exploded = df.select(explode("masks").alias("mask"), "fingerprint")
        return exploded.selectExpr(
            "mask", "fingerprint & mask AS prefix", "fingerprint"
        )

    masks = ", ".join(f"{mask}L" for mask in build_shard_masks(count, radius))
    members = assign_to_shards(
        fingerprints.selectExpr("fingerprint", f"array({masks}) AS masks")
    )
    finalized = []
    for depth in itertools.count():
        varying_bits = expr("bit_or(fingerprint) ^ bit_and(fingerprint)").alias(
            "varying"
        )
        shard_stats = members.groupBy(*_SHARD_KEY).agg(
            F.count("*").alias("size"), varying_bits
        )
        oversized = shard_stats.where(
            (col("size") > max_nodes) & (bit_count("varying") > radius)
        )
        shards_to_split = SizedTable.of(
            oversized.selectExpr(*_SHARD_KEY, split_masks_expr)
        )
        if shards_to_split.is_empty:
            return reduce(DataFrame.union, finalized, members)
        finalized.append(lookup_join(members, shards_to_split, _SHARD_KEY, "left_anti"))
        resharded = assign_to_shards(
            lookup_join(members, shards_to_split, _SHARD_KEY, "inner")
        ).distinct()
        members = materialize_as_table(resharded, f"{scratch_dir}/{depth}")


def _build_trees(members: pa.ListArray) -> Columns:
    values, offsets = _flatten_fingerprints(members)
    return {
        "tree": unflatten(
            bktree.build(values, offsets).view(np.uint8),
            bktree.NODE_DTYPE.itemsize * offsets,
        )
    }


def _search_trees(radius: int, searches: pa.RecordBatch) -> Columns:
    data, byte_offsets = flatten(as_bytes(searches["tree"]))
    nodes = data.view(bktree.NODE_DTYPE)
    node_offsets = byte_offsets // bktree.NODE_DTYPE.itemsize
    probes, probe_offsets = _flatten_fingerprints(searches["probes"])
    values, vertex_ids = np.unique(
        np.concatenate([probes, nodes["value"]]).view(np.int64), return_inverse=True
    )
    roots = np.arange(len(values))
    for probe, node, distance in bktree.traverse_trees(
        nodes, node_offsets, probes, parent_indices(probe_offsets), radius
    ):
        matches = np.flatnonzero(distance <= radius)
        roots = _union_sets(
            roots, vertex_ids[probe[matches]], vertex_ids[len(probes) + node[matches]]
        )
    non_roots = np.flatnonzero(roots != np.arange(len(values)))
    return {"a": values[non_roots], "b": values[roots[non_roots]]}


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge all (left, right) pairs with union-find and return each vertex's root, the smallest vertex in its set."""
    while (unmerged := np.flatnonzero(roots[left] != roots[right])).size:
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def _flatten_fingerprints(fingerprints: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return fingerprints.flatten().to_numpy().view(np.uint64), lengths_to_offsets(
        fingerprints.value_lengths().to_numpy()
    )
