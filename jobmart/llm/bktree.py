"""Vectorized construction and search of multiple Burkhard-Keller trees (BK-trees) over 64-bit values.

A node's children are keyed by their Hamming distance to it, and every value in a child's subtree is
at that same distance. By the triangle inequality, a query at distance d from a node can only match
in subtrees whose key differs from d by at most the search radius.
"""

from collections.abc import Iterator

import numpy as np

from jobmart.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges

# Trees are stored contiguously, root first. `parent` is an offset from the root; `key` is the distance to the parent.
NODE_DTYPE = np.dtype([("value", "<u8"), ("parent", "<u4"), ("key", "u1")])

_VISIT_BATCH_SIZE = 2**15

# Bit k - 1 of a node's mask is set if it has a child with key k. Entry k of this table selects all keys up to k.
_KEY_MASKS = np.array([2**key - 1 for key in range(65)], np.uint64)


def build(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one tree of `NODE_DTYPE` records per segment of distinct values, as if they were inserted in order."""
    root = offsets[parent_indices(offsets)]
    parent = root.copy()
    pending = np.flatnonzero(parent != np.arange(len(values)))
    while pending.size:
        key = np.bitwise_count(values[pending] ^ values[parent[pending]])
        _, first_index, edge_index = np.unique(
            65 * parent[pending] + key, return_index=True, return_inverse=True
        )
        child = pending[first_index][edge_index]
        should_descend = child != pending
        pending = pending[should_descend]
        parent[pending] = child[should_descend]
    return np.rec.fromarrays(
        [values, parent - root, np.bitwise_count(values ^ values[parent])], NODE_DTYPE
    )


def traverse_trees(
    nodes: np.ndarray,
    offsets: np.ndarray,
    queries: np.ndarray,
    tree_indices: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Search tree `tree_indices[i]` for `queries[i]`, yielding (query, node, distance) for all visited nodes.

    Every node within `radius` is visited. Results are yielded depth-first in bounded batches, so
    memory usage is independent of the number of matches.
    """
    values = nodes["value"].copy()
    non_roots = np.flatnonzero(nodes["key"])
    parent = (nodes["parent"] + offsets[parent_indices(offsets)])[non_roots]
    key = nodes["key"][non_roots]
    children = non_roots[np.argsort(65 * parent + key)]
    child_offsets = lengths_to_offsets(np.bincount(parent, minlength=len(nodes)))
    child_masks = np.zeros(len(nodes), np.uint64)
    np.add.at(child_masks, parent, np.uint64(1) << (key - 1))

    stack = [(np.arange(len(queries)), offsets[tree_indices])]
    while stack:
        query, node = stack.pop()
        if len(query) > _VISIT_BATCH_SIZE:
            stack.append((query[_VISIT_BATCH_SIZE:], node[_VISIT_BATCH_SIZE:]))
            query = query[:_VISIT_BATCH_SIZE]
            node = node[:_VISIT_BATCH_SIZE]
        distance = np.bitwise_count(queries[query] ^ values[node]).astype(np.intp)
        yield query, node, distance

        skip_count = np.bitwise_count(
            child_masks[node] & _KEY_MASKS.take(distance - radius - 1, mode="clip")
        )
        visit_count = (
            np.bitwise_count(
                child_masks[node] & _KEY_MASKS.take(distance + radius, mode="clip")
            )
            - skip_count
        )
        if visit_count.any():
            stack.append(
                (
                    np.repeat(query, visit_count),
                    children[
                        concat_ranges(child_offsets[node] + skip_count, visit_count)
                    ],
                )
            )
