"""Tests for graph algorithms against brute-force reference implementations."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from jobmart.operators.duplicates import find_one_edit_edges
from jobmart.operators.graphs import find_ancestors, connected_components, page_rank
from jobmart.plans import skills, skills_sql
from tests.support import collect_dicts, run_sql, collect_tuples


def make_edges_df(spark, edges, *columns):
    return spark.createDataFrame(pa.table(dict(zip(columns, map(list, zip(*edges))))))


def reference_components(edges):
    """Compute connected components by merging sets, excluding single-node components."""
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node |= dict.fromkeys(merged, merged)
    return {members for members in component_by_node.values() if len(members) > 1}


def reference_pagerank(edges):
    """Return each node's degree and PageRank score, using a dense linear solve."""
    nodes = sorted({node for a, b, _ in edges for node in (a, b)})
    node_index = {node: index for index, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for a, b, weight in edges:
        weights[node_index[a], node_index[b]] = weights[
            node_index[b], node_index[a]
        ] = weight
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * weights / weights.sum(0), np.full(len(nodes), 0.15)
    )
    return {
        node: (
            np.count_nonzero(weights[i]),
            pytest.approx(scores[i] / len(nodes), rel=1e-8),
        )
        for node, i in node_index.items()
    }


def test_connected_components_of_long_chains_stars_and_cycles(spark):
    rng = random.Random(2)
    shuffled = rng.sample(range(1000, 1400), 400)
    edges = [
        *itertools.pairwise(range(400)),
        *itertools.pairwise(shuffled),
        *((2000, leaf) for leaf in range(2001, 2500)),
        (3000, 3001),
        (3001, 3002),
        (3002, 3000),
        (3001, 3000),
        (4000, 4000),
        *((rng.randrange(5000, 5400), rng.randrange(5000, 5400)) for _ in range(200)),
    ]
    components = {}
    for node, label in collect_tuples(
        connected_components(make_edges_df(spark, edges, "a", "b"))
    ):
        components.setdefault(label, set()).add(node)
    assert set(map(frozenset, components.values())) == reference_components(edges)
    assert all(label in nodes for label, nodes in components.items())


def test_one_edit_edges_yield_same_components_as_all_pairs(spark):
    def is_one_edit_apart(a, b):
        shorter, longer = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    rng = random.Random(3)
    texts = sorted(
        {"".join(rng.choices("abé𝒜", k=rng.randint(4, 6))) for _ in range(200)}
        | {"xy", "yx"}
    )
    edges = collect_tuples(
        find_one_edit_edges(spark.createDataFrame(pa.table({"text": texts})))
    )
    expected = reference_components(
        pair for pair in itertools.combinations(texts, 2) if is_one_edit_apart(*pair)
    )
    assert len(expected) > 5
    assert reference_components(edges) == expected


def test_find_ancestors_returns_shortest_distance_in_cyclic_graph(spark):
    edges = [(0, 1), (1, 2), (2, 3), (3, 1), (0, 2), (0, 2), (4, None), (5, 5)]
    assert collect_tuples(
        find_ancestors(make_edges_df(spark, edges, "node", "parent"))
    ) == [
        (0, 1, 1),
        (0, 2, 1),
        (0, 3, 2),
        (1, 2, 1),
        (1, 3, 2),
        (2, 1, 2),
        (2, 3, 1),
        (3, 1, 1),
        (3, 2, 2),
    ]


def test_page_rank_matches_reference_on_disconnected_graph(spark, no_broadcasts):
    edges = [(0, 1, 1), (1, 2, 1000), (2, 3, 1), (3, 4, 5), (8, 9, 2)]
    ranks = collect_tuples(page_rank(make_edges_df(spark, edges, "a", "b", "weight")))
    assert {
        node: (degree, score) for node, degree, score in ranks
    } == reference_pagerank(edges)


def test_skill_centrality_matches_reference_pagerank(spark, any_dir):
    skill_pairs = run_sql(skills_sql.SKILL_PAIRS, any_dir).to_pylist()
    expected = reference_pagerank(
        [(row["skill_a"], row["skill_b"], row["jobs_both"]) for row in skill_pairs]
    )
    rows = collect_dicts(skills.skill_centrality(spark, any_dir))
    assert {
        row["skill_name"]: (row["neighbours"], row["score"]) for row in rows
    } == expected
