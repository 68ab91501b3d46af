"""Graph computations as repeated joins. Every pass is checkpointed, so none replays the ones before."""

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, least, lit, xxhash64

from jobmart.functions.labels import explode_structs, build_struct
from jobmart.operators.skew import SizedTable, lookup_join
from jobmart.workspace import materialize, materialize_as_table, scratch_folder

MAX_PAGE_RANK_ITERATIONS = 200

# How many further choices a node follows in one pass when they are broadcast and so cost no shuffle.
POINTER_JUMPS = 3


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Each edge (a, b) in both directions, with its other columns."""
    a, b = col("a"), col("b")
    return edges.select(
        explode_structs([build_struct(a=a, b=b), build_struct(a=b, b=a)]),
        *edges.drop("a", "b").columns,
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, label) for the nodes of the undirected `edges` (a, b); a component's label is one of its nodes.

    Each pass merges every node into the neighbour with the lowest hash, and on into that one's
    choice. The hash changes from pass to pass, so the graph shrinks by a constant factor whatever
    its shape, and a chain of n nodes needs about log n passes.
    """
    merges = []
    no_nodes = edges.select("a", "b").limit(0).toDF("node", "label")
    with scratch_folder(edges.sparkSession) as scratch:
        for seed in itertools.count():
            ordered = edges.where("a != b").selectExpr(
                "least(a, b) a", "greatest(a, b) b"
            )
            edges = materialize_as_table(ordered.distinct(), f"{scratch}/{seed}")
            if edges.isEmpty():
                break
            merges.append(_choose_merges(edges, seed))
            edges = relabel(relabel(edges, "a", merges[-1]), "b", merges[-1])
    if not merges:
        return no_nodes

    # Later passes are smaller, so composing them from the last one back keeps the total work linear.
    composed = merges.pop()
    while merges:
        composed = SizedTable.of(relabel(merges.pop().rows, "label", composed))
    return composed.rows


def relabel(rows: DataFrame, column: str, labels: DataFrame | SizedTable) -> DataFrame:
    """Replace the values of `column` that appear as a `node` in `labels` with their `label`."""
    sized = labels if isinstance(labels, SizedTable) else SizedTable.of(labels)
    labelled = lookup_join(
        rows, sized.select(f"node AS `{column}`", "label AS _new"), [column]
    )
    return labelled.withColumn(column, coalesce("_new", column)).drop("_new")


def find_ancestors(links: DataFrame) -> DataFrame:
    """(node, ancestor, steps): the fewest `links` (node, parent) up to each other node that is reachable.

    Each pass doubles the distance covered, by extending the longest known paths with all known
    paths. Cycles and repeated links add nothing.
    """
    paths = links.dropna().toDF("node", "ancestor").withColumn("steps", lit(1))
    for reach in (2**doubling for doubling in itertools.count()):
        shortest = (
            paths.where("node != ancestor")
            .groupBy("node", "ancestor")
            .agg(F.min("steps").alias("steps"))
        )
        known = SizedTable.of(shortest, longest=F.max("steps"))
        if known.metrics["longest"] != reach:
            return known.rows
        frontier = known.rows.where(col("steps") == reach).selectExpr(
            "node", "ancestor AS via"
        )
        longer = lookup_join(
            frontier, known.select("node AS via", "ancestor", "steps"), ["via"], "inner"
        )
        paths = known.rows.union(
            longer.select("node", "ancestor", col("steps") + reach)
        )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """(node, neighbours, score): PageRank over undirected `edges` (a, b, weight), each given once.

    With W the weights and D their row sums, the scores are D z for the solution of the symmetric
    system (D - damping W) z = (1 - damping) / N. Conjugate gradients solve it in a fraction of the
    passes that power iteration takes; the form by Chronopoulos and Gear needs one job for each.
    Every score ends within the relative `tolerance` of the exact one.
    """
    arcs = materialize(symmetrize_edges(edges))
    degrees = arcs.groupBy("a").agg(
        count("*").alias("neighbours"), F.sum("weight").alias("degree")
    )
    start = degrees.selectExpr(
        "*", "0D AS z", "1D AS residual", "0D AS direction", "0D AS direction_image"
    )
    state = SizedTable.of(start, nodes=count("*"))
    nodes = state.metrics["nodes"]
    if not nodes:
        return state.rows.selectExpr("a AS node", "neighbours", "z AS score")

    # The system is solved for a right-hand side of 1, so the residual is already a relative error.
    scaled = col("residual") / col("degree")
    image = col("residual") - damping * col("inflow")
    checks = {
        "energy": F.sum(col("residual") * scaled),
        "curvature": F.sum(image * scaled),
        "error": F.max(F.abs("residual")),
    }
    totals = [F.sum(name).alias(name) for name in (*start.drop("a").columns, "inflow")]
    step, last_energy = 1.0, math.inf
    for _ in range(MAX_PAGE_RANK_ITERATIONS):
        flows = lookup_join(
            arcs, state.select("a AS b", scaled.alias("scaled")), ["b"], "inner"
        )
        gathered = state.rows.unionByName(
            flows.selectExpr("a", "weight * scaled AS inflow"), allowMissingColumns=True
        )
        state = SizedTable.of(gathered.groupBy("a").agg(*totals), **checks)
        sums = state.metrics
        if sums["error"] <= tolerance:
            score = col("degree") * col("z") * ((1 - damping) / nodes)
            return state.rows.select(
                col("a").alias("node"), "neighbours", score.alias("score")
            )

        carry = sums["energy"] / last_energy
        last_energy = sums["energy"]
        step = last_energy / (sums["curvature"] - carry * last_energy / step)
        direction = scaled + carry * col("direction")
        direction_image = image + carry * col("direction_image")
        state = state.select(
            *degrees.columns,
            (col("z") + step * direction).alias("z"),
            (col("residual") - step * direction_image).alias("residual"),
            direction.alias("direction"),
            direction_image.alias("direction_image"),
        )
    raise RuntimeError(
        f"PageRank did not reach a tolerance of {tolerance} in {MAX_PAGE_RANK_ITERATIONS} passes."
    )


def _choose_merges(edges: DataFrame, seed: int) -> SizedTable:
    """(node, label): where each node goes in one pass of `connected_components`."""

    def priority(node: str) -> Column:
        return build_struct(hash=xxhash64(lit(seed), node), node=col(node))

    best = F.min(least(priority("a"), priority("b")))["node"]
    choices = SizedTable.of(
        symmetrize_edges(edges).groupBy(col("a").alias("node")).agg(best.alias("label"))
    )
    followed = choices.rows
    for _ in range(POINTER_JUMPS if choices.is_small else 1):
        followed = relabel(followed, "label", choices)
    return SizedTable.of(followed)
