"""Distributed ridge regression on high-dimensional binary features, with coefficients stored in a DataFrame.

Spark's built-in solver sends a dense gradient to the driver on every iteration. This module minimizes
the same loss by conjugate gradient on a DataFrame with one row per active feature index (`slot`), and
collects only three sums per iteration. Training examples are packed into blocks that are not reshuffled
between iterations; each block receives only the values for the features it uses.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    stddev,
    xxhash64,
    zeroifnull,
)

from jobmart.workspace import materialize, materialize_and_measure, ship_library

# Approximate number of rows per block. A task holds one block in memory at a time.
BLOCK_ROWS = 100_000

# Stop early once the gradient norm falls to this fraction of its initial value.
TOLERANCE = 1e-6


@dataclass(frozen=True)
class BlockPartitioner:
    """Hash-partitions approximately `rows` rows into blocks by the unique column `key`."""

    key: str
    rows: int

    @property
    def count(self) -> int:
        """The number of blocks."""
        return self.rows // BLOCK_ROWS + 1

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add a `_block` column with each row's block ID."""
        return rows.withColumn("_block", pmod(xxhash64(self.key), lit(self.count)))


@dataclass(frozen=True)
class RidgeModel:
    """A fitted intercept and a DataFrame of (slot, weight) coefficients. Missing features have zero weight."""

    weights: DataFrame
    intercept: float
    blocks: BlockPartitioner

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add a `prediction` column computed from the feature indices in `slots`."""
        intercept = self.intercept
        blocked_df = self.blocks.assign(rows)

        def predict(block: pa.Table, weights: pa.Table) -> pa.Table:
            sizes, indices = _build_sparse_indices(block)
            sums = _row_sums(
                sizes, weights.sort_by("slot")["weight"].to_numpy()[indices]
            )
            return block.drop_columns("_block").append_column(
                "prediction", pa.array(intercept + sums)
            )

        block_features = blocked_df.select(
            "_block", explode("slots").alias("slot")
        ).distinct()
        block_weights = block_features.join(
            self.weights.hint("shuffle_hash"), "slot", "left"
        ).fillna(0.0, ["weight"])
        schema = rows.withColumn("prediction", lit(0.0)).schema.toNullable()
        return (
            blocked_df.groupBy("_block")
            .cogroup(_group_for_cogroup(block_weights, "weight"))
            .applyInArrow(predict, schema)
        )


def fit_ridge(
    train_df: DataFrame,
    reg_param: float,
    iterations: int,
    partitioner: BlockPartitioner,
) -> RidgeModel:
    """Regress `label` on `slots`, each row's distinct nonzero feature indices. Requires at least one row.

    `reg_param` is equivalent to `regParam` in Spark's `LinearRegression` without standardization.
    """
    spark = train_df.sparkSession
    ship_library(spark)
    examples_df, label_stats = materialize_and_measure(
        partitioner.assign(train_df).select("_block", "slots", "label"),
        count=F.count("*"),
        mean=avg("label"),
        spread=stddev("label"),
    )
    by_feature = examples_df.select(
        "_block", "label", explode("slots").alias("slot")
    ).groupBy("slot", "_block")
    by_feature = by_feature.agg(
        F.count("*").alias("uses"),
        F.sum(col("label") - label_stats["mean"]).alias("residual"),
    )
    initial_state = by_feature.groupBy("slot").agg(
        collect_list("_block").alias("blocks"),
        F.sum("uses").alias("uses"),
        F.sum("residual").alias("residual"),
        *(lit(0.0).alias(name) for name in ("weight", "direction", "effect")),
    )
    if not label_stats["spread"]:
        return RidgeModel(
            initial_state.select("slot", "weight"), label_stats["mean"], partitioner
        )

    num_partitions = min(partitioner.count, spark.sparkContext.defaultParallelism)
    packed = examples_df.repartition(num_partitions, "_block").groupBy("_block")
    packed = (
        packed.applyInArrow(_pack_block, "_block long, sizes binary, cells binary")
        .repartition(num_partitions, "_block")
        .cache()
    )
    try:
        packed.count()
        l2_penalty = reg_param * label_stats["count"] / label_stats["spread"]
        final_state = _solve_conjugate_gradient(
            materialize(initial_state),
            packed,
            num_partitions,
            label_stats["count"],
            l2_penalty,
            iterations,
        )
    finally:
        packed.unpersist()
    weights, metrics = materialize_and_measure(
        final_state.select("slot", "uses", "weight"), sum=_dot("uses", "weight")
    )
    return RidgeModel(
        weights.drop("uses"),
        label_stats["mean"] - metrics["sum"] / label_stats["count"],
        partitioner,
    )


def _solve_conjugate_gradient(
    state: DataFrame,
    packed: DataFrame,
    num_partitions: int,
    rows: int,
    l2_penalty: float,
    iterations: int,
) -> DataFrame:
    """Iteratively solve the centered normal equations for each feature's `weight`.

    Uses the Chronopoulos-Gear variant, which needs one pass per iteration. `trial` is the Jacobi-preconditioned
    `residual`, and `effect` is the amount a unit step along `direction` subtracts from the residual.
    """
    feature_count = col("uses")
    precond_residual = col("trial")
    initial_sq_norm = prev_sq_norm = alpha = None
    for _ in range(iterations):
        precond_state = state.withColumn(
            "trial",
            col("residual") / (feature_count * (1 - feature_count / rows) + l2_penalty),
        )
        state, metrics = materialize_and_measure(
            _with_gram_product(precond_state, packed, num_partitions),
            length=_dot("trial", "residual"),
            curvature=_dot("trial", col("product") + l2_penalty * precond_residual),
            total=_dot("trial", "uses"),
        )
        sq_norm = metrics["length"]
        mean = metrics["total"] / rows
        initial_sq_norm = initial_sq_norm or sq_norm
        if sq_norm <= TOLERANCE**2 * initial_sq_norm:
            break
        beta = sq_norm / prev_sq_norm if alpha else 0.0
        curvature = (
            metrics["curvature"]
            - rows * mean**2
            - (beta * sq_norm / alpha if alpha else 0.0)
        )
        alpha, prev_sq_norm = sq_norm / curvature, sq_norm
        direction = precond_residual + beta * col("direction")
        hessian_product = (
            col("product")
            - mean * feature_count
            + l2_penalty * precond_residual
            + beta * col("effect")
        )
        updates = {
            "weight": col("weight") + alpha * direction,
            "residual": col("residual") - alpha * hessian_product,
        }
        state = state.withColumns(
            {**updates, "direction": direction, "effect": hessian_product}
        ).drop("product")
    return state


def _with_gram_product(
    state: DataFrame, packed: DataFrame, num_partitions: int
) -> DataFrame:
    """Add `product`, the Gram matrix X^T X of the training examples multiplied by the `trial` vector."""
    block_values = state.select(
        explode("blocks").alias("_block"), "slot", "trial"
    ).repartition(num_partitions, "_block")
    cogrouped = packed.groupBy("_block").cogroup(
        _group_for_cogroup(block_values, "trial")
    )
    products_df = cogrouped.applyInArrow(_multiply_block, "slot int, product double")
    # Use a union, since a join would square the size estimate that checkpoints carry across iterations.
    combined_df = state.unionByName(products_df, allowMissingColumns=True).repartition(
        num_partitions, "slot"
    )
    return combined_df.withColumn(
        "product", F.sum("product").over(Window.partitionBy("slot"))
    ).where("uses IS NOT NULL")


def _group_for_cogroup(df: DataFrame, value: str) -> GroupedData:
    """Group by an aliased block ID to avoid ambiguity when both sides of the cogroup share lineage."""
    return df.select(col("_block").alias("_for_block"), "slot", value).groupBy(
        "_for_block"
    )


def _dot(name: str, other: Column | str) -> Column:
    return zeroifnull(
        F.sum(col(name) * (col(other) if isinstance(other, str) else other))
    )


def _build_sparse_indices(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return per-row nonzero counts and flattened local indices (ranks among the block's distinct `slots`)."""
    feature_indices = block["slots"].combine_chunks()
    _, local_indices = np.unique(
        feature_indices.flatten().to_numpy(), return_inverse=True
    )
    return feature_indices.value_lengths().to_numpy().astype(
        np.int32
    ), local_indices.astype(np.int32)


def _row_sums(sizes: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.bincount(np.repeat(np.arange(len(sizes)), sizes), values, len(sizes))


def _pack_block(block: pa.Table) -> pa.Table:
    sizes, indices = _build_sparse_indices(block)
    return pa.table(
        {
            "_block": block["_block"][:1],
            "sizes": [sizes.tobytes()],
            "cells": [indices.tobytes()],
        }
    )


def _multiply_block(block: pa.Table, values: pa.Table) -> pa.Table:
    sizes, indices = (
        np.frombuffer(block[name][0].as_py(), np.int32) for name in ("sizes", "cells")
    )
    values = values.sort_by("slot")
    sums = _row_sums(sizes, values["trial"].to_numpy()[indices])
    return pa.table(
        {
            "slot": values["slot"],
            "product": np.bincount(indices, np.repeat(sums, sizes)).astype(float),
        }
    )
