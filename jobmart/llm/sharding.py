"""Assign records to weighted shards with rendezvous hashing (Thaler and Ravishankar; Schindelhauer and Schomaker).

Each shard is scored from a hash of the record key and the shard index, and the record goes to the
highest-scoring shard. Scores are independent, so adding a shard or increasing its weight only moves
records into that shard, and disabling a shard only moves the records it contained.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    expr,
    floor,
    log,
    row_number,
    spark_partition_id,
    struct,
    transform,
    zeroifnull,
)

from jobmart.llm.sampling import uniform
from jobmart.operators.skew import MIN_SLICE_ROWS, SizedTable
from jobmart.workspace import materialize, get_shuffle_partitions

# Slots are assigned per hash range within a shard. This many ranges per task keeps task sizes roughly balanced.
_RANGES_PER_TASK = 16

# A range with this many times its expected row count is skewed. Only duplicate keys can cause this.
_SKEW_FACTOR = 4


def shard_for_key(key: Column, weights: Sequence[float]) -> Column:
    """Return the shard index for a key.

    The expected share of shard i is proportional to `weights[i]`; a weight of 0 disables the shard.
    Keys are hashed as strings, so changing the integer type does not affect the assignment. Null is
    treated like any other key.
    """
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "Shard weights must be finite and not negative, and at least one must be positive."
        )
    key_str = key.cast("string")
    weights_array = expr(
        f"array({', '.join(f'{float(weight)!r}D' for weight in weights)})"
    )
    scores = transform(
        weights_array,
        lambda weight, shard: struct(
            -weight / log(uniform(key_str, shard)), shard.alias("of")
        ),
    )
    return array_max(scores)["of"]


def assign_shards(
    df: DataFrame, weights: Sequence[float], key: str = "doc_id"
) -> DataFrame:
    """Add `shard` and `slot` columns, where `slot` is a contiguous 0-based index within the shard.

    Slots are ordered by key hash, which gives each shard a deterministic pseudo-random order. To avoid
    processing a whole shard in one task, rows are counted per hash range and each range is numbered
    independently from its offset. Shards with higher weights get more ranges, and hot keys are spread
    across multiple tasks.

    Text content does not affect the result. Rows with the same key, including null, get the same shard
    and adjacent slots in unspecified order. Score ties go to the higher shard index. Empty input
    produces empty output.
    """
    sharded_df = df.select(
        struct("*").alias("row"),
        col(key).cast("string").alias("key"),
        shard_for_key(col(key), weights).alias("shard"),
    )
    num_ranges = _RANGES_PER_TASK * get_shuffle_partitions(df.sparkSession)
    ranges_per_weight = num_ranges / sum(weights)
    range_counts = expr(
        f"array({', '.join(str(math.ceil(weight * ranges_per_weight)) for weight in weights)})"
    )
    bucketed_df = sharded_df.withColumn("order", uniform("key"))
    bucketed_df = bucketed_df.withColumn(
        "range", floor(col("order") * range_counts[col("shard")])
    )

    offsets = _offsets(bucketed_df)
    skew_threshold = max(
        MIN_SLICE_ROWS, _SKEW_FACTOR * offsets.metrics["total"] / num_ranges
    )
    if offsets.metrics["largest"] <= skew_threshold:
        return _assign_slots(bucketed_df, offsets)
    # Safe to broadcast: fewer than `num_ranges / _SKEW_FACTOR` ranges can be skewed, regardless of the data.
    skewed_ranges_df = broadcast(
        offsets.rows.where(col("count") > skew_threshold).select(
            "shard", "range", "offset"
        )
    )
    non_skewed_df = _assign_slots(
        bucketed_df.join(skewed_ranges_df, ["shard", "range"], "left_anti"), offsets
    )
    return non_skewed_df.union(
        _assign_skewed_slots(bucketed_df.join(skewed_ranges_df, ["shard", "range"]))
    )


def _offsets(bucketed_df: DataFrame) -> SizedTable:
    """Return (shard, range, count, offset), where `offset` counts the rows in the shard's preceding ranges."""
    preceding_count = F.sum("count").over(
        Window.partitionBy("shard").orderBy("range")
    ) - col("count")
    counts_df = (
        bucketed_df.groupBy("shard", "range")
        .count()
        .withColumn("offset", preceding_count)
    )
    return SizedTable.of(
        counts_df, total=zeroifnull(F.sum("count")), largest=zeroifnull(F.max("count"))
    )


def _assign_skewed_slots(skewed_df: DataFrame) -> DataFrame:
    """Assign slots in skewed ranges by splitting them on key and input partition.

    Each row must include its range's `offset`. The partition id splits up even identical rows, and is
    materialized so that the counting and numbering steps see the same value.
    """
    salted_df = materialize(skewed_df.withColumn("task", spark_partition_id()))
    subrange_cols = ["order", "key", "task"]
    preceding_count = F.sum("count").over(
        Window.partitionBy("shard", "range").orderBy(*subrange_cols)
    ) - col("count")
    counts_df = salted_df.groupBy("shard", "range", "offset", *subrange_cols).count()
    offsets_df = counts_df.select(
        "shard",
        struct(*subrange_cols).alias("range"),
        (col("offset") + preceding_count).alias("offset"),
    )
    return _assign_slots(
        salted_df.drop("offset").withColumn("range", struct(*subrange_cols)),
        SizedTable.of(offsets_df),
    )


def _assign_slots(bucketed_df: DataFrame, offsets: SizedTable) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("shard", "range").orderBy("order", "key")
    )
    ranked_df = bucketed_df.withColumn("rank", rank).join(
        offsets.broadcast_if_small(), ["shard", "range"], "left"
    )
    row = (
        col("row")
        .withField("shard", col("shard"))
        .withField("slot", col("offset") + col("rank") - 1)
    )
    return ranked_df.select(row.alias("row")).select("row.*")
