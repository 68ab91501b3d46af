"""Skew-aware row numbering and lag/lead that avoid sending a hot key's rows to a single task.

A window processes each key in one task. This module first range-partitions each hot key into
ordered slices. Windows run within each slice, and one summary row per slice carries row counts
and first and last values across slice boundaries.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from jobmart.operators.skew import hot_keys, null_safe_join
from jobmart.workspace import materialize

SLICE = "_slice"


def slice_hot_keys(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add `SLICE`: a partition ID that increases with `order_by` within a hot key and is null for other keys."""
    unsliced = rows.withColumn(SLICE, lit(None).cast("int"))
    hot_key_slices = hot_keys(rows, keys)
    if not hot_key_slices:
        return unsliced
    is_hot_key = xxhash64(*keys).isin(*hot_key_slices)
    partitioned = rows.where(is_hot_key).repartitionByRange(
        sum(hot_key_slices.values()), *keys, *order_by
    )
    return unsliced.where(~is_hot_key).unionByName(_materialize_slices(partitioned))


def with_adjacent_rows(
    sliced: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: Column
) -> DataFrame:
    """Add the row number, row count and lag/lead values within each key.

    `sliced` must be the result of `slice_hot_keys` or a subset of it, `order_by` must have no ties
    within a key, and `value` must be a struct. Adds `position` (1-based), `key_rows` (the key's row
    count), and `previous` and `following` (the `value` of the adjacent rows, null at either end).
    """
    cross_slice_window = Window.partitionBy(*keys).orderBy(SLICE)
    boundaries = (
        sliced.where(col(SLICE).isNotNull())
        .groupBy(*keys, SLICE)
        .agg(
            count("*").alias("size"),
            min_by(value, struct(*order_by)).alias("first"),
            max_by(value, struct(*order_by)).alias("last"),
        )
        .select(
            *keys,
            SLICE,
            (F.sum("size").over(cross_slice_window) - col("size")).alias(
                "_rows_before"
            ),
            F.sum("size").over(Window.partitionBy(*keys)).alias("_rows_in_all"),
            lag("last").over(cross_slice_window).alias("_value_before"),
            lead("first").over(cross_slice_window).alias("_value_after"),
        )
    )
    slice_window = Window.partitionBy(*keys, SLICE)
    ordered_window = slice_window.orderBy(*order_by)
    # Safe to broadcast: `boundaries` has one row per hot-key slice, and `hot_keys` bounds their number.
    return null_safe_join(sliced, broadcast(boundaries), [*keys, SLICE], "left").select(
        *sliced.columns,
        (row_number().over(ordered_window) + coalesce("_rows_before", lit(0))).alias(
            "position"
        ),
        coalesce("_rows_in_all", count("*").over(slice_window)).alias("key_rows"),
        coalesce(lag(value).over(ordered_window), "_value_before").alias("previous"),
        coalesce(lead(value).over(ordered_window), "_value_after").alias("following"),
    )


def number_rows(
    rows: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Assign global 1-based row numbers by sorting range partitions in parallel and adding their offsets."""
    sliced = _materialize_slices(rows.repartitionByRange(*order_by))
    # Collects only one row per shuffle partition to the driver.
    slice_sizes = dict(sliced.groupBy(SLICE).count().collect())
    offsets = accumulate(
        (slice_sizes.get(index, 0) for index in range(max(slice_sizes, default=0))),
        initial=0,
    )
    offset = lit(list(offsets)).cast("array<bigint>")[col(SLICE)]
    local_row_number = row_number().over(Window.partitionBy(SLICE).orderBy(*order_by))
    return sliced.withColumn(output_col, offset + local_row_number).drop(SLICE)


def _materialize_slices(partitioned: DataFrame) -> DataFrame:
    """Materialize rows with their partition ID. Range boundaries are sampled, so they must be computed only once."""
    return materialize(partitioned.withColumn(SLICE, spark_partition_id()))
