"""Holdout splits and size-bounded sampling for classifier training."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    crc32,
    greatest,
    lit,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from jobmart.operators.skew import SizedTable, lookup_join


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def uniform(*columns: Column | str) -> Column:
    """Hash `columns` to a deterministic uniform value in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / float(2**52)


def sample_by_label(examples: DataFrame, max_rows: int, max_bytes: int) -> pa.Table:
    """Return a stratified sample (text, label, weight) of `examples` (text, label), with deterministic rows and order.

    The `max_rows` and `max_bytes` budgets are split equally across labels, so rare labels are not
    downsampled. The row limit is strict, and the text byte limit holds in expectation. `weight` is the
    inverse sampling probability. Duplicates are sampled as a single row, and rows with nulls are dropped.
    """
    valid_df = examples.select("text", "label").dropna()
    sizes_df = valid_df.groupBy("label").agg(
        count("*").alias("rows"), F.sum(octet_length("text") + 1).alias("bytes")
    )
    label_sizes = SizedTable.of(sizes_df, count=count("*"))
    downsample_factor = (
        greatest(col("rows") / max_rows, col("bytes") / max_bytes)
        * label_sizes.metrics["count"]
    )
    weighted_df = lookup_join(
        valid_df,
        label_sizes.select(
            "label", greatest(downsample_factor, lit(1.0)).alias("weight")
        ),
        ["label"],
    )
    sampled_df = (
        weighted_df.withColumn("draw", uniform("label", "text") * col("weight"))
        .where("draw < 1")
        .distinct()
    )
    return (
        sampled_df.orderBy("draw", "label")
        .limit(max_rows)
        .select("text", "label", "weight")
        .toArrow()
    )
