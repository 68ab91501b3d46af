"""Skew-aware joins and top-N-per-key operations that stay balanced when the data has hot keys."""

import json
import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    expr,
    from_json,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from jobmart.workspace import materialize_and_measure, get_shuffle_partitions

# Session config key for the maximum measured table size, in bytes, that `lookup_join` may broadcast.
BROADCAST_SETTING = "spark.jobmart.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# Hot keys are split into slices sized at a quarter of an average task's rows, or MIN_SLICE_ROWS if larger.
SLICES_PER_TASK = 4
MIN_SLICE_ROWS = 1000

# Columns that identify a posting. Deriving the salt from just one of them preserves column pruning.
ROW_IDS = ("row_id", "job_id", "job_key")

# Optional column of per-key row counts, for a lookup table aggregated from the rows it is joined to.
USAGE_COUNT = "_uses"

# Maximum number of 64-bit words in the `sieve` bitmap, regardless of the number of keys.
SIEVE_WORDS = 2**20


@dataclass(frozen=True)
class SizedTable:
    """A materialized table with an upper bound on its size, reusable across joins."""

    rows: DataFrame
    bytes: int
    metrics: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def of(cls, table: DataFrame, **metrics: Column) -> "SizedTable":
        """Materialize `table`, computing its size and the `metrics` aggregates in the same pass."""
        rows, metric_values = materialize_and_measure(
            table, bytes=F.sum(_estimate_row_bytes(table)), **metrics
        )
        return cls(rows, metric_values["bytes"] or 0, metric_values)

    def where(self, condition: Column | str) -> "SizedTable":
        """Filter rows by `condition`, keeping the original size bound."""
        return replace(self, rows=self.rows.where(condition))

    def select(self, *columns: Column | str) -> "SizedTable":
        """Select columns or SQL expressions. The projection must be no wider than the original table."""
        projection = (
            expr(column) if isinstance(column, str) else column for column in columns
        )
        return replace(self, rows=self.rows.select(*projection))

    def distinct(self) -> "SizedTable":
        """Deduplicate rows, keeping the original size bound."""
        return replace(self, rows=self.rows.distinct())

    @property
    def is_empty(self) -> bool:
        """Whether the table was empty when it was measured."""
        return self.bytes == 0

    @property
    def is_small(self) -> bool:
        """Whether the table fits within the session's broadcast threshold, `BROADCAST_SETTING`."""
        return self.bytes <= int(
            self.rows.sparkSession.conf.get(
                BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)
            )
        )

    def broadcast_if_small(self) -> DataFrame:
        """Return the rows, with a broadcast hint if small. Use `lookup_join` if the other side has hot keys."""
        return broadcast(self.rows) if self.is_small else self.rows

    def hashed(self) -> DataFrame:
        """Hint a broadcast join if small, otherwise a shuffle hash join, so the other side is never sorted."""
        return self.rows.hint("broadcast" if self.is_small else "shuffle_hash")


def lookup_join(
    rows: DataFrame,
    table: DataFrame | SizedTable,
    keys: Sequence[str],
    how: str = "left",
    census: DataFrame | None = None,
) -> DataFrame:
    """Join `rows` to a lookup table with one or a few rows per key, using null-safe equality.

    The table is materialized and measured once. It is broadcast if it is small; otherwise both sides
    are shuffled, with the hot keys of `rows` salted. `how` is 'left', 'inner', 'left_semi' or
    'left_anti'.

    Hot keys are detected from the table's `USAGE_COUNT` column if present. Otherwise they are counted
    in `census`, a cheaper DataFrame with the same keys, falling back to `rows` if it is not given.
    """
    lookup_table = table if isinstance(table, SizedTable) else SizedTable.of(table)
    if lookup_table.is_small:
        return null_safe_join(
            rows, broadcast(lookup_table.rows.drop(USAGE_COUNT)), keys, how
        )
    if USAGE_COUNT in lookup_table.rows.columns:
        hot_key_slices = hot_keys(lookup_table.rows, keys, col(USAGE_COUNT))
    else:
        hot_key_slices = hot_keys(rows if census is None else census, keys)
    return salted_join(
        rows, lookup_table.rows.drop(USAGE_COUNT), keys, how, hot_key_slices
    )


def sieve(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Prefilter `rows` with a single-hash Bloom filter of `keys`, without shuffling `rows`.

    This avoids shuffling wide rows that a join would discard. Only a bitmap of the key hashes is
    broadcast: matching rows are never dropped, but false positives remain, so the join is still
    needed. The columns of `keys` must match those in `rows` by name and type.
    """
    key_hash = xxhash64(*keys.columns)
    word = pmod(shiftright(key_hash, 6), lit(SIEVE_WORDS))
    mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(key_hash, lit(64)).cast("int")
    )
    bitmap = keys.groupBy(word.alias("_word")).agg(bit_or(mask).alias("_bits"))
    return rows.join(
        broadcast(bitmap),
        (word == col("_word")) & (mask.bitwiseAND(col("_bits")) != 0),
        "left_semi",
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_key_slices: Mapping[int, int],
) -> DataFrame:
    """Shuffle-join `rows` to `table`, salting each of the `hot_keys` of `rows` across several tasks.

    Only the table rows for hot keys are replicated. The salt is a hash of the row, so partitioning
    is deterministic across task retries. Identical rows get the same salt, so pre-aggregate them
    if there may be many duplicates.
    """
    if not hot_key_slices:
        return null_safe_join(rows, table, keys, how)
    slice_map = from_json(lit(json.dumps(hot_key_slices)), "map<string, bigint>").cast(
        "map<bigint, bigint>"
    )
    slice_lookup = rows.sparkSession.range(1, numPartitions=1).select(
        explode(slice_map).alias("_hash", "_slices")
    )
    slice_count = coalesce("_slices", lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(
            broadcast(slice_lookup), xxhash64(*keys) == col("_hash"), "left"
        )
        return joined.withColumn("_salt", salt).drop("_hash", "_slices")

    salt_cols = [name for name in ROW_IDS if name in rows.columns and name not in keys][
        :1
    ] or rows.columns
    salted = with_salt(
        rows,
        pmod(
            xxhash64(*(_to_hashable(rows.schema[name]) for name in salt_cols)),
            slice_count,
        ),
    )
    replicated = with_salt(table, explode(sequence(lit(0), slice_count - 1)))
    return null_safe_join(salted, replicated, [*keys, "_salt"], how).drop("_salt")


def hot_keys(
    rows: DataFrame, keys: Sequence[str], weight: Column | int = 1
) -> dict[int, int]:
    """Map the xxhash64 of every key too large for one slice to the number of slices it needs.

    There are always fewer hot keys than slices, so the result size is bounded by the session's
    shuffle partition count regardless of the data. Each row counts `weight` times.
    """
    num_slices = SLICES_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    key_counts = rows.groupBy(xxhash64(*keys).alias("hash")).agg(
        F.sum(lit(weight)).alias("count")
    )
    total = key_counts.agg(lit(None), zeroifnull(F.sum("count")))
    top_counts = dict(
        key_counts.orderBy(desc("count"), "hash")
        .limit(num_slices)
        .union(total)
        .collect()
    )
    rows_per_slice = max(MIN_SLICE_ROWS, top_counts.pop(None) / num_slices)
    return {
        key: math.ceil(count / rows_per_slice)
        for key, count in top_counts.items()
        if count > rows_per_slice
    }


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Equi-join on `keys`, treating nulls as equal and keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `count` rows per key by `order_by`, numbered from 1 in `rank_col`.

    Spark applies the limit before and after the shuffle, so a hot key sends only `count` rows from
    each input task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).where(col(rank_col) <= count)


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the greatest `order_by` values."""
    return top_per_key(
        rows, keys, [desc(name) for name in order_by], 1, "_recency"
    ).drop("_recency")


def _to_hashable(column: StructField) -> Column:
    """Return the column, cast to string if it contains a map or variant, which Spark cannot hash."""
    value = col(_quote_column_name(column))
    return (
        value.cast("string")
        if re.search(r"\bmap<|\bvariant\b(?!:)", column.dataType.simpleString())
        else value
    )


def _quote_column_name(column: StructField) -> str:
    return f"`{column.name.replace('`', '``')}`"


def _estimate_row_bytes(table: DataFrame) -> Column:
    """Estimate a row's size in a hash table: a fixed-width slot per column plus variable-length data."""
    size_exprs = [f"{32 + 8 * len(table.columns)}L"]
    for column in table.schema:
        if isinstance(column.dataType, (StringType, BinaryType)):
            size_exprs.append(
                f"coalesce(octet_length({_quote_column_name(column)}), 0)"
            )
        elif isinstance(column.dataType, (ArrayType, MapType, StructType)):
            size_exprs.append(
                f"4L * coalesce(octet_length(string({_quote_column_name(column)})), 0)"
            )
    return expr(" + ".join(size_exprs))
