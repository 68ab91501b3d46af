"""Exact and approximate quantiles for groups of any size.

Spark's exact `percentile` holds all distinct values of a group in one task's memory. This module
first counts each distinct value and, if the result is large, aggregates those counts into narrow
buckets. The bucket counts identify the buckets that contain the target ranks. Those few buckets
are subdivided until none is too large, and then each is sorted in its own task.

The steps are written in SQL so that catalog views can reuse them.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, percentile_approx

from jobmart.functions.labels import build_struct
from jobmart.operators.skew import SizedTable
from jobmart.workspace import materialize_and_measure, get_shuffle_partitions

# Maps each quantile's name to the fraction of values that lie below it.
Fractions = Mapping[str, float]
MEDIAN: Fractions = {"median": 0.5}

# A bucket spans about 1/resolution of its values' magnitude. The shuffle partition count is used
# as the resolution when it is higher, so a bucket stays about as large as one task's share.
MIN_RESOLUTION = 64

# A bucket with more than MAX_BAND_VALUES distinct values is split into REFINEMENT sub-buckets.
# The factor is a power of two so that sub-buckets nest exactly, up to the precision of a double.
MAX_BAND_VALUES = 2**20
REFINEMENT = 1024
MAX_RESOLUTION = 2**52

# The rank error of an approximate quantile is at most the group size divided by this value.
SKETCH_ACCURACY = 1000

_CUMULATIVE_FRAME = "ROWS UNBOUNDED PRECEDING"
_FULL_PARTITION_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    fractions: Fractions = MEDIAN,
    weight: str = "1",
) -> DataFrame:
    """Return one row per group with the `keys`, `row_count` and a struct named after each of `columns`.

    The struct holds the `count` and `mean` of the non-null values and one field for each entry of
    `fractions`. The quantile for p lies at position p * (count - 1) of the sorted values and is
    interpolated linearly. `weight` may name a column of frequency weights.
    """
    spark = rows.sparkSession
    counts = SizedTable.of(
        spark.sql(_value_counts("{rows}", keys, columns, weight), rows=rows),
        widest=count("*"),
    )
    if counts.is_small:
        ranked_sql = _select_target_ranks("{cells}", keys, fractions)
        return spark.sql(
            _summaries(ranked_sql, keys, columns, fractions), cells=counts.rows
        )

    candidates = counts.rows
    metrics = counts.metrics
    resolution = max(MIN_RESOLUTION, get_shuffle_partitions(spark))
    filtered_sql = _select_target_buckets("{cells}", keys, fractions, resolution)
    while (
        metrics["widest"] > MAX_BAND_VALUES
        and (resolution := resolution * REFINEMENT) <= MAX_RESOLUTION
    ):
        candidates, metrics = materialize_and_measure(
            spark.sql(filtered_sql, cells=candidates), widest=F.max("_values")
        )
        filtered_sql = _refine_buckets("{cells}", keys, fractions, resolution)
    return spark.sql(
        _summaries(_rank_within_buckets(filtered_sql, keys), keys, columns, fractions),
        cells=candidates,
    )


def exact_quantiles_sql(
    table: str,
    keys: Sequence[str],
    columns: Sequence[str],
    fractions: Fractions,
    num_tasks: int,
) -> str:
    """Build SQL for the `exact_quantiles` of a table of any size, tuned for about `num_tasks` tasks."""
    counts_sql = f"({_value_counts(table, keys, columns, '1')})"
    filtered_sql = _select_target_buckets(
        counts_sql, keys, fractions, max(MIN_RESOLUTION, num_tasks)
    )
    return _summaries(
        _rank_within_buckets(filtered_sql, keys), keys, columns, fractions
    )


def approximate_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    fractions: Fractions = MEDIAN,
) -> DataFrame:
    """Approximate `exact_quantiles` with a single shuffle of fixed-size sketches."""

    def summarize_column(name: str) -> Column:
        value = col(name).cast("double")
        estimates = percentile_approx(value, list(fractions.values()), SKETCH_ACCURACY)
        quantile_fields = {
            label: estimates[index] for index, label in enumerate(fractions)
        }
        return build_struct(
            count=count(value), mean=avg(value), **quantile_fields
        ).alias(name)

    return rows.groupBy(*keys).agg(
        count("*").alias("row_count"), *map(summarize_column, columns)
    )


def _value_counts(
    table: str, keys: Sequence[str], columns: Sequence[str], weight: str
) -> str:
    """Build SQL for the weighted count (`_n`) of each `_value` per group and column index (`_column`)."""
    values = ", ".join(f"double({name})" for name in columns)
    return f"""
        SELECT {", ".join(keys)}, _column, _value, sum({weight}) AS _n
        FROM {table} LATERAL VIEW posexplode(array({values})) cells AS _column, _value
        GROUP BY ALL
    """


def _select_target_ranks(
    counts_sql: str,
    keys: Sequence[str],
    fractions: Fractions,
    order_by: str = "_value",
    subtotal: str = "_value * _n",
) -> str:
    """Build SQL for the count rows that contain a target rank, with their `_start` rank and group totals.

    Nulls sort last. They are kept for an all-null group so that the group still produces a row.
    """
    window_spec = (
        f"PARTITION BY {', '.join(keys)}, _column ORDER BY {order_by} NULLS LAST"
    )
    return f"""
        SELECT * FROM (
            SELECT *,
                sum(_n) OVER ({window_spec} {_CUMULATIVE_FRAME}) - _n AS _start,
                sum(_n) OVER ({window_spec} {_FULL_PARTITION_FRAME}) AS _rows,
                sum(if({order_by} IS NULL, 0, _n)) OVER ({window_spec} {_FULL_PARTITION_FRAME}) AS _count,
                sum({subtotal}) OVER ({window_spec} {_FULL_PARTITION_FRAME}) AS _total
            FROM (SELECT * FROM {counts_sql} DISTRIBUTE BY {", ".join(keys)}))
        WHERE {_contains_target_rank(fractions)}
    """


def _select_target_buckets(
    counts_sql: str, keys: Sequence[str], fractions: Fractions, resolution: int
) -> str:
    """Build SQL for the value counts in buckets that contain a target rank, with their group totals.

    `_base` is the starting rank of a value's bucket, and `_values` is the bucket's distinct value count.
    """
    buckets_sql = f"""(
        SELECT {", ".join(keys)}, _column, {_band(resolution)} AS _band,
            sum(_value * _n) AS _sum, sum(_n) AS _n, count(*) AS _values
        FROM {counts_sql} GROUP BY ALL)
    """
    return _join_bucket_values(
        counts_sql,
        _select_target_ranks(buckets_sql, keys, fractions, "_band", "_sum"),
        keys,
        resolution,
    )


def _refine_buckets(
    filtered_sql: str, keys: Sequence[str], fractions: Fractions, resolution: int
) -> str:
    """Build SQL that narrows the output of `_select_target_buckets`, or of this function, to finer buckets."""
    parent_keys = ", ".join([*keys, "_column", "_base"])
    buckets_sql = f"""
        SELECT * FROM (
            SELECT *, _base + sum(_n) OVER (PARTITION BY {parent_keys} ORDER BY _band {_CUMULATIVE_FRAME}) - _n AS _start
            FROM (
                SELECT {parent_keys}, _rows, _count, _total, {_band(resolution)} AS _band, sum(_n) AS _n, count(*) AS _values
                FROM {filtered_sql} GROUP BY ALL))
        WHERE {_contains_target_rank(fractions)}
    """
    return _join_bucket_values(filtered_sql, buckets_sql, keys, resolution)


def _join_bucket_values(
    counts_sql: str, buckets_sql: str, keys: Sequence[str], resolution: int
) -> str:
    join_keys = (*keys, "_column")
    return f"""
        SELECT {", ".join(f"counted.{name}" for name in join_keys)}, _value, counted._n,
            band._rows, band._count, band._total, band._values, band._start AS _base
        FROM {counts_sql} counted JOIN ({buckets_sql}) band
            ON {" AND ".join(f"counted.{name} <=> band.{name}" for name in join_keys)} AND _band <=> {_band(resolution)}
    """


def _rank_within_buckets(filtered_sql: str, keys: Sequence[str]) -> str:
    """Build SQL that ranks the values in the target buckets, in the format of `_select_target_ranks`."""
    window_spec = f"PARTITION BY {', '.join(keys)}, _column, _base ORDER BY _value"
    return f"SELECT *, _base + sum(_n) OVER ({window_spec} {_CUMULATIVE_FRAME}) - _n AS _start FROM ({filtered_sql})"


def _band(resolution: int) -> str:
    return f"floor(signum(_value) * log1p(abs(_value)) * {resolution})"


def _contains_target_rank(fractions: Fractions) -> str:
    conditions = (
        _contains_rank(rounding, fraction)
        for fraction in fractions.values()
        for rounding in ("floor", "ceil")
    )
    return " OR ".join(["_count = 0", *conditions])


def _summaries(
    ranked_sql: str, keys: Sequence[str], columns: Sequence[str], fractions: Fractions
) -> str:
    structs = (
        f"{_summary(index, fractions)} AS {name}" for index, name in enumerate(columns)
    )
    return f"SELECT {', '.join(keys)}, max(_rows) AS row_count, {', '.join(structs)} FROM ({ranked_sql}) GROUP BY ALL"


def _summary(column_index: int, fractions: Fractions) -> str:
    """Build the SQL aggregate for one column's struct of count, mean and quantiles."""

    def max_if(value: str, condition: str = "true") -> str:
        return f"max(if(_column = {column_index} AND {condition}, {value}, NULL))"

    def interpolate_quantile(fraction: float) -> str:
        lower, upper = (
            max_if("_value", _contains_rank(rounding, fraction))
            for rounding in ("floor", "ceil")
        )
        return f"{lower} + ({upper} - {lower}) * ({max_if(_position(fraction))} % 1)"

    fields = {"count": max_if("_count"), "mean": max_if("try_divide(_total, _count)")}
    fields |= {
        name: interpolate_quantile(fraction) for name, fraction in fractions.items()
    }
    return f"struct({', '.join(f'{sql} AS {name}' for name, sql in fields.items())})"


def _position(fraction: float) -> str:
    return f"(_count - 1) * double({fraction})"


def _contains_rank(rounding: str, fraction: float) -> str:
    """Build a SQL predicate for whether the row's `_n` ranks include a quantile position's floor or ceiling."""
    rank = f"{rounding}({_position(fraction)})"
    return f"_start <= {rank} AND {rank} < _start + _n"
