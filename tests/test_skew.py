"""Test the skew-handling operators against Spark built-ins that process each key in a single task."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lag,
    lead,
    row_number,
    spark_partition_id,
    struct,
)

from jobmart.operators import quantiles, skew
from jobmart.operators.quantiles import exact_quantiles
from jobmart.operators.sequences import (
    SLICE,
    number_rows,
    slice_hot_keys,
    with_adjacent_rows,
)
from jobmart.operators.skew import (
    BROADCAST_SETTING,
    SizedTable,
    hot_keys,
    latest_per_key,
    lookup_join,
    sieve,
)
from tests.support import assert_same_rows, collect_dicts, physical_plan, collect_tuples

ROWS = 30_000


@pytest.fixture
def skewed(spark):
    """Return skewed rows: a third have the key 'hot', a sixth have a null key, and the rest span many keys."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 6 != 1 THEN string(id % 1000) END AS key"
    return spark.range(ROWS).selectExpr("id", key_expr, "hash(id) % 5 AS moment")


@pytest.fixture
def names(spark):
    return spark.createDataFrame(
        pa.table({"key": ["hot", "hot", None, "2", "unused"], "name": list("abcde")})
    )


def test_detects_and_sizes_hot_keys(skewed):
    assert sorted(hot_keys(skewed, ["key"]).values()) == [5, 10]
    assert hot_keys(skewed, ["id"]) == {}
    assert hot_keys(skewed.limit(0), ["key"]) == {}


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(skewed, names, no_broadcasts, how):
    expected_df = skewed.join(
        names.toDF("other", "name"), col("key").eqNullSafe(col("other")), how
    ).drop("other")
    assert collect_tuples(lookup_join(skewed, names, ["key"], how)) == collect_tuples(
        expected_df
    )


def test_salted_lookup_distributes_hot_key_across_partitions(
    skewed, names, no_broadcasts, settings
):
    settings({"spark.sql.adaptive.enabled": "false"})
    joined_df = lookup_join(skewed, names, ["key"]).withColumn(
        "task", spark_partition_id()
    )
    partition_sizes = [
        size
        for _, size in collect_tuples(
            joined_df.where("name = 'a'").groupBy("task").count()
        )
    ]
    assert sum(partition_sizes) == ROWS // 3
    assert max(partition_sizes) < sum(partition_sizes) / 2


def test_salted_lookup_preserves_maps_variants_and_dotted_column_names(
    skewed, names, no_broadcasts
):
    extra_exprs = (
        "struct(map('n', id) AS tags) AS nested",
        "parse_json(string(id)) AS parsed",
        "id AS `a.b`",
    )
    joined_df = lookup_join(skewed.selectExpr("key", *extra_exprs), names, ["key"])
    preserved_df = joined_df.where(
        "nested.tags.n = `a.b` AND bigint(parsed) = `a.b`"
    ).select("`a.b`", "name")
    assert collect_tuples(preserved_df) == collect_tuples(
        lookup_join(skewed, names, ["key"]), "id", "name"
    )


def test_lookup_broadcasts_only_within_size_threshold(skewed, names, settings):
    lookup = SizedTable.of(names)
    for threshold, is_broadcast in ((lookup.bytes, True), (lookup.bytes - 1, False)):
        settings(
            {
                BROADCAST_SETTING: str(threshold),
                "spark.sql.autoBroadcastJoinThreshold": "-1",
            }
        )
        assert (
            "SortMergeJoin" not in physical_plan(lookup_join(skewed, lookup, ["key"]))
        ) == is_broadcast


def test_latest_per_key_deduplicates_before_shuffle(skewed):
    latest_df = latest_per_key(skewed, ["key"], ["id"])
    assert "Partial" in physical_plan(latest_df)
    assert collect_tuples(latest_df, "key", "id") == collect_tuples(
        skewed.groupBy("key").max("id")
    )


def test_adjacent_rows_match_lag_and_lead_across_slice_boundaries(skewed):
    order_cols = ["moment", "id"]
    value = struct("id")
    sliced_df = slice_hot_keys(skewed, ["key"], order_cols)
    assert (
        max(
            size for *_, size in collect_tuples(sliced_df.groupBy("key", SLICE).count())
        )
        < ROWS / 15
    )

    window = Window.partitionBy("key").orderBy(*order_cols)
    for subset_df in (sliced_df, sliced_df.where("moment IN (-3, 2) AND id % 7 = 0")):
        expected_df = subset_df.select(
            "id",
            row_number().over(window),
            count("*").over(Window.partitionBy("key")),
            lag("id").over(window),
            lead("id").over(window),
        )
        adjacent_df = with_adjacent_rows(subset_df, ["key"], order_cols, value)
        actual_df = adjacent_df.selectExpr(
            "id",
            "position",
            "key_rows",
            "previous.id AS before",
            "following.id AS after",
        )
        assert collect_tuples(actual_df) == collect_tuples(expected_df)


def test_row_numbers_are_consecutive_across_range_partitions(spark, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    assert collect_tuples(number_rows(spark.range(500), [desc("id")], "rank")) == [
        (id_, 500 - id_) for id_ in range(500)
    ]


@pytest.mark.parametrize(
    ("size_limit", "band_limit"),
    [("1000000", 10**6), ("-1", 10**6), ("-1", 3)],
    ids=["sorted", "banded", "refined"],
)
def test_exact_quantiles_match_numpy(
    spark, settings, monkeypatch, size_limit, band_limit
):
    monkeypatch.setattr(quantiles, "MAX_BAND_VALUES", band_limit)
    settings({BROADCAST_SETTING: size_limit})
    rng = random.Random(1)
    groups = {
        "one": [5.0],
        "two": [1.01, 1.02],
        "no values": [None, None],
        "signs": [-1e9, -0.01, -0.0, 0.0, 0.01, 1e10, None],
        "ties": [7.0] * 50 + [8.0],
        "one band": [100_000 + rng.random() for _ in range(501)],
        None: [rng.lognormvariate(11, 1) for _ in range(4000)],
    }
    rows = [
        {"key": key, "pay": pay, "copies": rng.randint(1, 3)}
        for key, values in groups.items()
        for pay in values
    ]
    probabilities = {"low": 0.0, "q1": 0.25, "median": 0.5, "p99": 0.99, "high": 1.0}

    def compute_expected_stats(key):
        repeated = [
            row["pay"]
            for row in rows
            if row["key"] == key
            for _ in range(row["copies"])
        ]
        values = [pay for pay in repeated if pay is not None]
        stats = (
            [np.mean(values), *np.quantile(values, list(probabilities.values()))]
            if values
            else [None] * 6
        )
        stats_by_name = dict(zip(("mean", *probabilities), np.array(stats).tolist()))
        return {
            "key": key,
            "row_count": len(repeated),
            "count": len(values),
            **stats_by_name,
        }

    result_df = exact_quantiles(
        spark.createDataFrame(pa.Table.from_pylist(rows)),
        ["key"],
        ["pay"],
        probabilities,
        "copies",
    )
    assert_same_rows(
        collect_dicts(result_df.select("key", "row_count", "pay.*")),
        [compute_expected_stats(key) for key in groups],
    )


@pytest.mark.parametrize(
    "other", [[{"a": 1, "b": 2.001}], [{"a": None, "b": 2.0}], [{"a": 1, "c": 2.0}], []]
)
def test_assert_same_rows_detects_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_rows([{"a": 1, "b": 2.0}], other)


@pytest.mark.parametrize(
    ("words", "most"), [(skew.SIEVE_WORDS, 310), (64, 3000), (1, ROWS)]
)
def test_bloom_filter_has_no_false_negatives_at_any_bitmap_size(
    skewed, monkeypatch, words, most
):
    monkeypatch.setattr(skew, "SIEVE_WORDS", words)
    matches_df = skewed.where("id % 100 = 1")
    filtered_rows = collect_tuples(sieve(skewed, matches_df.select("key", "id")))
    assert set(collect_tuples(matches_df)) <= set(filtered_rows)
    assert len(set(filtered_rows)) == len(filtered_rows) <= most
