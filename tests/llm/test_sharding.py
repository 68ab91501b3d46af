"""Test key distribution, rebalancing and slot assignment in rendezvous sharding."""

import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, spark_partition_id

from jobmart.llm import __main__ as command_line
from jobmart.llm import jobs
from jobmart.llm.sampling import uniform
from jobmart.llm.sharding import assign_shards, shard_for_key
from tests.llm.corpus import (
    make_documents_df,
    preserves_clashing_columns,
    with_clashing_columns,
)
from tests.support import collect_dicts, collect_tuples

KEY_COUNT = 20_000


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_distribution_matches_weights_and_rebalancing_is_minimal(spark):
    weights_by_scenario = {
        "before": [1, 2, 1, 4],
        "grown": [1, 2, 1, 4, 2],
        "heavier": [3, 2, 1, 4],
        "retired": [1, 0, 1, 4],
    }
    rows = collect_dicts(
        spark.range(KEY_COUNT).select(
            *(
                shard_for_key(col("id"), w).alias(name)
                for name, w in weights_by_scenario.items()
            )
        )
    )
    for name, weights in weights_by_scenario.items():
        counts = Counter(row[name] for row in rows)
        fractions = [counts[shard] / KEY_COUNT for shard in range(len(weights))]
        assert fractions == pytest.approx(
            [weight / sum(weights) for weight in weights], abs=0.012
        )
    assert {row["grown"] for row in rows if row["grown"] != row["before"]} == {4}
    assert {row["heavier"] for row in rows if row["heavier"] != row["before"]} == {0}
    assert {row["before"] for row in rows if row["retired"] != row["before"]} == {1}


def test_slots_are_independent_of_partitioning_and_large_shard_spans_partitions(spark):
    keys_df = spark.range(3000).toDF("doc_id")
    expected = collect_tuples(assign_shards(keys_df, [10, 1, 1]))
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "13")
    sharded_df = assign_shards(
        session.range(3000, numPartitions=5).selectExpr("int(id) AS doc_id"), [10, 1, 1]
    )
    rows = collect_dicts(sharded_df.withColumn("task", spark_partition_id()))
    assert (
        sorted((row["doc_id"], row["shard"], row["slot"]) for row in rows) == expected
    )
    assert_contiguous_slots(rows)
    assert max(Counter(row["task"] for row in rows).values()) < 3000 / 5


@pytest.mark.parametrize("broadcast_bytes", [0, 2**26])
def test_slot_assignment_splits_skewed_keys_across_partitions(spark, broadcast_bytes):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.jobmart.broadcastBytes", broadcast_bytes)
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id) END AS source"
    skewed_df = session.range(9000, numPartitions=16).selectExpr(
        key_expr, "map('a', 1) AS extra"
    )
    sharded_df = assign_shards(skewed_df, [1, 2], key="source")
    rows = collect_dicts(
        sharded_df.select(
            "*", spark_partition_id().alias("task"), uniform("source").alias("order")
        )
    )
    assert (
        len(rows) == 9000
        and len({(row["source"], row["shard"]) for row in rows}) == 3002
    )
    assert_contiguous_slots(rows)
    sort_keys = [
        (row["shard"], row["order"])
        for row in sorted(rows, key=lambda row: (row["shard"], row["slot"]))
    ]
    assert sort_keys == sorted(sort_keys)
    assert max(Counter(row["task"] for row in rows).values()) < 9000 / 4


def test_null_and_duplicate_keys_are_sharded_consistently(spark):
    docs_df = make_documents_df(
        spark, [(None, None), (None, "x" * 10**6), (7, ""), (7, ""), (8, "a")]
    )
    rows = collect_dicts(
        assign_shards(with_clashing_columns(docs_df, "shard", "slot"), [1] * 50)
    )
    assert len(rows) == 5 and preserves_clashing_columns(rows)
    assert len({(row["doc_id"], row["shard"]) for row in rows}) == 3
    assert_contiguous_slots(rows)
    assert assign_shards(docs_df.limit(0), [1]).isEmpty()


@pytest.mark.parametrize("weights", [[], [0], [1, -1], [float("nan")], [float("inf")]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        shard_for_key(col("id"), weights)


def test_shards_all_sample_documents(spark, sample_dir, sample_docs):
    rows = collect_dicts(jobs.shard_documents(spark, sample_dir))
    texts = {doc_id: doc["text"].encode() for doc_id, doc in sample_docs.items()}
    assert sorted((row["doc_id"], row["size"], row["text_crc32"]) for row in rows) == [
        (doc_id, len(text) + 16, zlib.crc32(text))
        for doc_id, text in sorted(texts.items())
    ]
    assert {row["shard"] for row in rows} == set(range(40))
    assert {
        row["grown_shard"] for row in rows if row["grown_shard"] != row["shard"]
    } == {40}
    assert_contiguous_slots(rows)


def test_cli_forwards_options_and_saves_result(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(command_line, "get_session", lambda: spark)
    command_line.main(
        ["shard_documents", sample_dir, "--shards", "3", "--save", f"{tmp_path}/result"]
    )
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/result").select("shard").distinct()
    ) == [(0,), (1,), (2,)]
