"""Tests for the skew and graph operators, checked against plain Python results."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from zonetally.operators import graphs, skew


@pytest.fixture
def uncoalesced(spark):
    """Use eight shuffle partitions without AQE coalescing, so small shuffles mimic large ones."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
    }
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for setting in overrides.items():
        spark.conf.set(*setting)
    yield
    for setting in original_conf.items():
        spark.conf.set(*setting)


def largest_partition_share(df) -> float:
    partition_sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_running_totals_spread_hot_key_across_partitions(spark, uncoalesced):
    rng = Random(0)
    rows = [
        (rng.choice(["hot"] * 8 + ["a", None]), n, rng.randrange(5))
        for n in range(2000)
    ]
    totals = Counter()
    running_totals = Counter()
    expected = []
    for key, _, amount in rows:
        totals[key] += amount
    for key, row_index, amount in rows:
        running_totals[key] += amount
        expected.append((key, row_index, amount, running_totals[key], totals[key]))
    df = spark.createDataFrame(rows, "key string, n int, amount int")
    result_df = skew.with_running_totals(df, ["key"], ["n"], ["amount"])
    assert_same_rows(result_df.collect(), expected)
    assert largest_partition_share(result_df) < 0.5


def test_non_broadcast_lookup_join_spreads_hot_key_across_partitions(
    spark, uncoalesced, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "STRETCH_ROWS", 16)
    facts_df = spark.range(2000).select(
        F.greatest(F.col("id") - 1990, F.lit(0)).alias("id")
    )
    result_df = skew.join_lookup(
        facts_df, spark.range(5).withColumn("twice", F.col("id") * 2), ["id"], "left"
    )
    expected = [(0, 0)] * 1991 + [(n, 2 * n if n < 5 else None) for n in range(1, 10)]
    assert_same_rows(result_df.collect(), expected)
    assert largest_partition_share(result_df) < 0.3


def test_find_roots_handles_long_and_branching_chains(spark):
    parents = {node: node - 1 for node in range(1, 300)} | dict.fromkeys(
        range(300, 400), 150
    )
    edges_df = spark.createDataFrame([*parents.items(), (-1, -2)], ["node", "parent"])
    result_df = graphs.find_roots(edges_df)
    expected = [(node, 0, parent + 1) for node, parent in parents.items()]
    assert_same_rows(result_df.collect(), [*expected, (-1, -2, 1)])


@pytest.mark.parametrize("last_pass_edges", [0, 1000])
def test_connected_components_of_path_star_and_isolated_nodes(
    spark, monkeypatch, last_pass_edges
):
    monkeypatch.setattr(graphs, "LAST_PASS_EDGES", last_pass_edges)
    path_edges = [(node, node + 1) for node in range(200)]
    star_edges = [(300, node) for node in range(300, 400)]
    nodes_df = spark.range(400).toDF("node")
    result_df = graphs.connected_components(
        nodes_df, spark.createDataFrame(path_edges + star_edges, ["a", "b"])
    )
    members_df = result_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node"))
    )
    expected = [range(201), range(300, 400), *[[node] for node in range(201, 300)]]
    assert_same_rows([row[1] for row in members_df.collect()], map(list, expected))
