"""Test the generic operators against brute-force reference implementations."""

import random
from collections import Counter
from fractions import Fraction
from itertools import pairwise

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from candlemill.operators.components import with_component
from candlemill.operators.relational import join_null_safe, union_by_name
from candlemill.operators.running import exact_quantile, with_running_totals
from candlemill.operators.skew import join_group_aggregates
from candlemill.runtime import create_local_df
from tests.compare import assert_same_rows, collect_rows


def test_union_fills_missing_columns_with_null(spark):
    dfs = [
        create_local_df(spark, [(1, "x")], "a int, b string"),
        create_local_df(spark, [("y", 2)], "b string, c int"),
    ]
    assert collect_rows(union_by_name(dfs)) == [(1, "x", None), (None, "y", 2)]


def test_null_safe_join_matches_null_keys(spark):
    left = create_local_df(spark, [(None, 1), ("k", 2)], "key string, a int")
    right = create_local_df(spark, [(None, 3)], "key string, b int")
    assert collect_rows(join_null_safe(left, right, ["key"])) == [(None, 1, 3)]


@pytest.mark.usefixtures("cluster_like")
@pytest.mark.parametrize("payload", ["id", "0"])
def test_salted_join_matches_plain_join_and_splits_hot_key(spark, payload):
    df = spark.range(3000, numPartitions=20).selectExpr(
        "if(id % 3 = 0, -1, id % 100) AS key", f"{payload} AS value"
    )
    group_counts = df.groupBy("key").count().filter("key <> 1")
    joined = join_group_aggregates(
        df, group_counts, ["key"], size="count", rows_per_salt=40
    )
    assert_same_rows(joined, df.join(group_counts, "key"))
    key_partitions = joined.select("key", spark_partition_id()).collect()
    assert (
        max(
            Counter(
                partition_id for key, partition_id in key_partitions if key == -1
            ).values()
        )
        < 500
    )


@pytest.mark.usefixtures("cluster_like")
def test_running_totals_accumulate_across_range_partitions(spark):
    rng = random.Random(3)
    rows = [
        (rng.choice(["hot", "hot", None, "cold"]), position, rng.randint(-5, 50))
        for position in range(3000)
    ]
    running_totals, group_totals = [], Counter()
    for group, position, amount in reversed(rows):
        group_totals[group] += amount
        running_totals.append((position, group, group_totals[group]))

    df = create_local_df(spark, rows, "kind string, place int, amount bigint")
    actual = with_running_totals(df, ["kind"], [desc("place")], ["amount"])
    expected = sorted(
        (position, value, group_totals[group])
        for position, group, value in running_totals
    )
    assert collect_rows(actual, "place", "running_amount", "total_amount") == expected


@pytest.mark.usefixtures("cluster_like")
def test_quantiles_are_exact_for_every_group_size(spark):
    rng = random.Random(4)
    groups = {
        size: sorted(rng.randint(0, 400) for _ in range(size))
        for size in (1, 2, 3, 100, 101, 2000)
    }
    df = create_local_df(
        spark,
        [(size, value) for size in groups for value in groups[size]],
        "size int, value int",
    )
    histogram = with_running_totals(
        df.groupBy("size", "value").count(), ["size"], ["value"], ["count"]
    )
    actual = histogram.groupBy("size").agg(
        exact_quantile("value", "count", Fraction(1, 2)).alias("median"),
        exact_quantile("value", "count", Fraction(99, 100)).alias("p99"),
    )
    expected = [
        (n, values[(n + 1) // 2 - 1], values[(99 * n + 99) // 100 - 1])
        for n, values in groups.items()
    ]
    assert collect_rows(actual) == expected


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    edges = [
        *pairwise(rng.sample(range(150), 150)),
        *((299, leaf) for leaf in range(200, 299)),
        *((rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(120)),
        (170, 170),
        (171, None),
    ]
    labels = list(range(500))
    for src, dst in edges[:-1]:
        merged_labels = {labels[src], labels[dst]}
        labels = [
            min(merged_labels) if label in merged_labels else label for label in labels
        ]

    actual = with_component(
        spark.range(500),
        "id",
        create_local_df(spark, edges * 2, "a bigint, b bigint"),
        "component",
    )
    assert collect_rows(actual) == list(enumerate(labels))
