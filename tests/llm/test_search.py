"""Test top-k inner product search against a brute-force baseline."""

import math

import numpy as np
import pyarrow as pa
import pytest

from candlemill.llm.search import _score_candidates, quantize, find_top_inner_products
from candlemill.runtime import create_local_df
from tests.compare import collect_rows
from tests.llm.corpus import with_conflicting_columns

SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, items, k):
    results = []
    for query_id, query in queries:
        scores = sorted(
            (-sum(a * b for a, b in zip(query, item)), item_id)
            for item_id, item in items
            if item_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        ]
    return sorted(results)


def vectors(kind):
    rng = np.random.default_rng(0)
    normal = rng.normal(size=(600, 6))
    centroids = np.repeat(
        normal[:12] / np.linalg.norm(normal[:12], axis=1, keepdims=True), 50, axis=0
    )
    return {
        "skewed lengths": normal * rng.lognormal(4, 1.5, (600, 1)),
        "tight clusters": centroids * 1000 + normal * 25,
        "ties and zeros": rng.integers(-1, 2, (600, 3)),
        "beyond doubles": 10**8 + rng.integers(0, 3, (600, 6)),
        "near the limit": 10**9 + rng.integers(0, 3, (600, 6)),
    }[kind].astype(np.int64)


@pytest.mark.parametrize(
    "kind",
    [
        "skewed lengths",
        "tight clusters",
        "ties and zeros",
        "beyond doubles",
        "near the limit",
    ],
)
def test_pruned_search_matches_brute_force(spark, kind):
    items = list(enumerate(vectors(kind).tolist()))
    queries = [*items[::13], (-1, [-value for value in items[0][1]])]
    dfs = (create_local_df(spark, rows, SCHEMA) for rows in (queries, items))
    assert collect_rows(
        find_top_inner_products(*dfs, k=5, bucket_size=110, block_size=16)
    ) == brute_force_top_k(queries, items, 5)


def test_high_thresholds_prune_by_coordinate_and_low_thresholds_by_norm():
    items = pa.table(
        {
            "vector": [[0, 100], [99, 0], [-98, 0], [10, 0]],
            "length": [100.0, 99.0, 98.0, 10.0],
        }
    )
    queries = pa.table(
        {"vector": [[10, 0]] * 3, "length": [10.0] * 3, "floor": [200, 950, 1001]}
    )
    scores_by_query = {
        query: scores.tolist() for query, _, scores in _score_candidates(queries, items)
    }
    assert scores_by_query == {0: [0, 990, -980], 1: [990]}


def test_handles_edge_case_vectors_and_buckets_smaller_than_k(spark):
    valid_rows = [(0, [1.0, -0.0001]), (1, [0.5]), (2, []), (3, [-2.0, 1.0, 1.0])]
    invalid_rows = [
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan]),
        (7, [-math.inf]),
        (8, [1e30]),
        (None, [1.0]),
    ]
    df = create_local_df(
        spark,
        [*valid_rows, valid_rows[0], (1, [0.75]), *invalid_rows],
        "vec_id long, embedding array<float>",
    )
    df = with_conflicting_columns(
        df.select("vec_id", quantize("embedding").alias("vector")),
        "length",
        "floor",
        "score",
    )
    expected = [(0, [1024, -1]), (1, [512]), (2, []), (3, [-2048, 1024, 1024])]
    assert collect_rows(
        find_top_inner_products(df, df, bucket_size=2)
    ) == brute_force_top_k(expected, expected, 10)


def test_large_vector_scores_saturate_instead_of_overflowing(spark):
    df = create_local_df(
        spark, [(0, [2**40]), (1, [2**50]), (2, [3]), (3, [-(2**50)])], SCHEMA
    )
    result_df = find_top_inner_products(df.filter("vec_id = 0"), df)
    assert collect_rows(result_df, "vec_id", "score") == [
        (1, 2**63 - 1),
        (2, 3 * 2**40),
        (3, 1 - 2**63),
    ]


def test_empty_queries_or_items_return_no_rows(spark):
    empty_df = create_local_df(spark, [], SCHEMA)
    vectors_df = create_local_df(spark, [(1, [1]), (2, [2])], SCHEMA)
    assert (
        find_top_inner_products(empty_df, vectors_df).count()
        == find_top_inner_products(vectors_df, empty_df).count()
        == 0
    )
