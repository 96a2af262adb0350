"""Test similarity searches against a brute-force all-pairs comparison."""

import math

import numpy as np
import pandas as pd
import pytest

from candlemill.analytics import queries
from candlemill.analytics.similarity import (
    HyperplaneHashing,
    find_correlated_pairs,
    find_similar_pairs,
)
from tests.builders import make_bar, make_bars_df, weekdays
from tests.compare import load_return_matrix, collect_rows


def make_bars_from_closes(spark, closes: pd.DataFrame):
    """Create one bar per closing price from a date-by-instrument matrix."""
    return make_bars_df(
        spark,
        [
            make_bar(isin, day, "09:00", price)
            for (day, isin), price in closes.stack().items()
        ],
    )


def compute_returns(closes: pd.DataFrame) -> pd.DataFrame:
    returns = closes / closes.ffill().shift() - 1
    return returns.where(returns.abs() <= 0.2)


def get_pairs_above_threshold(scores: pd.DataFrame, threshold: float) -> dict:
    return {
        (a, b): score
        for (a, b), score in scores.stack().items()
        if a < b and score >= threshold
    }


def compute_cosine_similarities(returns: pd.DataFrame) -> pd.DataFrame:
    isins = list(returns.columns[returns.count() >= 40])
    vectors = returns[isins].fillna(0)
    unit_vectors = (vectors / np.linalg.norm(vectors, axis=0)).to_numpy()
    return pd.DataFrame(unit_vectors.T @ unit_vectors, index=isins, columns=isins)


@pytest.fixture(scope="module")
def closes() -> pd.DataFrame:
    """Generate closes with gaps for 600 instruments: a third in one correlated cluster, the rest in small clusters."""
    rng = np.random.default_rng(7)
    cluster_ids = np.concatenate([np.zeros(200, int), rng.integers(1, 40, 400)])
    returns = rng.normal(0, 0.02, (60, 40))[:, cluster_ids] + rng.normal(
        0, 0.008, (60, 600)
    )
    is_missing = rng.random((60, 600)) < rng.random(600) ** 4 / 2
    prices = np.where(is_missing, np.nan, 50 * np.cumprod(1 + returns, axis=0))
    return pd.DataFrame(
        prices, index=weekdays(60), columns=[f"I{i}" for i in range(600)]
    )


@pytest.mark.parametrize("block_size", [70, 4096])
def test_correlated_pairs_match_brute_force(spark, closes, block_size):
    expected = get_pairs_above_threshold(
        compute_returns(closes).corr(min_periods=40), 0.8
    )
    actual = collect_rows(
        find_correlated_pairs(
            make_bars_from_closes(spark, closes), block_size=block_size
        ),
        "isin_a",
        "isin_b",
        "correlation",
    )
    assert len(actual) == len(expected) > 1000
    assert {(a, b): correlation for a, b, correlation in actual} == pytest.approx(
        expected, abs=1e-12
    )


def test_pair_with_zero_variance_on_overlapping_days_is_excluded(spark):
    closes = pd.DataFrame(10.0, index=weekdays(50), columns=["A", "B"])
    closes.iloc[:3] = [[9.0, np.nan], [11.0, np.nan], [10.0, np.nan]]
    closes.iloc[-2:] = [[np.nan, 9.5], [np.nan, 10.5]]
    assert find_correlated_pairs(make_bars_from_closes(spark, closes)).isEmpty()


@pytest.mark.parametrize("bucket_size", [20, 2048])
def test_lsh_has_high_recall_and_no_false_positives(spark, closes, bucket_size):
    expected = get_pairs_above_threshold(
        compute_cosine_similarities(compute_returns(closes)), 0.8
    )
    actual = collect_rows(
        find_similar_pairs(
            make_bars_from_closes(spark, closes), bucket_size=bucket_size
        )
    )
    assert len({(a, b) for a, b, _ in actual}) == len(actual) >= 0.97 * len(expected)
    assert all(
        math.isclose(similarity, expected[a, b], abs_tol=1e-12)
        for a, b, similarity in actual
    )


@pytest.mark.parametrize("market", ["odd_market", "sample_market", "empty_market"])
def test_approx_similar_instruments_has_correct_scores_and_high_recall(
    spark, request, market
):
    data_dir = request.getfixturevalue(market)
    expected = get_pairs_above_threshold(
        compute_cosine_similarities(load_return_matrix(data_dir)), 0.8
    )
    actual = {
        (a, b): similarity
        for a, b, similarity in collect_rows(
            queries.approx_similar_instruments(spark, data_dir)
        )
    }
    assert actual == pytest.approx({pair: expected[pair] for pair in actual})
    assert len(actual) >= 0.9 * len(expected)


def test_lsh_comparison_count_grows_subquadratically():
    def estimate_comparisons(num_instruments):
        lsh = HyperplaneHashing.sized_for(num_instruments, 0.8, 2048, 0.005)
        return lsh.tables * num_instruments**2 / 2**lsh.bits

    assert (
        estimate_comparisons(100_000_000) / estimate_comparisons(1_000_000) < 100**1.5
    )
