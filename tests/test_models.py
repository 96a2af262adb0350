"""Test models against holdout data, brute-force references and synthetic patterns."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from candlemill.model import DAY_KEY, PRICE_COLUMNS
from candlemill.models import queries
from candlemill.models.anomalies import score_daily_anomalies
from candlemill.models.forecasts import forecast_large_moves, forecast_volumes
from candlemill.models.segments import build_hourly_profiles, cluster_profiles
from candlemill.operators.sql import INSTRUMENT_WINDOW, DAILY_RETURNS, USABLE_BARS
from candlemill.sources.tables import read_live_bars
from tests.builders import make_bar, make_bars_df, weekdays
from tests.compare import assert_same_rows, load_return_matrix, collect_rows, run_sql

CUTOFF = queries.FIRST_HELD_OUT_DATE


def build_holdout_sql(columns: str, min_history: int) -> str:
    return f"""SELECT isin, trade_date, {columns} FROM ({DAILY_RETURNS})
        QUALIFY row_number() OVER ({INSTRUMENT_WINDOW}) > {min_history} AND trade_date >= DATE '{CUTOFF}'"""


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


@pytest.fixture(params=["odd_market", "sample_market"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_volume_forecast_beats_naive_baseline(spark, data_dir):
    result = queries.volume_forecast(spark, data_dir)
    expected_columns = f"ln(1 + volume) AS actual_log_volume, lag(ln(1 + volume)) OVER ({INSTRUMENT_WINDOW}) AS naive_log_volume"
    assert_same_rows(
        result.drop("predicted_log_volume"),
        run_sql(build_holdout_sql(expected_columns, 5), data_dir),
    )
    predictions = to_pandas(result)
    naive_error = np.linalg.norm(
        predictions.naive_log_volume - predictions.actual_log_volume
    )
    assert (
        np.linalg.norm(predictions.predicted_log_volume - predictions.actual_log_volume)
        <= 0.9 * naive_error
    )


@pytest.mark.parametrize(
    ("forecast", "history"), [(forecast_volumes, 5), (forecast_large_moves, 10)]
)
@pytest.mark.parametrize("training_rows", [0, 2, 20])
def test_model_is_fitted_with_two_or_more_training_rows(
    spark, caplog, forecast, history, training_rows
):
    days = weekdays(history + training_rows + 4)
    bars = [
        make_bar("A", day, "09:00", 10.0 + n // 2 % 2, traded_volume=10 ** (2 + n % 2))
        for n, day in enumerate(days)
    ]
    predictions = to_pandas(forecast(make_bars_df(spark, bars), days[-4])).iloc[:, -1]
    assert np.isfinite(predictions).all() and len(predictions) == 4
    assert ("running average" in caplog.text) == (training_rows == 0)
    # Labels alternate daily. A fitted model captures this pattern; the running-average fallback cannot.
    assert training_rows < 20 or np.ptp(predictions) > 0.8


def test_large_move_classifier_auc_and_calibration(spark, sample_market):
    predictions = to_pandas(queries.large_move_classifier(spark, sample_market))
    positives = predictions.probability[predictions.large_move].to_numpy()
    negatives = predictions.probability[~predictions.large_move].to_numpy()
    assert (positives[:, None] > negatives).mean() >= 0.65
    assert predictions.probability.mean() == pytest.approx(
        predictions.large_move.mean(), abs=0.1
    )


def test_every_holdout_day_has_a_probability(spark, odd_market):
    result = queries.large_move_classifier(spark, odd_market)
    expected = run_sql(
        build_holdout_sql("abs(daily_return) > 0.02 AS large_move", 10), odd_market
    )
    assert_same_rows(result.drop("probability"), expected)
    assert to_pandas(result).probability.between(0, 1).all()


@pytest.mark.parametrize(
    ("forecast", "column"),
    [(forecast_volumes, "predicted_log_volume"), (forecast_large_moves, "probability")],
)
def test_forecast_has_no_lookahead_bias(spark, odd_market, forecast, column):
    day = lit(date(2022, 7, 12))
    bars = read_live_bars(spark, odd_market)
    factor = when(col("trade_date") >= day, 3).otherwise(1)
    perturbed_bars = bars.withColumns(
        {name: col(name) * factor for name in (*PRICE_COLUMNS, "traded_volume")}
    )
    expected, actual = (
        forecast(source, CUTOFF).where(col("trade_date") <= day)
        for source in (bars, perturbed_bars)
    )
    assert_same_rows(actual.select(*DAY_KEY, column), expected.select(*DAY_KEY, column))


def test_forecasts_fall_back_to_running_average_without_training_data(spark):
    bars = make_bars_df(spark, [make_bar("A", day) for day in weekdays(11, CUTOFF)])
    assert to_pandas(
        forecast_volumes(bars, CUTOFF)
    ).predicted_log_volume.to_list() == pytest.approx([math.log(101)] * 6)
    assert collect_rows(forecast_large_moves(bars, CUTOFF), "probability") == [(0.05,)]


def test_segments_are_compact_and_converged(spark, sample_market):
    counts = run_sql(
        f"SELECT isin, minute_no // 60 AS hour_no FROM ({USABLE_BARS})", sample_market
    ).to_pandas()
    counts = pd.crosstab(counts["isin"], counts.hour_no)
    counts = counts[counts.sum(axis=1) >= 50]
    profiles = counts.div(counts.sum(axis=1), axis=0)
    actual = (
        to_pandas(queries.trading_pattern_segments(spark, sample_market))
        .set_index("isin")
        .sort_index()
    )
    assert actual.bars.to_dict() == counts.sum(axis=1).to_dict()
    assert actual.peak_hour.to_dict() == counts.idxmax(axis=1).to_dict()

    centroids = profiles.groupby(actual.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert actual.centre_distance.to_numpy() == pytest.approx(
        distances[np.arange(len(actual)), actual.segment]
    )
    assert (distances.argmin(axis=1) == actual.segment).mean() >= 0.95
    assert (actual.centre_distance**2).sum() <= (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum() / 2


def test_identical_profiles_share_one_segment(spark):
    bars = make_bars_df(
        spark,
        [make_bar(isin) for isin in "AB" for _ in range(50)] + [make_bar("too quiet")],
    )
    assert collect_rows(cluster_profiles(build_hourly_profiles(bars))) == [
        ("A", 50, 9, 0, 0.0),
        ("B", 50, 9, 0, 0.0),
    ]


def test_return_factors_match_svd(spark, data_dir):
    returns = load_return_matrix(data_dir).T
    returns = returns[
        (returns.count(axis=1) >= 40) & (returns.abs().sum(axis=1) > 0)
    ].dropna(axis=1, how="all")
    vectors = returns.fillna(0).to_numpy()
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

    actual = to_pandas(queries.return_factors(spark, data_dir))
    weights = actual.pivot(index="trade_date", columns="factor_no", values="weight")
    explained_shares = actual.groupby("factor_no").explained_share.first().to_numpy()
    assert list(weights.index) == list(returns.columns)
    assert (weights.T @ weights).to_numpy() == pytest.approx(np.eye(3), abs=1e-9)
    assert explained_shares == pytest.approx(
        ((vectors @ weights.to_numpy()) ** 2).mean(axis=0)
    )
    assert explained_shares == pytest.approx(
        np.linalg.svd(vectors, compute_uv=False)[:3] ** 2 / len(vectors)
    )


def run_garch(returns: list[float], alpha: float, beta: float) -> tuple[float, float]:
    variance = long_run_variance = sum(value * value for value in returns) / len(
        returns
    )
    log_likelihood = 0.0
    for value in returns:
        log_likelihood -= 0.5 * (math.log(variance) + value * value / variance)
        variance = (
            long_run_variance * (1 - alpha - beta)
            + alpha * value * value
            + beta * variance
        )
    return log_likelihood, math.sqrt(variance)


def test_garch_fits_match_reference_and_are_no_worse_than_grid_search(spark, data_dir):
    histories = run_sql(
        f"""SELECT isin, list(100 * ln(1 + daily_return) ORDER BY trade_date) AS moves
        FROM ({DAILY_RETURNS}) WHERE daily_return IS NOT NULL
        GROUP BY isin HAVING count(*) >= 40 AND max(abs(daily_return)) > 0 ORDER BY isin""",
        data_dir,
    ).to_pylist()
    fits = collect_rows(queries.garch_volatility(spark, data_dir))
    for (isin, num_days, alpha, beta, *fit_stats), history in zip(
        fits, histories, strict=True
    ):
        log_returns = history["moves"]
        assert (isin, num_days) == (history["isin"], len(log_returns))
        assert min(alpha, beta) >= 0 and alpha + beta <= 0.99
        assert fit_stats == pytest.approx(run_garch(log_returns, alpha, beta))
        assert (
            fit_stats[0]
            >= max(
                run_garch(log_returns, a / 20, b / 20)[0]
                for a in range(20)
                for b in range(20 - a)
            )
            - 1e-6
        )


def test_injected_anomalies_are_flagged_with_main_cause(spark):
    rng, days = np.random.default_rng(8), weekdays(80)
    prices = 50 * np.cumprod(1 + rng.normal(0, 0.01, 80) + 0.15 * (np.arange(80) == 20))
    activity = np.exp(rng.normal(0, 0.5, 80))
    bars = [
        make_bar(
            "A",
            day,
            "09:00",
            price,
            traded_volume=int(10_000 * level),
            number_of_trades=int(100 * level),
        )
        for day, price, level in zip(days, prices, activity, strict=True)
    ]
    bars[30]["max_price"] *= 1.1
    bars[40]["traded_volume"] *= 500
    # Multivariate outlier: neither value is extreme alone, but the volume is too high for the trade count.
    bars[50] |= {"traded_volume": 30_000, "number_of_trades": 28}
    bars[60]["number_of_trades"] = None

    scores = score_daily_anomalies(make_bars_df(spark, [*bars, make_bar("new")]))
    assert collect_rows(scores.where("is_unusual"), "trade_date", "main_cause") == [
        (days[20], "return"),
        (days[30], "range"),
        (days[40], "volume"),
        (days[50], "trades"),
    ]
    assert collect_rows(scores.where(col("anomaly_score").isNull()), "isin") == [
        ("new",)
    ]


def test_every_day_is_scored_and_few_are_flagged(spark, data_dir):
    scores = queries.anomalous_day_scores(spark, data_dir)
    assert_same_rows(
        scores.select(*DAY_KEY),
        run_sql(f"SELECT isin, trade_date FROM ({DAILY_RETURNS})", data_dir),
    )
    assert 0 < to_pandas(scores).is_unusual.mean() < 0.1


@pytest.mark.parametrize(
    "query",
    [
        queries.volume_forecast,
        queries.large_move_classifier,
        queries.trading_pattern_segments,
        queries.return_factors,
        queries.garch_volatility,
        queries.anomalous_day_scores,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_market, query):
    assert query(spark, empty_market).isEmpty()
