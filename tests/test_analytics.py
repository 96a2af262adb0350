"""Test analytics against hand-calculated results, using non-default parameters."""

import random
from datetime import datetime

import pytest

from candlemill.analytics import indicators, prices, resampling, risk, volumes
from candlemill.runtime import create_local_df
from tests.builders import april, make_bar, make_bars_df
from tests.compare import collect_rows
from tests.odd_market import SCHEMAS

EARLIER = datetime(2022, 4, 1)
LATER = datetime(2022, 4, 2)


def make_daily_bars(spark, *closes, **overrides):
    """Build a DataFrame with one bar per day, starting on April 1."""
    return make_bars_df(
        spark,
        [
            make_bar("A", april(day), "09:00", close, **overrides)
            for day, close in enumerate(closes, 1)
        ],
    )


def collect_by_day(df, column):
    return [value for _, value in collect_rows(df, "trade_date", column)]


def test_fx_rate_is_forward_filled_until_next_valid_rate(spark):
    rates = [
        (april(2), "USD", 8.0, EARLIER),
        (april(2), "USD", 2.0, LATER),
        (april(3), "USD", 0.0, LATER),
        (april(4), "USD", 4.0, LATER),
    ]
    bars_df = make_daily_bars(spark, *[8.0] * 5, currency="USD")
    converted_df = prices.compute_daily_candles_in_euros(
        bars_df, create_local_df(spark, rates, SCHEMAS["fx_rates"])
    )
    assert collect_by_day(converted_df, "close_price") == [None, 4.0, 4.0, 2.0, 2.0]
    assert collect_by_day(converted_df, "unconverted_bars") == [1, 0, 0, 0, 0]


def test_announced_split_is_adjusted_and_withdrawn_split_leaves_unexplained_jump(spark):
    corporate_actions = [
        (1, "A", april(2), "split", EARLIER, 0.5),
        (3, "A", april(6), "split", EARLIER, 0.5),
        (2, "A", april(6), "split", LATER, None),
    ]
    bars_df = make_daily_bars(spark, 40.0, 20.0, 200.0, 20.0, 20.0, 10.0, 10.0, 30.0)
    adjusted_df = prices.compute_adjusted_closes(
        bars_df, create_local_df(spark, corporate_actions, SCHEMAS["corporate_actions"])
    )
    assert collect_by_day(adjusted_df, "adjusted_close")[:2] == [20.0, 20.0]
    assert collect_by_day(prices.find_unexplained_jumps(adjusted_df), "verdict") == [
        "spike",
        "recovery",
        "lasting",
        "open",
    ]


def test_snapshot_uses_only_bars_starting_before_snapshot_time(spark):
    bars_df = make_bars_df(
        spark,
        [make_bar("A", april(1), "09:00", 1.0), make_bar("A", april(4), "09:59", 2.0)],
    )
    assert collect_rows(
        prices.build_hourly_snapshots(bars_df, first_hour=9, last_hour=10).drop("isin")
    ) == [
        (april(1), 9, None, None),
        (april(1), 10, 1.0, 60),
        (april(4), 9, 1.0, 3 * 24 * 60),
        (april(4), 10, 2.0, 1),
    ]


def test_resampling_widths_need_not_be_multiples_of_each_other(spark):
    bars_df = make_bars_df(
        spark, [make_bar("A", april(4), time) for time in ("09:09", "09:10", "09:15")]
    )
    candles_df = resampling.resample_intraday(bars_df, widths=[10, 15])
    assert collect_rows(candles_df, "width_minutes", "bucket_start", "bars") == [
        (10, "09:00", 1),
        (10, "09:10", 2),
        (15, "09:00", 2),
        (15, "09:15", 1),
    ]


def test_drawdown_spans_last_peak_to_first_trough(spark):
    drawdown_df = risk.compute_max_drawdowns(
        make_daily_bars(spark, 10.0, 10.0, 5.0, 5.0, 9.0, 10.0)
    )
    assert collect_rows(drawdown_df) == [("A", -0.5, april(2), april(3), april(6))]


def test_rsi_is_seeded_with_simple_average_across_days(spark):
    rsi_df = indicators.compute_closing_rsi(
        make_daily_bars(spark, 10.0, 13.0, 12.0, 10.0), period=2
    )
    assert collect_by_day(rsi_df, "rsi") == [None, None, 75.0, 37.5]


@pytest.mark.usefixtures("cluster_like")
def test_turnover_ties_are_broken_by_isin_regardless_of_row_order(spark):
    rng = random.Random(9)
    isins = list("ABCDEFGHIJ")
    trade_prices = [rng.uniform(1, 100) for _ in range(50)]
    bars = [
        make_bar(isin, april(4), "09:00", price)
        for isin in isins
        for price in rng.sample(trade_prices, len(trade_prices))
    ]
    ranked_df = volumes.rank_by_turnover(make_bars_df(spark, bars))
    assert collect_rows(ranked_df, "turnover_rank", "isin") == list(enumerate(isins, 1))


def test_volume_spike_detection_is_exact_beyond_double_precision(spark):
    baseline_volume = 2**60
    bars = [
        make_bar(isin, april(day), traded_volume=volume)
        for isin, excess in (("at", 0), ("over", 1))
        for day, volume in ((4, baseline_volume), (5, 3 * baseline_volume + excess))
    ]
    assert collect_rows(
        volumes.find_volume_spikes(make_bars_df(spark, bars), baseline_days=1), "isin"
    ) == [("over",)]
