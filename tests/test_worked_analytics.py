"""Test each analytics query on a small set of bars against hand-calculated results."""

import math
from datetime import date

import pytest
from pytest import approx

from candlemill.analytics import queries
from tests.builders import (
    april,
    make_bar,
    make_bars_from_closes,
    make_bars_from_returns,
    weekdays,
)
from tests.compare import collect_rows

DAYS = weekdays(60, april(4))


def test_ema_is_seeded_with_first_close_and_ignores_date_gaps(run_on):
    rows = collect_rows(
        run_on(
            queries.ema_macd,
            [
                make_bar("A", april(4), "09:00", 100.0),
                make_bar("A", april(20), "09:00", 451.0),
            ],
        )
    )
    # The price change of 351 is weighted by 2/13 (fast EMA) and 2/27 (slow EMA); the signal line weights MACD by 2/10.
    assert [row[2:] for row in rows] == [
        (100, 100, 100, 0, 0),
        approx((451, 154, 126, 28, 5.6)),
    ]


def test_beta_requires_twenty_returns_and_clips_outliers(run_on):
    bars = [
        *make_bars_from_returns("wild", [0.5, -0.5] * 10),
        *make_bars_from_returns("flat", [0] * 20),
        *make_bars_from_returns("young", ([0.1, -0.1] * 10)[:19]),
    ]
    # With returns clipped to +/-20%, "wild" has twice the market return.
    assert collect_rows(run_on(queries.market_beta, bars)) == [
        ("flat", 20, 0, 0, None),
        approx(("wild", 20, 2, 0, 1)),
    ]


def test_momentum_breaks_ties_by_lowest_isin_and_allows_empty_quintiles(run_on):
    bars = [
        *make_bars_from_closes("B", [8] * 20 + [16]),
        *make_bars_from_closes("A", [8] * 20 + [16, 20]),
        *make_bars_from_closes("C", [8] * 20 + [4]),
    ]
    rows = collect_rows(
        run_on(
            queries.momentum_quintiles,
            [*bars, *make_bars_from_closes("young", [8] * 20)],
        )
    )
    assert rows == [
        (DAYS[20], 1, 1, -0.5, None),
        (DAYS[20], 2, 1, 1.0, 0.25),
        (DAYS[20], 4, 1, 1.0, None),
        (DAYS[21], 1, 1, 1.5, None),
    ]


def test_market_index_compounds_clipped_returns(run_on):
    bars = [
        *make_bars_from_closes("A", [10, 30, 33]),
        *make_bars_from_closes("B", [10, 9]),
        *make_bars_from_closes("C", [10, 10]),
        *make_bars_from_closes("D", [10, 11]),
    ]
    rows = collect_rows(
        run_on(queries.market_breadth_index, [*bars, make_bar("new", DAYS[1])])
    )
    assert [row[1:] for row in rows] == [
        (4, 0, 0, 0, 0, 100),
        approx((5, 2, 1, 1, 0.05, 105)),
        approx((1, 1, 0, 0, 0.1, 115.5)),
    ]


def test_top_movers_breaks_tie_at_rank_ten_by_lowest_isin(run_on):
    gainers = [
        row for isin in "KJIHGFEDCBA" for row in make_bars_from_closes(isin, [8, 10])
    ]
    movers_df = run_on(
        queries.top_movers,
        [
            *gainers,
            *make_bars_from_closes("flat", [8, 8]),
            *make_bars_from_closes("X", [8, 6]),
            *make_bars_from_closes("Y", [8, 4]),
        ],
    )
    assert collect_rows(movers_df, "side", "mover_rank", "isin", "daily_return") == [
        *(("gainer", rank, isin, 0.25) for rank, isin in enumerate("ABCDEFGHIJ", 1)),
        ("loser", 1, "Y", -0.5),
        ("loser", 2, "X", -0.25),
    ]


def test_moving_averages_and_bands_require_full_windows(run_on):
    rows = [
        row[3:]
        for row in collect_rows(
            run_on(
                queries.moving_average_bands, make_bars_from_closes("A", [9, 11] * 10)
            )
        )
    ]
    assert rows[3:5] == [(None,) * 4, (9.8, None, None, None)]
    assert rows[18:] == [(9.8, None, None, None), approx((10.2, 10, 12, 8))]


def test_rolling_volatility_requires_twenty_returns(run_on):
    [row] = collect_rows(
        run_on(
            queries.rolling_volatility, make_bars_from_returns("A", [0.5, -0.5] * 10)
        )
    )
    assert row == ("A", DAYS[20], approx(math.sqrt(20 * 0.25 / 19 * 252)), -0.5)


def test_realized_volatility_uses_max_price_per_minute_and_excludes_overnight_returns(
    run_on,
):
    prices = [("09:00", 8.0), ("09:00", 10.0), ("09:01", 20.0), ("15:00", 5.0)]
    bars = [
        *(make_bar("A", april(4), *time_and_price) for time_and_price in prices),
        make_bar("A", april(5)),
    ]
    rows = [row[2:] for row in collect_rows(run_on(queries.realized_volatility, bars))]
    assert rows == [
        approx((3, math.sqrt(5) * math.log(2), math.log(4))),
        (1, None, None),
    ]


def test_period_rollup_assigns_sunday_to_ending_week_and_new_month(run_on):
    price_by_date = {april(30): 8.0, date(2022, 5, 1): 10.0, date(2022, 5, 16): 12.0}
    rollup_df = run_on(
        queries.period_rollup,
        [make_bar("A", day, "09:00", price) for day, price in price_by_date.items()],
    )
    assert collect_rows(rollup_df.drop("isin")) == [
        ("month", april(1), 8, 8, 8, 8, 100, 1, None),
        ("month", date(2022, 5, 1), 10, 12, 10, 12, 200, 2, 25),
        ("week", april(25), 8, 10, 8, 10, 200, 2, None),
        ("week", date(2022, 5, 16), 12, 12, 12, 12, 100, 1, 50),
    ]


def test_vwap_weights_typical_prices_and_is_null_for_zero_volume(run_on):
    bars = [
        make_bar(min_price=7.0, max_price=19.0),
        make_bar("A", april(4), "09:01", 8.0, traded_volume=300, number_of_trades=None),
        make_bar("B", traded_volume=0, number_of_trades=None),
    ]
    assert [row[2:] for row in collect_rows(run_on(queries.daily_vwap, bars))] == [
        (400, 3600, 9, 2),
        (0, 0, None, 0),
    ]


def test_non_trading_day_close_is_forward_filled_to_next_trading_day(run_on):
    bars = [make_bar("A", april(day), "09:00", float(day)) for day in (8, 9, 13)]
    calendar = [
        (april(day), day not in (9, 10), None, None)
        for day in (7, 8, 9, 10, 11, 13, 14)
    ]
    assert collect_rows(
        run_on(queries.calendar_filled_closes, bars, market_calendar=calendar).drop(
            "isin"
        )
    ) == [
        (april(8), 8, april(8), 0, 100),
        (april(11), 9, april(9), 2, 0),
        (april(13), 13, april(13), 0, 100),
    ]


def test_volume_profile_starts_new_bucket_on_half_hour(run_on):
    bars = [
        make_bar("A", april(day), time)
        for day, time in ((4, "09:00"), (4, "09:29"), (5, "09:29"), (4, "09:30"))
    ]
    assert collect_rows(
        run_on(queries.intraday_volume_profile, [*bars, make_bar("B", traded_volume=0)])
    ) == [
        ("A", "09:00", 300, 2, 0.75, 0.75),
        ("A", "09:30", 100, 1, 0.25, 1),
        ("B", "09:00", 0, 1, None, None),
    ]


def test_pct_change_from_zero_close_is_infinite_or_null(run_on):
    daily_prices = [(1, 1.0, 8.0), (4, 10.0, 0.0), (5, 0.0, 5.0)]
    bars = [
        make_bar("A", april(day), start_price=start, end_price=end)
        for day, start, end in daily_prices
    ]
    assert collect_rows(run_on(queries.close_to_close_report, bars).drop("isin")) == [
        (april(4), april(1), 10, 0, -100, 25, -100),
        (april(5), april(4), 0, 5, math.inf, None, math.inf),
    ]


def test_correlation_clusters_are_transitive_and_require_forty_overlapping_days(run_on):
    def make_returns(degrees):
        """Build a return series such that the correlation of any two is the cosine of their angle difference."""
        cos = math.cos(math.radians(degrees)) / 100
        sin = math.sin(math.radians(degrees)) / 100
        return [cos, sin, -cos, -sin] * 10

    angles = {"A": 0, "B": 36, "C": 72, "D": 110}
    bars = [
        row
        for isin, degrees in angles.items()
        for row in make_bars_from_returns(isin, make_returns(degrees))
    ]
    assert collect_rows(
        run_on(
            queries.correlation_clusters,
            [*bars, *make_bars_from_returns("E", make_returns(0)[:39])],
        )
    ) == [
        ("A", "A", 3, 1),
        ("B", "A", 3, 2),
        ("C", "A", 3, 1),
        ("D", "D", 1, 0),
        ("E", "E", 1, 0),
    ]


def test_backtest_trades_day_after_signal_and_requires_strict_breakout(run_on):
    bars = [
        *make_bars_from_closes("A", [10] * 21 + [11, 12, 10, 9, 8, 13, 14, 15]),
        *make_bars_from_closes("B", [10] * 20 + [11]),
    ]
    assert collect_rows(run_on(queries.breakout_backtest, bars)) == [
        ("A", DAYS[22], 12, DAYS[25], 8, approx(8 * 0.999 / (12 * 1.001) - 1)),
        ("A", DAYS[27], 14, None, 15, approx(15 * 0.999 / (14 * 1.001) - 1)),
    ]


@pytest.mark.parametrize(("last_return", "breached"), [(-0.125, False), (-0.25, True)])
def test_value_at_risk_applies_historical_returns_to_current_portfolio(
    run_on, last_return, breached
):
    returns = [-0.5, -0.25, -0.125] + [0] * 37 + [last_return]
    bars = [
        *make_bars_from_returns("A", returns),
        make_bar("B", DAYS[40]),
        *make_bars_from_returns("gone", [-0.9] * 3),
    ]
    calendar = [(day, True, None, None) for day in DAYS]
    rows = collect_rows(
        run_on(queries.portfolio_value_at_risk, bars, market_calendar=calendar)
    )
    assert rows == [
        (DAYS[40], 2, 0.0625, 0.1875, -last_return / 2, breached),
        (DAYS[41], 1, 0.125, (0.25 - last_return) / 2, None, None),
    ]
