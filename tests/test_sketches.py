"""Tests that compare sketch estimates with exact counts and ranks."""

from bisect import bisect_left, bisect_right

import pytest

from candlemill.analytics import queries
from candlemill.analytics.sketches import (
    estimate_activity_by_period,
    build_daily_activity_sketches,
)
from candlemill.operators.sql import USABLE_BARS
from candlemill.sources.tables import read_live_bars
from tests.compare import collect_rows, run_sql

EXACT_ACTIVITY_SQL = f"""
SELECT period_type, date_trunc(period_type, trade_date)::DATE AS period_start, count(*) AS bars,
       count(DISTINCT isin) AS instruments, count(DISTINCT (isin, moment)) AS instrument_minutes
FROM (SELECT *, unnest(['day', 'week', 'month']) AS period_type FROM ({USABLE_BARS}))
GROUP BY ALL ORDER BY ALL"""

SORTED_TURNOVERS_SQL = f"""
SELECT security_type, currency, list_sort(list(end_price * traded_volume)) AS turnovers
FROM ({USABLE_BARS}) GROUP BY ALL"""


@pytest.fixture(params=["odd_market", "sample_market", "empty_market"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    approx_rows = collect_rows(queries.approx_active_instruments(spark, data_dir))
    exact_rows = [
        tuple(row.values()) for row in run_sql(EXACT_ACTIVITY_SQL, data_dir).to_pylist()
    ]
    for approx_row, exact_row in zip(approx_rows, exact_rows, strict=True):
        assert approx_row[:3] == exact_row[:3]
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)


def test_duplicates_and_repartitioning_do_not_change_estimates(spark, sample_market):
    def collect_estimates(df):
        return collect_rows(
            estimate_activity_by_period(build_daily_activity_sketches(df)).drop("bars")
        )

    bars_df = read_live_bars(spark, sample_market)
    assert collect_estimates(
        bars_df.union(bars_df).repartition(5)
    ) == collect_estimates(bars_df)


def test_approx_quantiles_are_group_values_within_rank_tolerance(spark, data_dir):
    exact_rows = run_sql(SORTED_TURNOVERS_SQL, data_dir).to_pylist()
    turnovers_by_group = {
        (row["security_type"], row["currency"]): row["turnovers"] for row in exact_rows
    }
    approx_rows = collect_rows(queries.approx_turnover_quantiles(spark, data_dir))
    assert len(approx_rows) == 5 * len(turnovers_by_group)
    for security_type, currency, percentile, bar_count, turnover in approx_rows:
        values = turnovers_by_group[security_type, currency]
        min_rank = bisect_left(values, turnover) + 1
        max_rank = bisect_right(values, turnover)
        tolerance = 0.002 * bar_count + 1
        assert bar_count == len(values)
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance <= bar_count * percentile / 100 <= max_rank + tolerance
        )
