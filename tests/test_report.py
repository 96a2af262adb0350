"""Test the daily report against hand-computed results."""

import math
from dataclasses import replace
from datetime import date

import pytest

from candlemill.errors import ConfigError, MissingColumnError
from candlemill.model import LIVE_COLUMNS, ReportColumns
from candlemill.operators.report import build_report, report_schema
from candlemill.sources.tables import read_live_bars
from tests.builders import april, make_bar, make_bars_df
from tests.compare import assert_same_rows, collect_rows

CHANGE_COLUMN = "change_prev_closing_pct"

# Worked example for one instrument: (day of March, time, start price, end price, low, high, volume).
EXAMPLE_BARS = [
    (16, "15:00", 18.27, 21.19, 18.27, 21.34, 987),
    (17, "13:00", 20.21, 18.27, 18.21, 20.42, 633),
    (17, "14:00", 18.27, 21.19, 18.27, 21.34, 455),
    (18, "07:00", 20.58, 19.27, 18.89, 20.58, 9066),
    (18, "08:00", 19.27, 21.14, 19.27, 21.14, 1220),
    (19, "07:00", 23.58, 23.58, 23.58, 23.58, 1035),
    (19, "08:00", 23.58, 24.22, 23.31, 24.34, 1028),
    (19, "09:00", 24.22, 22.21, 22.21, 25.01, 1523),
]


@pytest.fixture
def worked_bars(spark):
    return make_bars_df(
        spark,
        [
            make_bar(
                "A",
                date(2022, 3, day),
                time,
                start,
                end_price=end,
                min_price=low,
                max_price=high,
                traded_volume=volume,
            )
            for day, time, start, end, low, high, volume in EXAMPLE_BARS
        ],
    )


def collect_by_day(report, column):
    return [value for _, value in collect_rows(report, "trade_date", column)]


def test_report_matches_worked_example(worked_bars):
    assert collect_rows(build_report(worked_bars, date(2022, 3, 17))) == [
        ("A", date(2022, 3, 17), 20.21, 21.19, 18.21, 21.34, 1088, 10.62),
        ("A", date(2022, 3, 18), 20.58, 21.14, 18.89, 21.14, 10286, 1.83),
        ("A", date(2022, 3, 19), 23.58, 22.21, 22.21, 25.01, 3586, 14.58),
    ]


def test_end_price_can_be_mapped_to_start_price_column(worked_bars):
    report = build_report(
        worked_bars, date(2022, 3, 17), replace(LIVE_COLUMNS, end_price="start_price")
    )
    assert collect_by_day(report, "closing_price_eur") == [18.27, 19.27, 24.22]


def test_change_basis_accepts_close_and_rejects_unsupported_values(worked_bars):
    report = build_report(worked_bars, date(2022, 3, 17), change_basis="close")
    assert collect_by_day(report, CHANGE_COLUMN) == [0.0, -0.24, 5.06]
    with pytest.raises(ConfigError):
        build_report(worked_bars, change_basis="high")


def test_output_column_names_can_be_swapped_or_contain_special_characters(worked_bars):
    names = ReportColumns(
        trade_date="Date",
        open_price="close_price",
        close_price="open_price",
        change_pct="ch. %",
    )
    row = build_report(worked_bars, date(2022, 3, 19), names=names).first()
    assert (row["close_price"], row["open_price"], row["ch. %"]) == (
        23.58,
        22.21,
        14.58,
    )


def test_missing_source_column_raises(worked_bars):
    with pytest.raises(MissingColumnError, match="mnemonic"):
        build_report(worked_bars.withColumnRenamed("mnemonic", "Mnemonic"))


def test_completeness_check_uses_only_source_columns(spark):
    bars = [
        make_bar("A", april(4), "08:00", 1.0, mnemonic=None),
        make_bar("A", april(4), "08:30", 2.0, max_price=math.nan),
        make_bar("A", april(4), "09:00", 3.0, currency=None),
    ]
    assert collect_rows(build_report(make_bars_df(spark, bars))) == [
        ("A", april(4), 3.0, 3.0, 3.0, 3.0, 100, None)
    ]


def test_timestamp_ties_use_min_open_and_max_close_and_keep_duplicates(spark):
    bars = [make_bar("A", april(4), "09:00", price) for price in (2.0, 1.0, 3.0, 2.0)]
    assert collect_rows(build_report(make_bars_df(spark, bars))) == [
        ("A", april(4), 1.0, 3.0, 1.0, 3.0, 400, None)
    ]


def test_pct_change_after_zero_open_is_null_or_infinite(spark):
    bars = [
        make_bar("A", april(4 + offset), "09:00", price)
        for offset, price in enumerate([0.0, 0.0, 5.0])
    ]
    assert collect_by_day(build_report(make_bars_df(spark, bars)), CHANGE_COLUMN) == [
        None,
        None,
        math.inf,
    ]


def test_pct_change_uses_unrounded_opens_per_instrument(spark):
    bars = [
        make_bar("A", april(1), "09:00", 0.004),
        make_bar("A", april(20), "09:00", 0.006),
        make_bar("B", april(21)),
    ]
    assert collect_by_day(
        build_report(make_bars_df(spark, bars), april(4)), CHANGE_COLUMN
    ) == [50.0, None]


def test_empty_input_returns_empty_report_with_expected_schema(spark):
    report = build_report(make_bars_df(spark, []))
    assert report.isEmpty()
    assert report.schema.simpleString() == report_schema().simpleString()


def test_report_is_independent_of_row_order_and_partitioning(spark, odd_market):
    bars = read_live_bars(spark, odd_market)
    shuffled = bars.repartition(7).sortWithinPartitions("traded_volume")
    assert_same_rows(build_report(shuffled), build_report(bars))
