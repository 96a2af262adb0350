"""Test data quality checks against hand-computed results."""

import pytest
from pyspark.sql import DataFrameWriter

from candlemill.errors import TargetExistsError
from candlemill.quality.audits import profile_arrival_delays, detect_bad_ticks
from candlemill.quality.cleaning import clean_bars
from candlemill.quality.validation import validate_bars
from candlemill.runtime import create_local_df
from tests.builders import april, at, make_bar, make_bars_df
from tests.compare import collect_rows
from tests.odd_market import SCHEMAS

ISIN, DAY = "XX0000000001", april(4)


@pytest.fixture
def calendar(spark):
    return create_local_df(
        spark, [(DAY, True, "07:00", "15:30")], SCHEMAS["market_calendar"]
    )


def test_each_bar_is_written_to_exactly_one_table(spark, calendar, tmp_path):
    valid_bars = [make_bar(ISIN, DAY, "15:30")] * 2
    invalid_bars = {
        "incomplete": make_bar("typo", DAY, mnemonic=None),
        "bad_isin,closed_day": make_bar("typo", april(9)),
        "bad_range,outside_session": make_bar(ISIN, DAY, "15:31", end_price=11.0),
    }
    path = str(tmp_path / "validated")
    quarantine = validate_bars(
        make_bars_df(spark, [*valid_bars, *invalid_bars.values()]), calendar, path
    )
    assert {
        row.pop("violations"): row for row in quarantine.toArrow().to_pylist()
    } == invalid_bars
    clean = spark.read.parquet(f"{path}/verdict=clean")
    assert clean.toArrow().to_pylist() == [
        {**row, "violations": ""} for row in valid_bars
    ]


def test_quarantine_is_empty_when_all_bars_are_valid(spark, calendar, tmp_path):
    assert validate_bars(
        make_bars_df(spark, [make_bar(ISIN)]), calendar, str(tmp_path / "validated")
    ).isEmpty()


def test_validation_writes_both_tables_without_sort_or_shuffle(
    spark, calendar, tmp_path, monkeypatch, capsys
):
    bars = make_bars_df(spark, [make_bar(ISIN), make_bar("typo")])
    monkeypatch.setattr(
        type(bars), "write", property(lambda df: df.explain() or DataFrameWriter(df))
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "partitionBy",
        lambda *_: pytest.fail("a partitioned write sorts its rows"),
    )
    path = str(tmp_path / "validated")
    validate_bars(bars, calendar, path)
    plans = capsys.readouterr().out
    assert "Physical Plan" in plans and "Sort" not in plans and " Exchange" not in plans
    assert collect_rows(spark.read.parquet(path), "verdict", "isin") == [
        ("clean", ISIN),
        ("quarantine", "typo"),
    ]


def test_validation_raises_when_target_exists(spark, calendar, tmp_path):
    with pytest.raises(TargetExistsError):
        validate_bars(make_bars_df(spark, [make_bar(ISIN)]), calendar, str(tmp_path))
    assert not any(tmp_path.iterdir())


def test_bad_tick_requires_out_of_bounds_price_and_minimum_bar_count(spark):
    prices = {"A": [7.9, 8.0, 10.0, 10.0, 12.5, 100.0], "too few": [10.0, 100.0]}
    bars = make_bars_df(
        spark,
        [
            make_bar(isin, DAY, "09:00", price)
            for isin in prices
            for price in prices[isin]
        ],
    )
    assert collect_rows(
        detect_bad_ticks(bars), "isin", "end_price", "median_price"
    ) == [("A", 7.9, 10.0), ("A", 100.0, 10.0)]


def test_delays_are_rounded_down_even_when_negative(spark):
    bars = [
        make_bar(received_at=at(DAY, time)) for time in ("09:00:59.5", "09:11:00.9")
    ]
    assert collect_rows(profile_arrival_delays(make_bars_df(spark, bars))) == [
        (DAY, 2, 0, 0, -1, 600, 600)
    ]


def test_cleaning_keeps_correction_and_drops_bad_tick(spark, calendar):
    bars = [
        make_bar(ISIN, DAY, "09:00", 10.0),
        make_bar(ISIN, DAY, "09:00", 10.5, received_at=at(DAY, "10:00")),
        make_bar(ISIN, DAY, "09:01", 101.0),
        make_bar(ISIN, DAY, "09:02", 10.2),
        make_bar(ISIN, DAY, "20:00", 10.3),
    ]
    cleaned = clean_bars(make_bars_df(spark, bars), calendar)
    assert collect_rows(cleaned, "bar_time", "end_price") == [
        ("09:00", 10.5),
        ("09:02", 10.2),
    ]


@pytest.mark.parametrize("lacking", ["mnemonic", "isin"])
def test_invalid_correction_does_not_restore_superseded_version(
    spark, calendar, lacking
):
    correction = make_bar(
        ISIN, DAY, "09:00", 12.0, received_at=at(DAY, "10:00"), **{lacking: None}
    )
    bars = make_bars_df(
        spark,
        [
            make_bar(ISIN, DAY, "09:00", 10.0),
            correction,
            make_bar(ISIN, DAY, "09:01", 11.0),
        ],
    )
    assert collect_rows(clean_bars(bars, calendar), "bar_time", "end_price") == [
        ("09:01", 11.0)
    ]
