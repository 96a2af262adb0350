"""Test column expressions against plain Python reference results."""

import math
import re
from datetime import date, datetime
from decimal import Decimal

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from candlemill.functions import dates, numbers
from candlemill.functions.text import MISSING_TOKENS, null_if_missing
from candlemill.runtime import create_local_df

DECIMAL_PATTERN = re.compile(
    r"[+-]?([0-9]{1,21}\.?0{0,3}[0-9]?|\.[0-9]{1,3})([eE][+-]?[0-9]{1,2})?"
)


def evaluate(spark, column_fn, values, data_type="string"):
    df = create_local_df(spark, [(value,) for value in values], f"value {data_type}")
    return df.select(column_fn(col("value"))).toArrow().column(0).to_pylist()


def test_rounding_uses_binary_float_value(spark):
    rounded = evaluate(
        spark, numbers.round_half_even, [0.125, 1.005, 1.015, 0.545, -0.001], "double"
    )
    assert rounded == [0.12, 1.0, 1.01, 0.55, 0.0]
    assert math.copysign(1, rounded[-1]) == 1


def test_rounding_matches_numpy_on_every_half_cent(spark):
    values = np.arange(-5000, 50_000) / 200
    assert evaluate(spark, numbers.round_half_even, values, "double") == list(
        values.round(2)
    )


def test_percent_change_from_zero_and_null(spark):
    cases = {
        (11.0, 10.0): 10.0,
        (5.0, 0.0): math.inf,
        (-5.0, 0.0): -math.inf,
        (0.0, 0.0): None,
        (1.0, math.inf): None,
        (1.0, None): None,
        (None, 1.0): None,
    }
    df = create_local_df(spark, cases, "now double, before double")
    changes = df.select(numbers.percent_change(col("now"), col("before"))).collect()
    assert [change for (change,) in changes] == list(cases.values())


def test_reproducible_sum_is_order_independent(spark):
    rng = np.random.default_rng(2)
    values = rng.lognormal(3, 4, 500)
    rows = [
        (permutation_id, value)
        for permutation_id in range(20)
        for value in rng.permutation(values)
    ]
    df = create_local_df(spark, [*rows, (-1, math.inf)], "order_no int, value double")
    sums = df.groupBy("order_no").agg(numbers.reproducible_sum(col("value"))).collect()
    assert {total for _, total in sums} == {math.fsum(values), math.inf}


def test_numeric_parsing_is_stricter_than_cast(spark):
    texts = [
        " 1",
        "1 ",
        "1\n",
        "1d",
        "1f",
        "0x10",
        "Infinity",
        "NaN",
        "1_000",
        "",
        ".",
        "-",
        "1e",
    ]
    assert set(evaluate(spark, numbers.parse_decimal, texts)) == {None}
    assert set(evaluate(spark, numbers.parse_whole, texts)) == {None}


def test_integer_parsing_handles_boundary_values(spark):
    cases = {
        "9223372036854775807.0": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        "4." + "0" * 60: 4,
        "4." + "0" * 60 + "1": None,
        "0e99999999999": 0,
        "1e99999999999": None,
        "1e-999": None,
    }
    assert evaluate(spark, numbers.parse_whole, cases) == list(cases.values())


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.from_regex(DECIMAL_PATTERN, fullmatch=True), min_size=20, max_size=40)
)
def test_numbers_are_parsed_exactly(spark, texts):
    decimals = [Decimal(text) for text in texts]
    expected_integers = [
        int(value) if value == int(value) and -(2**63) <= value < 2**63 else None
        for value in decimals
    ]
    assert evaluate(spark, numbers.parse_whole, texts) == expected_integers
    assert evaluate(spark, numbers.parse_decimal, texts) == list(map(float, texts))


def test_parse_date_accepts_only_valid_iso_dates(spark):
    texts = [
        "2024-02-29",
        "2022-02-29",
        "2022-4-5",
        " 2022-04-05",
        "2022-04-05 10:00:00",
        "03/15/2022",
    ]
    assert evaluate(spark, dates.parse_date, texts) == [date(2024, 2, 29), *[None] * 5]


def test_parse_timestamp_accepts_padded_and_date_only_values(spark):
    texts = [
        " 2022-04-05 ",
        "2022-04-05 23:59:59",
        "2022-04-05 24:00:00",
        "2022-04-05 10:00",
        "n/a",
    ]
    parsed = evaluate(spark, dates.parse_timestamp, texts)
    assert parsed == [
        datetime(2022, 4, 5),
        datetime(2022, 4, 5, 23, 59, 59),
        None,
        None,
        None,
    ]


def test_format_timestamp_preserves_time_in_dst_gap(spark):
    dst_gap_timestamps = [datetime(2022, 3, 13, 2, 30, 0, 999)]
    assert evaluate(
        spark, dates.format_timestamp, dst_gap_timestamps, "timestamp_ntz"
    ) == ["2022-03-13 02:30:00"]


def test_clock_times_round_trip_through_minute_of_day(spark):
    times = [f"{hour:02d}:{minute:02d}" for hour in range(24) for minute in range(60)]
    assert (
        evaluate(
            spark,
            lambda time: dates.format_clock_time(dates.minute_of_day(time)),
            times,
        )
        == times
    )
    assert all(evaluate(spark, dates.is_clock_time, times))
    assert not any(
        evaluate(
            spark,
            dates.is_clock_time,
            ["9:05", "24:00", "12:60", "12:00\n", "1a:00", "12-00", ""],
        )
    )


def test_null_if_missing_matches_only_exact_tokens(spark):
    non_missing_values = ["na", " NA", "Null", " "]
    results = evaluate(
        spark,
        lambda _: null_if_missing("value"),
        [*MISSING_TOKENS, *non_missing_values],
    )
    assert results == [None] * len(MISSING_TOKENS) + non_missing_values
