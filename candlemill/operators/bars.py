"""Validate, filter and standardize bars.

A *complete* bar has a value in every required column; the daily report uses these as is.
A *usable* bar also passes sanity checks, as required by analytics that divide by prices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnan, when
from pyspark.sql.types import DoubleType, FloatType

from candlemill.functions.dates import (
    is_clock_time,
    minute_of_day,
    timestamp_at_minute,
    seconds_between,
)
from candlemill.functions.logic import all_of
from candlemill.functions.numbers import is_finite_positive
from candlemill.functions.text import named
from candlemill.model import LIVE_COLUMNS, PRICE_COLUMNS, SourceColumns
from candlemill.operators.relational import select_columns

LATE_AFTER_SECONDS = 600


def get_float_columns(df: DataFrame) -> list[str]:
    """Return the names of the floating-point columns, which can hold NaN."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, DoubleType | FloatType)
    ]


def has_values(df: DataFrame, columns: Sequence[str] = LIVE_COLUMNS.required) -> Column:
    """Check that none of ``columns`` is null or NaN. Unlike ``dropna``, the null checks are pushed down to the scan."""
    not_null = [named(name).isNotNull() for name in columns]
    not_nan = [~isnan(named(name)) for name in get_float_columns(df) if name in columns]
    return all_of(not_null + not_nan)


def drop_incomplete(
    bars: DataFrame, columns: Sequence[str] = LIVE_COLUMNS.required
) -> DataFrame:
    """Drop bars with a null or NaN in any of ``columns``. Other columns are not checked."""
    return bars.filter(has_values(bars, columns))


def alias_source_columns(source: SourceColumns) -> list[Column]:
    """Alias each source column to the standard name for its role."""
    return [named(name).alias(role) for role, name in source.roles.items()]


def standardize_bars(
    bars: DataFrame, source: SourceColumns = LIVE_COLUMNS, keep: Sequence[str] = ()
) -> DataFrame:
    """Return a source's complete bars with standard column names, plus the columns in ``keep``."""
    complete_df = drop_incomplete(
        select_columns(bars, [*source.required, *keep]), source.required
    )
    return complete_df.select(*alias_source_columns(source), *keep)


def filter_usable_bars(bars: DataFrame) -> DataFrame:
    """Keep complete bars with a valid time, finite positive prices and non-negative volume.

    Adds ``minute``, the bar's start time in minutes since midnight.
    """
    validity_checks = [
        col("traded_volume") >= 0,
        *(is_finite_positive(col(price)) for price in PRICE_COLUMNS),
        is_clock_time(col("bar_time")),
    ]
    return (
        drop_incomplete(bars, ("isin", "mnemonic", "trade_date"))
        .filter(all_of(validity_checks))
        .withColumn("minute", minute_of_day(col("bar_time")))
    )


def arrival_delay() -> Column:
    """Return the seconds from the end of a bar's minute to its arrival, or null without a date or valid time."""
    bar_time = col("bar_time")
    minute_end = timestamp_at_minute(col("trade_date"), minute_of_day(bar_time) + 1)
    return when(
        is_clock_time(bar_time), seconds_between(minute_end, col("received_at"))
    )
