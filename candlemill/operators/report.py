"""The daily price report."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from candlemill.errors import ConfigError
from candlemill.functions.numbers import percent_change, round_half_even
from candlemill.functions.text import named
from candlemill.model import LIVE_COLUMNS, REPORT_COLUMNS, ReportColumns, SourceColumns
from candlemill.operators.bars import get_float_columns, standardize_bars
from candlemill.operators.candles import compute_daily_ohlcv
from candlemill.operators.relational import rename_columns
from candlemill.operators.series import previous_value

CHANGE_BASES = {"open": "open_price", "close": "close_price"}


def build_report(
    bars_df: DataFrame,
    first_date: date | None = None,
    source: SourceColumns = LIVE_COLUMNS,
    names: ReportColumns = REPORT_COLUMNS,
    change_basis: str = "open",
) -> DataFrame:
    """Compute daily OHLCV and day-over-day change for each instrument.

    Incomplete bars are dropped, but bars are not deduplicated. Dates before ``first_date`` only
    supply previous prices. Empty input returns an empty report with the same schema.
    """
    daily_df = compute_daily_ohlcv(standardize_bars(bars_df, source))
    return format_report(with_change(daily_df, change_basis), first_date, names)


def report_schema(names: ReportColumns = REPORT_COLUMNS) -> StructType:
    """Return the schema for reading a published report."""
    type_overrides = {
        names.isin: StringType(),
        names.trade_date: DateType(),
        names.volume: LongType(),
    }
    return StructType(
        [
            StructField(name, type_overrides.get(name, DoubleType()))
            for name in names.mapping.values()
        ]
    )


def with_change(daily_df: DataFrame, basis: str = "open") -> DataFrame:
    """Add ``change_pct`` relative to the instrument's previous available day, using unrounded prices.

    The published metric has always compared opening prices despite its name, so that is the
    default. ``basis="close"`` compares closing prices.
    """
    if basis not in CHANGE_BASES:
        raise ConfigError(
            f"the change basis must be one of {list(CHANGE_BASES)}, not {basis!r}"
        )
    price = col(CHANGE_BASES[basis])
    return daily_df.withColumn(
        "change_pct", percent_change(price, previous_value(price))
    )


def round_measures(df: DataFrame, scale: int = 2) -> DataFrame:
    """Round every floating-point column."""
    return df.withColumns(
        {name: round_half_even(named(name), scale) for name in get_float_columns(df)}
    )


def trim_lookback(daily_df: DataFrame, first_date: date | None) -> DataFrame:
    """Drop rows dated before ``first_date``. Apply only after changes have been computed."""
    return (
        daily_df
        if first_date is None
        else daily_df.filter(col("trade_date") >= lit(first_date))
    )


def format_report(
    daily_df: DataFrame,
    first_date: date | None = None,
    names: ReportColumns = REPORT_COLUMNS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Round daily metrics, drop lookback rows and apply output names, retaining the columns in ``keep``."""
    rounded_df = round_measures(daily_df.select(*names.mapping, *keep))
    return rename_columns(trim_lookback(rounded_df, first_date), names.mapping)
