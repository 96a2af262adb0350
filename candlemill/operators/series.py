"""Daily series per instrument.

Windows here run on rows that are already reduced to one per instrument and day. Their partitions
are bounded by the calendar, however many bars an instrument has.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, row_number

from candlemill.operators.bars import filter_usable_bars
from candlemill.operators.candles import compute_daily_ohlcv

# A larger daily return, either way, is more likely a split or a bad tick than a move.
MAX_PLAUSIBLE_RETURN = 0.2


def instrument_window() -> WindowSpec:
    """An instrument's days present, oldest first."""
    return Window.partitionBy("isin").orderBy("trade_date")


def trailing_window(count: int | None = None) -> WindowSpec:
    """The ``count`` days present that end with this one, or all of them."""
    start = Window.unboundedPreceding if count is None else 1 - count
    return instrument_window().rowsBetween(start, Window.currentRow)


def preceding_window(count: int | None = None) -> WindowSpec:
    """The ``count`` days present just before this one, or all of them."""
    return instrument_window().rowsBetween(
        Window.unboundedPreceding if count is None else -count, -1
    )


def previous_value(column: Column | str, days: int = 1) -> Column:
    """``column`` on the instrument's previous day present, however long ago; null on its first."""
    return lag(column, days).over(instrument_window())


def day_number() -> Column:
    """The day's place, from 1, among the instrument's days present."""
    return row_number().over(instrument_window())


def build_usable_candles(bars: DataFrame, *extra: Column) -> DataFrame:
    """The daily candles of the usable bars. Figures that a caller leaves unread are not computed."""
    return compute_daily_ohlcv(filter_usable_bars(bars), *extra, time="minute")


def compute_daily_returns(bars: DataFrame) -> DataFrame:
    """``usable_days`` with ``daily_return`` from close to close, which is null on first days."""
    daily_return = col("close_price") / previous_value("close_price") - 1
    return build_usable_candles(bars).withColumn("daily_return", daily_return)


def compute_minute_prices(bars: DataFrame) -> DataFrame:
    """Each instrument's highest end ``price`` per traded ``minute``: at most 1,440 rows a day."""
    return (
        filter_usable_bars(bars)
        .groupBy("isin", "trade_date", "minute")
        .agg(F.max("end_price").alias("price"))
    )
