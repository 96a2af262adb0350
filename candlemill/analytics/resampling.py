"""Intraday and calendar-period resampling. Coarser candles are rolled up from finer ones, not from bars."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, lag, lit

from candlemill.functions.dates import bucket_start, format_clock_time, explode_periods
from candlemill.functions.numbers import percent_change
from candlemill.model import DAY_KEY
from candlemill.operators.bars import filter_usable_bars
from candlemill.operators.candles import (
    OHLCV_COLUMNS,
    with_candle_state,
    merge_candles,
    time_price_struct,
    with_open_close_prices,
)
from candlemill.operators.relational import union_by_name
from candlemill.operators.series import build_usable_candles


def resample_intraday(bars: DataFrame, widths: Sequence[int] = (5, 60)) -> DataFrame:
    """Build midnight-aligned candles of each width in minutes, across all of an instrument's order books."""

    def resample(candles: DataFrame, width: int) -> DataFrame:
        bucketed = candles.withColumn("minute", bucket_start(col("minute"), width))
        return merge_candles(bucketed, [*DAY_KEY, "minute"]).withColumn(
            "width_minutes", lit(width)
        )

    base_width = math.gcd(*widths)
    base_candles = resample(
        with_candle_state(filter_usable_bars(bars), "minute"), base_width
    )
    candles = union_by_name(
        base_candles if width == base_width else resample(base_candles, width)
        for width in widths
    )
    start_time = format_clock_time(col("minute")).alias("bucket_start")
    return with_open_close_prices(candles).select(
        "width_minutes", *DAY_KEY, start_time, *OHLCV_COLUMNS, "bars"
    )


def resample_by_period(
    bars: DataFrame, periods: tuple[str, ...] = ("week", "month")
) -> DataFrame:
    """Build candles per calendar period, with the change in open price since the previous period with data."""
    trade_date = col("trade_date")
    daily_candles = build_usable_candles(bars).select(
        "*",
        time_price_struct(trade_date, col("open_price")).alias("opening"),
        time_price_struct(trade_date, col("close_price")).alias("closing"),
        explode_periods(trade_date, periods),
    )
    group_keys = ["period_type", "period_start", "isin"]
    candles = with_open_close_prices(
        merge_candles(daily_candles, group_keys, count("*").alias("days_traded"))
    )
    previous_open = lag("open_price").over(
        Window.partitionBy("isin", "period_type").orderBy("period_start")
    )
    change_pct = percent_change(col("open_price"), previous_open).alias("change_pct")
    return candles.select(*group_keys, *OHLCV_COLUMNS, "days_traded", change_pct)
