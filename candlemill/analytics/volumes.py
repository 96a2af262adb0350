"""Trading volume and turnover analytics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, lit, try_divide

from candlemill.functions.dates import bucket_start, format_clock_time, period_start
from candlemill.functions.numbers import reproducible_sum, sum_or_zero
from candlemill.model import DAY_KEY
from candlemill.operators.bars import filter_usable_bars
from candlemill.operators.running import with_running_totals
from candlemill.operators.series import (
    day_number,
    preceding_window,
    build_usable_candles,
)


def bar_turnover() -> Column:
    """Return volume times typical price (the mean of low, high and close), in the bar's currency."""
    return (
        (col("min_price") + col("max_price") + col("end_price"))
        / 3
        * col("traded_volume")
    )


def compute_daily_turnover(bars: DataFrame) -> DataFrame:
    """Compute volume, turnover, VWAP and trade count per instrument and day."""
    return (
        filter_usable_bars(bars)
        .groupBy(*DAY_KEY)
        .agg(
            F.sum("traded_volume").alias("volume"),
            F.sum(bar_turnover()).alias("turnover"),
            try_divide(F.sum(bar_turnover()), F.sum("traded_volume")).alias("vwap"),
            sum_or_zero("number_of_trades").alias("trades"),
        )
    )


def compute_volume_profile(bars: DataFrame, slot_minutes: int = 30) -> DataFrame:
    """Compute each instrument's volume distribution by intraday time slot, aggregated over all days."""
    slot_volumes = (
        filter_usable_bars(bars)
        .groupBy("isin", bucket_start(col("minute"), slot_minutes).alias("slot"))
        .agg(
            F.sum("traded_volume").alias("volume"),
            count_distinct("trade_date").alias("active_days"),
        )
    )
    window = Window.partitionBy("isin")
    total = F.sum("volume").over(window)
    running_total = F.sum("volume").over(window.orderBy("slot"))
    return slot_volumes.select(
        "isin",
        format_clock_time(col("slot")).alias("slot_start"),
        "volume",
        "active_days",
        try_divide("volume", total).alias("volume_share"),
        try_divide(running_total, total).alias("cumulative_share"),
    )


def rank_by_turnover(bars: DataFrame) -> DataFrame:
    """Rank instruments by turnover within each month and currency, and compute their turnover shares."""
    group_keys = ["month_start", "currency"]
    monthly = (
        filter_usable_bars(bars)
        .withColumns(
            {
                "month_start": period_start(col("trade_date"), "month"),
                "turnover": bar_turnover(),
            }
        )
        .groupBy(*group_keys, "isin")
        .agg(
            reproducible_sum(col("turnover")).alias("turnover"),
            lit(1).alias("instruments"),
        )
    )
    ranked = with_running_totals(
        monthly, group_keys, [desc("turnover"), "isin"], ["instruments", "turnover"]
    )
    return ranked.select(
        *group_keys,
        "isin",
        "turnover",
        col("running_instruments").alias("turnover_rank"),
        try_divide("turnover", "total_turnover").alias("turnover_share"),
        try_divide("running_turnover", "total_turnover").alias("cumulative_share"),
    )


def find_volume_spikes(
    bars: DataFrame, baseline_days: int = 20, multiplier: int = 3
) -> DataFrame:
    """Find days whose volume exceeds ``multiplier`` times the instrument's mean over the preceding days."""
    # Zero-scale decimals keep the comparison exact for any volume.
    volume = col("volume").cast("decimal(19,0)")
    baseline_total = col("earlier_total")
    baseline = baseline_total.cast("double") / baseline_days
    ratio = col("volume") / baseline
    return (
        build_usable_candles(bars)
        .withColumns(
            {
                "earlier_total": F.sum(volume).over(preceding_window(baseline_days)),
                "day_no": day_number(),
            }
        )
        .filter((col("day_no") > baseline_days) & (baseline_total > 0))
        .filter(volume * baseline_days > baseline_total * multiplier)
        .select(
            *DAY_KEY,
            "volume",
            baseline.alias("baseline_volume"),
            ratio.alias("volume_ratio"),
        )
    )
