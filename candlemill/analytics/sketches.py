"""Approximate aggregates from bounded-size sketches, which can be merged without rescanning the bars."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    inline,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from candlemill.functions.dates import explode_periods
from candlemill.operators.bars import filter_usable_bars

# A theta sketch retains the 2**14 smallest hashes: at most 128 KB, for a standard error below 1%.
# Unlike a HyperLogLog sketch, it gives the same estimate regardless of row order.
_LOG_NOMINAL_ENTRIES = 14

# A quantile's rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 5000

_DISTINCT_COUNTS = {
    "instruments": ("isin",),
    "instrument_minutes": ("isin", "trade_date", "minute"),
}


def build_daily_activity_sketches(bars: DataFrame) -> DataFrame:
    """Return one row per day with the bar count and theta sketches of instruments and instrument-minutes."""
    sketches = (
        theta_sketch_agg(xxhash64(*key), _LOG_NOMINAL_ENTRIES).alias(name)
        for name, key in _DISTINCT_COUNTS.items()
    )
    return (
        filter_usable_bars(bars)
        .groupBy("trade_date")
        .agg(count("*").alias("bars"), *sketches)
    )


def estimate_activity_by_period(
    sketches: DataFrame, periods: tuple[str, ...] = ("day", "week", "month")
) -> DataFrame:
    """Roll up the daily sketches into exact bar counts and approximate distinct counts per period."""
    estimates = (
        theta_sketch_estimate(theta_union_agg(name, _LOG_NOMINAL_ENTRIES)).alias(name)
        for name in _DISTINCT_COUNTS
    )
    return (
        sketches.select("*", explode_periods(col("trade_date"), periods))
        .groupBy("period_type", "period_start")
        .agg(F.sum("bars").alias("bars"), *estimates)
    )


def estimate_turnover_quantiles(
    bars: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate quantiles of bar turnover (end price times volume) per security type and currency."""
    group_keys = ["security_type", "currency"]
    turnover = col("end_price") * col("traded_volume")
    quantiles = percentile_approx(
        turnover, [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return (
        filter_usable_bars(bars)
        .groupBy(*group_keys)
        .agg(count("*").alias("bars"), quantiles.alias("turnover"))
        .withColumn("quantile_pct", lit(list(percentiles)))
        .select(*group_keys, "bars", inline(arrays_zip("quantile_pct", "turnover")))
        .select(*group_keys, "quantile_pct", "bars", "turnover")
    )
