"""Measure the impact of dirty and late-arriving bars on the report."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least, lit, nanvl, struct, when

from candlemill.functions.dates import is_clock_time
from candlemill.functions.logic import first_matching_label
from candlemill.functions.numbers import sum_or_zero
from candlemill.model import DAY_KEY, LIVE_COLUMNS, PRICE_COLUMNS
from candlemill.operators.bars import (
    LATE_AFTER_SECONDS,
    arrival_delay,
    drop_incomplete,
    has_values,
    standardize_bars,
    filter_usable_bars,
)
from candlemill.operators.candles import compute_daily_ohlcv
from candlemill.operators.relational import sort_aggregate
from candlemill.operators.running import exact_quantile, with_running_totals
from candlemill.operators.skew import join_group_aggregates
from candlemill.runtime import materialize

_MEDIAN = Fraction(1, 2)

# Maps each counter in the incomplete-bar audit to the columns it checks for missing values.
_MISSING_VALUE_COUNTERS = {
    "dropped_bars": LIVE_COLUMNS.required,
    "no_isin": ("isin",),
    "no_mnemonic": ("mnemonic",),
    "no_time": ("bar_time",),
    "no_price": PRICE_COLUMNS,
    "no_volume": ("traded_volume",),
}


def audit_incomplete_bars(bars: DataFrame) -> DataFrame:
    """Summarize the bars, volume and entire instruments dropped from the report each day due to missing values."""
    by_instrument = bars.groupBy(*DAY_KEY).agg(
        count("*").alias("bars"),
        *(
            count_if(~has_values(bars, cols)).alias(counter)
            for counter, cols in _MISSING_VALUE_COUNTERS.items()
        ),
        sum_or_zero(when(~has_values(bars), col("traded_volume"))).alias(
            "dropped_volume"
        ),
    )
    is_fully_dropped = col("isin").isNotNull() & (col("dropped_bars") == col("bars"))
    return by_instrument.groupBy("trade_date").agg(
        *(
            F.sum(name).alias(name)
            for name in ("bars", *_MISSING_VALUE_COUNTERS, "dropped_volume")
        ),
        count_if(is_fully_dropped).alias("lost_instruments"),
    )


def audit_duplicate_bars(bars: DataFrame) -> DataFrame:
    """Return instrument-days with duplicate bars per order book and minute, with the deduplicated volume."""
    by_minute = sort_aggregate(
        drop_incomplete(bars),
        [*DAY_KEY, "security_id", "bar_time"],
        count("*").alias("versions"),
        F.sum("traded_volume").alias("reported_volume"),
        F.max(struct("received_at", "traded_volume"))["traded_volume"].alias(
            "clean_volume"
        ),
    )
    by_day = by_minute.groupBy(*DAY_KEY).agg(
        F.sum("versions").alias("bars"),
        F.sum(col("versions") - 1).alias("surplus_bars"),
        F.sum("reported_volume").alias("reported_volume"),
        F.sum("clean_volume").alias("clean_volume"),
    )
    return by_day.filter(col("surplus_bars") > 0)


def profile_arrival_delays(
    bars: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS
) -> DataFrame:
    """Compute daily arrival delay statistics, measured from the end of each bar's minute. Percentiles are exact."""
    arrived_after_trade_date = col("received_at").cast("date") > col("trade_date")
    histogram = (
        bars.filter(col("trade_date").isNotNull() & is_clock_time(col("bar_time")))
        .groupBy("trade_date", arrival_delay().alias("delay"))
        .agg(
            count("*").alias("bars"),
            count_if(arrived_after_trade_date).alias("next_day_bars"),
        )
    )
    return (
        with_running_totals(histogram, ["trade_date"], ["delay"], ["bars"])
        .groupBy("trade_date")
        .agg(
            F.sum("bars").alias("bars"),
            sum_or_zero(when(col("delay") > late_after_seconds, col("bars"))).alias(
                "late_bars"
            ),
            F.sum("next_day_bars").alias("next_day_bars"),
            exact_quantile("delay", "bars", _MEDIAN).alias("median_delay_s"),
            exact_quantile("delay", "bars", Fraction(99, 100)).alias("p99_delay_s"),
            F.max("delay").alias("max_delay_s"),
        )
    )


def detect_bad_ticks(
    bars: DataFrame, min_ratio: float = 0.8, max_ratio: float = 1.25, min_bars: int = 3
) -> DataFrame:
    """Return usable bars whose end price is an outlier relative to the instrument's daily median.

    The median lies between the daily minimum and maximum, so those bounds rule out most days and the
    exact median is only computed for the rest.
    """

    def is_outlier(ratio: Column) -> Column:
        return (ratio < min_ratio) | (ratio > max_ratio)

    prices = filter_usable_bars(bars).select(*DAY_KEY, "bar_time", "end_price")
    lowest = F.min("end_price")
    highest = F.max("end_price")
    is_suspect = (count("*") >= min_bars) & (
        is_outlier(lowest / highest) | is_outlier(highest / lowest)
    )
    by_day = prices.groupBy(*DAY_KEY).agg(
        count("*").alias("bars"), is_suspect.alias("is_suspect")
    )
    candidates = materialize(
        join_group_aggregates(
            prices, by_day.filter("is_suspect"), DAY_KEY, size="bars"
        ).select(*prices.columns)
    )

    histogram = candidates.groupBy(*DAY_KEY, "end_price").count()
    medians = (
        with_running_totals(histogram, DAY_KEY, ["end_price"], ["count"])
        .groupBy(*DAY_KEY)
        .agg(
            exact_quantile("end_price", "count", _MEDIAN).alias("median_price"),
            F.sum("count").alias("bars"),
        )
    )
    ratio = col("end_price") / col("median_price")
    with_medians = join_group_aggregates(
        candidates, medians, DAY_KEY, size="bars"
    ).drop("bars")
    return with_medians.withColumn("price_ratio", ratio).filter(is_outlier(ratio))


def reconcile_closes(
    file_bars: DataFrame, live_bars: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Return each instrument's close and volume from both feeds, with a ``status``, for dates both cover."""

    def aggregate_feed(bars: DataFrame, prefix: str) -> DataFrame:
        by_day = compute_daily_ohlcv(standardize_bars(bars)).select(
            *DAY_KEY, "close_price", "volume"
        )
        return by_day.toDF(*DAY_KEY, f"{prefix}_close", f"{prefix}_volume")

    # Materialize the join so that finding the common dates does not rescan both feeds.
    joined = materialize(
        aggregate_feed(file_bars, "file").join(
            aggregate_feed(live_bars, "live"), list(DAY_KEY), "full"
        )
    )
    file_close = col("file_close")
    live_close = col("live_close")
    coverage = joined.groupBy("trade_date").agg(
        least(count(file_close), count(live_close)).alias("rows")
    )
    status = first_matching_label(
        {
            "only_files": live_close.isNull(),
            "only_live": file_close.isNull(),
            "price_break": nanvl(F.abs(file_close - live_close), lit(0.0))
            > tolerance * F.abs(live_close),
        },
        otherwise="agree",
    )
    return joined.join(
        coverage.filter(col("rows") > 0), "trade_date", "left_semi"
    ).select(
        *DAY_KEY,
        file_close,
        live_close,
        "file_volume",
        "live_volume",
        status.alias("status"),
    )
