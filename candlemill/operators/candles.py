"""Mergeable open, high, low, close and volume (OHLCV) aggregation.

A candle stores ``opening`` and ``closing`` as ``(at, price)`` structs. Their min and max are
associative and commutative, so tasks partially aggregate bars before the shuffle, a heavily traded
instrument never ends up in a single task, and late bars can be merged into stored candles. The
structs also break ties: within one minute, the lowest price is the open and the highest is the close.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from candlemill.model import DAY_KEY
from candlemill.operators.relational import sort_aggregate
from candlemill.operators.skew import join_group_aggregates

OHLCV_COLUMNS = ("open_price", "close_price", "low_price", "high_price", "volume")

# The state to persist so that more bars can be merged into a candle later.
CANDLE_STATE_SCHEMA = """opening struct<at: string, price: double>, closing struct<at: string, price: double>,
    low_price double, high_price double, volume bigint, bars bigint"""

_MERGE_AGGREGATES = {
    "opening": F.min,
    "closing": F.max,
    "low_price": F.min,
    "high_price": F.max,
    "volume": F.sum,
    "bars": F.sum,
}


def time_price_struct(time: Column, price: Column) -> Column:
    """Build an ``(at, price)`` struct, which sorts by time and then by price."""
    return struct(time.alias("at"), price.alias("price"))


def with_candle_state(bars: DataFrame, time: str = "bar_time") -> DataFrame:
    """Add single-bar candle state to each bar, using ``time`` as the ordering column."""
    return bars.withColumns(_bar_state(time))


def merge_candles(
    candles: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Merge candles into one per group of ``keys``, also computing any ``extra_aggs``."""
    return sort_aggregate(
        candles,
        keys,
        *(agg_fn(name).alias(name) for name, agg_fn in _MERGE_AGGREGATES.items()),
        *extra_aggs
    )


def aggregate_bars(
    bars: DataFrame, keys: Sequence[str], *extra_aggs: Column, time: str = "bar_time"
) -> DataFrame:
    """Aggregate bars directly into candles, like ``merge_candles``, using ``time`` as the ordering column.

    Each task sorts its input before aggregating. The structs are therefore built inside the
    aggregate, after the sort, so they do not increase the size of each buffered row.
    """
    candle_aggs = (
        _MERGE_AGGREGATES[name](value).alias(name)
        for name, value in _bar_state(time).items()
    )
    return sort_aggregate(bars, keys, *candle_aggs, *extra_aggs)


def with_open_close_prices(candles: DataFrame) -> DataFrame:
    """Add ``open_price`` and ``close_price`` as top-level columns."""
    return candles.withColumns(
        {"open_price": col("opening.price"), "close_price": col("closing.price")}
    )


def compute_daily_ohlcv(
    bars: DataFrame, *extra_aggs: Column, time: str = "bar_time"
) -> DataFrame:
    """Return one row per instrument-day with ``OHLCV_COLUMNS``, the ``bars`` count and any ``extra_aggs``."""
    return with_open_close_prices(
        aggregate_bars(bars, DAY_KEY, *extra_aggs, time=time)
    ).drop("opening", "closing")


def with_daily_metrics(bars: DataFrame, *metrics: str) -> DataFrame:
    """Add the instrument's daily ``metrics``, such as ``open_price``, to each of its complete bars.

    A window would sort a whole instrument-day in one task, so the aggregate is joined back instead.
    """
    daily_df = compute_daily_ohlcv(bars).select(*DAY_KEY, *metrics, "bars")
    return join_group_aggregates(bars, daily_df, DAY_KEY, size="bars").drop("bars")


def _bar_state(time: str) -> dict[str, Column]:
    return {
        "opening": time_price_struct(col(time), col("start_price")),
        "closing": time_price_struct(col(time), col("end_price")),
        "low_price": col("min_price"),
        "high_price": col("max_price"),
        "volume": col("traded_volume"),
        "bars": lit(1).cast("bigint"),
    }
