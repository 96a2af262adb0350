"""Validate bars and quarantine those that fail any rule."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from candlemill.errors import TargetExistsError
from candlemill.functions.dates import is_clock_time
from candlemill.functions.logic import all_matching_labels, all_of
from candlemill.functions.numbers import is_finite_positive
from candlemill.functions.text import matches
from candlemill.model import PRICE_COLUMNS
from candlemill.operators.bars import has_values
from candlemill.sinks.files import store, write_parquet
from candlemill.storage import Folder, join_path

# A country code, nine letters or digits, and a check digit.
_ISIN_PATTERN = "[A-Z]{2}[A-Z0-9]{9}[0-9]"


def with_violations(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add a ``violations`` column with the comma-separated names of the rules each bar fails.

    Incomplete bars cannot be validated further and are labeled only ``incomplete``.
    """
    time = col("bar_time")
    low = col("min_price")
    high = col("max_price")
    outside_session = (time < col("session_open")) | (time > col("session_close"))
    rules = {
        "bad_isin": ~matches(col("isin"), _ISIN_PATTERN),
        "bad_time": ~is_clock_time(time),
        "bad_price": ~all_of(is_finite_positive(col(price)) for price in PRICE_COLUMNS),
        "bad_range": ~(
            col("start_price").between(low, high) & col("end_price").between(low, high)
        ),
        "negative_volume": col("traded_volume") < 0,
        "closed_day": col("calendar_date").isNull(),
        "outside_session": outside_session & is_clock_time(time),
    }
    violations = when(has_values(bars), all_matching_labels(rules)).otherwise(
        "incomplete"
    )
    sessions = calendar.filter("is_trading_day")
    bars_with_sessions = bars.join(
        sessions, col("trade_date") == col("calendar_date"), "left"
    )
    return bars_with_sessions.select(*bars.columns, violations.alias("violations"))


def validate_bars(bars: DataFrame, calendar: DataFrame, path: str) -> DataFrame:
    """Write the tables ``<path>/verdict=clean`` and ``<path>/verdict=quarantine``; return the latter.

    Each bar lands in exactly one of them. Both have the bars' columns and ``violations``, which is
    empty in the clean one. ``path`` must be new.

    One partitioned write would make each task hold and sort all of its bars. They stream through
    one write per table instead, so ``bars`` must give the same rows each time it is read.
    """
    if Folder(bars.sparkSession, path).exists():
        raise TargetExistsError(f"{path} exists already")
    validated = with_violations(bars, calendar)
    is_valid = col("violations").eqNullSafe("")
    # Use a literal to avoid re-evaluating the rules after the filter.
    write_parquet(
        validated.filter(is_valid).withColumn("violations", lit("")),
        join_path(path, "verdict=clean"),
    )
    return store(validated.filter(~is_valid), join_path(path, "verdict=quarantine"))
