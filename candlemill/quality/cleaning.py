"""Apply the quality checks to remove duplicate, invalid and outlier bars before reporting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from candlemill.model import DAY_KEY, PRICE_COLUMNS
from candlemill.operators.relational import sort_aggregate
from candlemill.quality.audits import detect_bad_ticks
from candlemill.quality.validation import with_violations
from candlemill.runtime import materialize

_PRECEDENCE = ("received_at", "traded_volume", *PRICE_COLUMNS, "isin", "mnemonic")


def clean_bars(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Keep the latest bar per order book and minute, then drop invalid bars and bad ticks.

    Deduplication runs first, so dropping an invalid correction never restores the bar it superseded.
    Bars with a null ``security_id`` are keyed by ISIN instead.
    """
    dedup_key = ["security_id", "bookless_isin", "trade_date", "bar_time"]
    keyed = bars.withColumn(
        "bookless_isin", when(col("security_id").isNull(), col("isin"))
    )
    latest = sort_aggregate(
        keyed, dedup_key, F.max(struct(*_PRECEDENCE)).alias("latest")
    )
    validated = with_violations(
        latest.select("security_id", "trade_date", "bar_time", "latest.*"), calendar
    )
    valid_bars = materialize(
        validated.filter(col("violations") == "").drop("violations")
    )
    tick_key = [*DAY_KEY, "bar_time", "end_price"]
    return valid_bars.join(
        materialize(detect_bad_ticks(valid_bars).select(*tick_key).distinct()),
        tick_key,
        "left_anti",
    )
