"""Minute bar retention: expired days are rolled up into one daily candle per instrument."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from candlemill.model import DAY_KEY, LIVE_BAR_SCHEMA
from candlemill.operators.bars import has_values
from candlemill.operators.candles import (
    CANDLE_STATE_SCHEMA,
    with_candle_state,
    merge_candles,
    with_open_close_prices,
)
from candlemill.operators.report import format_report, with_change
from candlemill.sinks.versioned import VersionedTable, day_filter_in

_SCHEMA = f"{LIVE_BAR_SCHEMA}, received_at timestamp_ntz, summary struct<{CANDLE_STATE_SCHEMA}>"


class BarStore:
    """Raw bars and daily summaries of expired bars, partitioned by trade date.

    Both share one versioned table, so expiry replaces bars with their summaries in a single atomic
    commit. Each bar is counted exactly once even if expiry is interrupted.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = VersionedTable(spark, path, _SCHEMA, "trade_date")
        self._state = self.table.schema["summary"].dataType.names

    def add(self, bars: DataFrame, load_id: str) -> None:
        """Append live bars, which may include late arrivals for expired days. Idempotent per ``load_id``."""
        self.table.append(bars.withColumn("summary", lit(None)), load_id)

    def expire(self, cutoff: date) -> None:
        """Roll up bars dated before ``cutoff`` into summaries. Other days and bars with a null date are unchanged.

        Superseded files are deleted if this instance wrote them. Those from earlier runs are only
        dereferenced, and ``table.unused_folders()`` lists them for cleanup.
        """
        expired_rows = self.table.read(lambda day: day is not None and day < cutoff)
        pending_bars = expired_rows.filter(col("summary").isNull())
        if not pending_bars.isEmpty():
            partition_filter = day_filter_in(pending_bars, "trade_date")
            candles = self._daily(self.table.read(partition_filter)).select(
                *DAY_KEY, struct(*self._state).alias("summary")
            )
            summaries = pending_bars.limit(0).unionByName(
                candles, allowMissingColumns=True
            )
            self.table.replace(
                summaries, f"expire-{uuid.uuid4().hex}", partition_filter
            )
        self.table.remove_superseded()

    def report(self, first_date: date | None = None) -> DataFrame:
        """Return the daily report over all bars ever added, with ``expired_bars`` and ``kept_bars`` counts."""
        candles = self._daily(self.table.read()).withColumn(
            "kept_bars", col("bars") - col("expired_bars")
        )
        return format_report(
            with_change(with_open_close_prices(candles)),
            first_date,
            keep=["expired_bars", "kept_bars"],
        )

    def _daily(self, df: DataFrame) -> DataFrame:
        summary = col("summary")
        candles = with_candle_state(df.filter(summary.isNotNull() | has_values(df)))
        state = coalesce(summary, struct(*self._state)).alias("state")
        partial_candles = candles.select(
            *DAY_KEY, state, coalesce(summary["bars"], lit(0)).alias("expired")
        )
        return merge_candles(
            partial_candles.select("*", "state.*"),
            DAY_KEY,
            F.sum("expired").alias("expired_bars"),
        )
