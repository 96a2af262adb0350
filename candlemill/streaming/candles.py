"""Streaming candle aggregation: daily candles updated by late bars, and finalized intraday candles."""

from collections.abc import Callable
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    monotonically_increasing_id,
    when,
)

from candlemill.functions.dates import (
    bucket_start,
    format_clock_time,
    minute_of_day,
    minutes,
    timestamp_at_minute,
    timestamp_literal,
)
from candlemill.model import LIVE_COLUMNS
from candlemill.operators.bars import filter_usable_bars
from candlemill.operators.candles import (
    CANDLE_STATE_SCHEMA,
    with_candle_state,
    merge_candles,
    time_price_struct,
    with_open_close_prices,
)
from candlemill.operators.relational import union_by_name
from candlemill.runtime import cached
from candlemill.storage import join_path
from candlemill.streaming.job import TableJob
from candlemill.upkeep.running_report import IncrementalReport

_PENDING = f"isin string, window_start timestamp_ntz, {CANDLE_STATE_SCHEMA}"

_SEALED = """isin string, window_start timestamp_ntz, open_price double, close_price double,
    low_price double, high_price double, volume bigint, bars bigint"""

_LATE = """isin string, security_id bigint, window_start timestamp_ntz, trade_date date,
    bar_time string, start_price double, end_price double, min_price double, max_price double,
    traded_volume bigint, received_at timestamp_ntz"""

_CANDLES_PER_TASK = 250_000


class LiveReport(TableJob):
    """Incrementally updates the daily report without a ledger, accepting arbitrarily late bars."""

    def __init__(
        self, spark: SparkSession, path: str, first_date: date | None = None
    ) -> None:
        super().__init__(spark, path)
        self._first_date = first_date
        self._report = IncrementalReport(spark, join_path(path, "report"))
        self.tables["report"] = self._report.table

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*LIVE_COLUMNS.required, "received_at")

    def absorb(self, batch: DataFrame, batch_id: str) -> None:
        self._report.add(batch, batch_id)

    def read(self) -> DataFrame:
        """Return the daily report for all bars processed so far."""
        return self._report.read(self._first_date).drop("received_at")


class FinalizedCandles(TableJob):
    """Writes each candle once, after its grace period, and routes late bars to a separate table.

    The watermark is the latest ``received_at`` seen. With an event-time watermark, a single bar
    with a wrong date could finalize every open window.

    Each batch is read once. Late bars get IDs in read order, so a retried task must receive its
    rows in the same order, as it does with file and Kafka sources.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        width_minutes: int = 15,
        wait_minutes: int = 10,
    ) -> None:
        super().__init__(spark, path)
        self._width_minutes = width_minutes
        self._wait_minutes = wait_minutes
        self._pending = self.add_table("pending", _PENDING)
        self._sealed = self.add_table("sealed", _SEALED)
        self._late = self.add_table("late", _LATE)

    def prepare(self, stream: DataFrame) -> DataFrame:
        window_start = timestamp_at_minute(
            col("trade_date"), bucket_start(col("minute"), self._width_minutes)
        )
        return (
            filter_usable_bars(stream)
            .withColumn("window_start", window_start)
            .select(*self._late.schema.names)
        )

    def absorb(self, batch: DataFrame, batch_id: str) -> None:
        watermark = self._clock()
        # Treat bars that were delayed upstream as arriving at the current watermark.
        is_late = (
            greatest("received_at", timestamp_literal(watermark)) > self._deadline()
        )
        # Give each late bar a unique ID so that the merge keeps it as a single-bar candle.
        incoming = with_candle_state(
            batch.withColumn("late_no", when(is_late, monotonically_increasing_id()))
        )
        # Minute-of-day values take less space than time strings in the merge's sort.
        partial_candles = _convert_times(
            union_by_name([self._pending.read(), incoming]), minute_of_day
        )
        max_received_at, max_security_id = (
            F.max(name).alias(name) for name in ("received_at", "security_id")
        )
        with cached(
            merge_candles(
                partial_candles,
                ["isin", "window_start", "late_no"],
                max_received_at,
                max_security_id,
            )
        ) as merged:
            latest_arrival, row_count = merged.agg(max_received_at, count("*")).first()
            # Partitions are already balanced after the merge, so coalesce is enough to avoid small files.
            candles = _convert_times(merged, format_clock_time).coalesce(
                row_count // _CANDLES_PER_TASK + 1
            )
            is_on_time = col("late_no").isNull()
            self._late.append(_as_bars(candles.filter(~is_on_time)), batch_id)
            self._advance(
                candles.filter(is_on_time),
                max(watermark, latest_arrival or watermark),
                batch_id,
            )

    def close(self) -> None:
        """Finalize all pending candles. Call only after the feed has ended and the stream has stopped."""
        pending = self._pending.read()
        last_deadline = pending.agg(F.max(self._deadline())).first()[0]
        if last_deadline is not None:
            self._advance(
                pending,
                last_deadline + timedelta.resolution,
                f"close-{last_deadline:%Y%m%d%H%M}",
            )

    def read(self) -> DataFrame:
        """Return the finalized candles."""
        return self._sealed.read()

    def read_late(self) -> DataFrame:
        """Return the usable bars that arrived after their candle's grace period."""
        return self._late.read()

    def _advance(self, candles: DataFrame, clock: datetime, change_id: str) -> None:
        is_expired = self._deadline() < timestamp_literal(clock)
        self._sealed.append(
            with_open_close_prices(candles.filter(is_expired)), change_id
        )
        self._pending.replace(
            candles.filter(~is_expired), change_id, notes={"clock": clock.isoformat()}
        )

    def _clock(self) -> datetime:
        return datetime.fromisoformat(
            self._pending.notes().get("clock", datetime.min.isoformat())
        )

    def _deadline(self) -> Column:
        return col("window_start") + minutes(self._width_minutes + self._wait_minutes)


def _convert_times(
    candles: DataFrame, convert: Callable[[Column], Column]
) -> DataFrame:
    """Apply ``convert`` to the opening and closing times of ``candles``."""
    return candles.withColumns(
        {
            name: time_price_struct(convert(col(name)["at"]), col(name)["price"])
            for name in ("opening", "closing")
        }
    )


def _as_bars(candles: DataFrame) -> DataFrame:
    """Restore the original bar columns on single-bar candles."""
    return candles.withColumns(
        {
            "trade_date": col("window_start").cast("date"),
            "bar_time": col("opening.at"),
            "start_price": col("opening.price"),
            "end_price": col("closing.price"),
            "min_price": col("low_price"),
            "max_price": col("high_price"),
            "traded_volume": col("volume"),
        }
    )
