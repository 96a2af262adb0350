"""Sessionize trading activity per instrument. Late bars can extend or merge existing sessions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    datediff,
    greatest,
    lit,
    window,
)

from candlemill.functions.dates import minutes, timestamp_at_minute
from candlemill.operators.backlog import explode_dates
from candlemill.operators.bars import filter_usable_bars
from candlemill.runtime import cached, get_shuffle_partitions
from candlemill.sinks.versioned import day_filter_in
from candlemill.streaming.job import TableJob

_SCHEMA = """isin string, session_start timestamp_ntz, session_end timestamp_ntz, bars bigint,
    volume bigint, end_date date"""


def join_sessions(sessions: DataFrame, max_pause_minutes: int) -> DataFrame:
    """Merge each instrument's sessions that overlap or are at most ``max_pause_minutes`` apart."""
    isin_window = Window.partitionBy("isin").orderBy("session_start")
    max_prior_end = F.max("session_end").over(
        isin_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "follows_pause",
            col("session_start") > max_prior_end + minutes(max_pause_minutes),
        )
        .withColumn("session_no", count_if("follows_pause").over(isin_window))
        .groupBy("isin", "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("bars").alias("bars"),
            F.sum("volume").alias("volume"),
        )
        .drop("session_no")
    )


class ActivitySessions(TableJob):
    """Streaming job that maintains a table of sessions, partitioned by end date.

    Each batch rewrites only the partitions that could hold a session affected by its bars. To bound
    that range, the table metadata tracks the maximum number of midnights any session has crossed (usually zero).
    """

    def __init__(
        self, spark: SparkSession, path: str, max_pause_minutes: int = 30
    ) -> None:
        super().__init__(spark, path)
        self._max_pause_minutes = max_pause_minutes
        self._sessions = self.add_table("sessions", _SCHEMA, "end_date")

    def prepare(self, stream: DataFrame) -> DataFrame:
        event_time = timestamp_at_minute(col("trade_date"), col("minute"))
        return filter_usable_bars(stream).select(
            "isin", event_time.alias("session_start"), "traded_volume"
        )

    def absorb(self, batch: DataFrame, batch_id: str) -> None:
        start = col("session_start")
        gap = minutes(self._max_pause_minutes)
        span_days = int(self._sessions.notes().get("midnights", 0))
        affected_dates = explode_dates(
            (start - gap).cast("date"), date_add((start + gap).cast("date"), span_days)
        )
        with cached(
            _build_partial_sessions(batch, self._max_pause_minutes)
        ) as incoming:
            partition_filter = day_filter_in(
                incoming.select(affected_dates.alias("day")), "day"
            )
            existing = self._sessions.read(partition_filter).drop("end_date")
            # Set the partition count explicitly, or Spark would coalesce them and give each task more to sort.
            combined = existing.unionByName(incoming).repartition(
                get_shuffle_partitions(self.spark), "isin"
            )
            merged = join_sessions(combined, self._max_pause_minutes)
            sessions = merged.withColumn("end_date", col("session_end").cast("date"))
            max_span = F.max(
                greatest(datediff("end_date", start.cast("date")), lit(span_days))
            ).alias("midnights")
            self._sessions.replace(
                sessions,
                batch_id,
                partition_filter,
                {"midnights": str(span_days)},
                extremes=[max_span],
            )

    def read(self) -> DataFrame:
        """Return the current sessions. Every usable bar processed so far belongs to exactly one."""
        return self._sessions.read().drop("end_date")


def _build_partial_sessions(bars: DataFrame, max_pause_minutes: int) -> DataFrame:
    """Pre-aggregate each instrument's bars into tumbling windows too short to contain a session gap.

    This bounds the window size in ``join_sessions`` by the time range rather than the number of bars.
    """
    window_start = window("session_start", f"{max(max_pause_minutes, 1)} minutes")[
        "start"
    ]
    return (
        bars.groupBy("isin", window_start.alias("slot"))
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_start").alias("session_end"),
            count("*").alias("bars"),
            F.sum("traded_volume").alias("volume"),
        )
        .drop("slot")
    )
