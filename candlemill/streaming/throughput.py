"""Monitor the live feed with hourly throughput, latency and completeness metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hour, lit, when

from candlemill.functions.dates import timestamp_at_minute
from candlemill.operators.bars import LATE_AFTER_SECONDS, arrival_delay, has_values
from candlemill.runtime import cached
from candlemill.sinks.versioned import day_filter_in
from candlemill.streaming.job import TableJob

_SCHEMA = """hour_start timestamp_ntz, bars bigint, incomplete_bars bigint, late_bars bigint,
    max_delay_s bigint, day date"""


class FeedThroughput(TableJob):
    """Feed metrics per arrival hour. They are updated on every batch, so the current partial hour is included."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._hours = self.add_table("hours", _SCHEMA, "day")

    def prepare(self, stream: DataFrame) -> DataFrame:
        arrival_date = col("received_at").cast("date")
        return stream.select(
            timestamp_at_minute(arrival_date, hour("received_at") * 60).alias(
                "hour_start"
            ),
            lit(1).alias("bars"),
            (~has_values(stream)).cast("int").alias("incomplete_bars"),
            when(arrival_delay() > LATE_AFTER_SECONDS, 1)
            .otherwise(0)
            .alias("late_bars"),
            arrival_delay().alias("max_delay_s"),
            arrival_date.alias("day"),
        )

    def absorb(self, batch: DataFrame, batch_id: str) -> None:
        with cached(_aggregate_by_hour(batch)) as incoming:
            partition_filter = day_filter_in(incoming, "day")
            self._hours.replace(
                _aggregate_by_hour(
                    self._hours.read(partition_filter).unionByName(incoming)
                ),
                batch_id,
                partition_filter,
            )

    def read(self) -> DataFrame:
        """Return the metrics for every hour in which at least one bar arrived."""
        return self._hours.read().drop("day")


def _aggregate_by_hour(metrics: DataFrame) -> DataFrame:
    sums = (
        F.sum(name).alias(name) for name in ("bars", "incomplete_bars", "late_bars")
    )
    return metrics.groupBy("hour_start", "day").agg(
        *sums, F.max("max_delay_s").alias("max_delay_s")
    )
