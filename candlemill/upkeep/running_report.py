"""An incrementally updated daily report that matches a full rebuild, no matter how late bars arrive."""

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, lit

from candlemill.functions.dates import period_start
from candlemill.model import DAY_KEY
from candlemill.operators.bars import standardize_bars
from candlemill.operators.candles import (
    CANDLE_STATE_SCHEMA,
    with_candle_state,
    merge_candles,
    with_open_close_prices,
)
from candlemill.operators.report import format_report, with_change
from candlemill.runtime import cached
from candlemill.sinks.versioned import VersionedTable, day_filter_in

_SCHEMA = (
    f"isin string, trade_date date, {CANDLE_STATE_SCHEMA}, received_at timestamp_ntz"
)


class IncrementalReport:
    """Unrounded, mergeable daily candles, partitioned by trade date.

    Percent changes are computed on read. If they were stored, a late bar would also require finding and
    rewriting the instrument's next trading day, which could be in any later partition.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = VersionedTable(spark, path, _SCHEMA, "trade_date")

    def add(self, bars: DataFrame, increment_id: str) -> None:
        """Merge live ``bars``, reading and rewriting only the affected partitions. Idempotent per ``increment_id``."""
        if self.table.has_applied(increment_id):
            return
        with cached(
            _daily(with_candle_state(standardize_bars(bars, keep=["received_at"])))
        ) as incoming:
            partition_filter = day_filter_in(incoming, "trade_date")
            self.table.replace(
                _daily(self.table.read(partition_filter).unionByName(incoming)),
                increment_id,
                partition_filter,
            )

    def read(self, first_date: date | None = None) -> DataFrame:
        """Return the report with ``received_at``, the latest arrival time among each row's bars."""
        return format_report(
            with_change(with_open_close_prices(self.table.read())),
            first_date,
            keep=["received_at"],
        )


def iter_monthly_increments(bars: DataFrame) -> Iterator[tuple[date, DataFrame]]:
    """Yield the bars for each arrival month, oldest first, using range filters that allow predicate pushdown."""
    received_at = col("received_at")
    months = (
        bars.select(period_start(received_at.cast("date"), "month"))
        .distinct()
        .collect()
    )
    for (month,) in sorted(months):
        start, end = (
            add_months(lit(month), offset).cast("timestamp_ntz") for offset in (0, 1)
        )
        yield month, bars.filter((received_at >= start) & (received_at < end))


def _daily(candles: DataFrame) -> DataFrame:
    return merge_candles(candles, DAY_KEY, F.max("received_at").alias("received_at"))
