"""Track each instrument's latest price. Both jobs keep about one row of state per instrument."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lead, row_number, struct

from candlemill.functions.dates import timestamp_literal
from candlemill.model import DAY_KEY
from candlemill.operators.bars import filter_usable_bars
from candlemill.operators.relational import sort_aggregate
from candlemill.runtime import cached
from candlemill.streaming.job import TableJob

_BOARD_SCHEMA = """isin string, trade_date date, bar_time string, last_price double, day_volume bigint,
    day_low double, day_high double, received_at timestamp_ntz"""

_PRICED_BAR_SCHEMA = "isin string, trade_date date, bar_time string, end_price double"

_RECENT_BARS_SCHEMA = f"{_PRICED_BAR_SCHEMA}, received_at timestamp_ntz"

_ALERTS_SCHEMA = f"{_PRICED_BAR_SCHEMA}, previous_price double, price_ratio double"


class PriceBoard(TableJob):
    """Maintains the latest price and that day's totals. Corrections overwrite the price; late bars do not."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._board = self.add_table("board", _BOARD_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_usable_bars(stream).select(
            *DAY_KEY,
            "bar_time",
            col("end_price").alias("last_price"),
            col("traded_volume").alias("day_volume"),
            col("min_price").alias("day_low"),
            col("max_price").alias("day_high"),
            "received_at",
        )

    def absorb(self, batch: DataFrame, batch_id: str) -> None:
        daily_stats = sort_aggregate(
            self._board.read().unionByName(batch),
            DAY_KEY,
            F.max(struct("bar_time", "received_at", "last_price")).alias("latest"),
            F.sum("day_volume").alias("day_volume"),
            F.min("day_low").alias("day_low"),
            F.max("day_high").alias("day_high"),
        )
        recency_rank = row_number().over(
            Window.partitionBy("isin").orderBy(desc("trade_date"))
        )
        self._board.replace(
            daily_stats.select("*", "latest.*", recency_rank.alias("age")).filter(
                col("age") == 1
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return the price board, with one row per instrument."""
        return self._board.read().drop("received_at")


class PriceAlerts(TableJob):
    """Appends an alert when the price ratio between consecutive in-order bars is outside the allowed range.

    A bar is in order if its minute is later than that of every bar received before it, so duplicates,
    corrections and out-of-order bars never trigger alerts. The most recently received bars are buffered
    until a later arrival or ``close``, since the next batch may contain more with the same ``received_at``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_ratio: float = 0.95,
        max_ratio: float = 1.05,
    ) -> None:
        super().__init__(spark, path)
        self._calm_ratios = (min_ratio, max_ratio)
        self._recent = self.add_table("recent_bars", _RECENT_BARS_SCHEMA)
        self._alerts = self.add_table("alerts", _ALERTS_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_usable_bars(stream).select(*self._recent.schema.names)

    def absorb(self, batch: DataFrame, batch_id: str) -> None:
        bars = self._recent.read().unionByName(batch)
        self._judge(
            bars, bars.agg(F.max("received_at")).first()[0] or datetime.min, batch_id
        )

    def close(self) -> None:
        """Evaluate all buffered bars. Call only after the feed has ended and the stream has stopped."""
        if last_change_id := self._recent.notes().get("open_since"):
            self._judge(self._recent.read(), datetime.max, f"close-{last_change_id}")

    def read(self) -> DataFrame:
        """Return the alerts emitted so far."""
        return self._alerts.read()

    def _judge(self, bars: DataFrame, cutoff: datetime, change_id: str) -> None:
        """Evaluate bars received before ``cutoff``. Keep each instrument's last in-order bar, backdated to sort first."""
        is_before_cutoff = col("received_at") < timestamp_literal(cutoff)
        is_alert = ~col("price_ratio").between(*self._calm_ratios)
        with cached(
            _get_in_order_bars(bars.filter(is_before_cutoff)).filter(
                is_alert | col("is_latest")
            )
        ) as alerts_and_latest:
            self._alerts.append(
                alerts_and_latest.filter(is_alert).hint("rebalance"), change_id
            )
            latest_bars = alerts_and_latest.filter("is_latest").withColumn(
                "received_at", timestamp_literal(datetime.min)
            )
            recent_bars = (
                bars.filter(~is_before_cutoff)
                .unionByName(latest_bars.select(*bars.columns))
                .hint("rebalance")
            )
            self._recent.replace(
                recent_bars,
                change_id,
                notes={} if cutoff == datetime.max else {"open_since": change_id},
            )


def _get_in_order_bars(bars: DataFrame) -> DataFrame:
    """Keep each minute's first-received bar, drop out-of-order bars, and add the ratio to the previous price."""
    first_received = F.min(struct("received_at", -col("end_price"), "end_price"))
    minute_bars = sort_aggregate(
        bars, [*DAY_KEY, "bar_time"], first_received.alias("first")
    )
    latest_first = Window.partitionBy("isin").orderBy(
        desc("trade_date"), desc("bar_time")
    )
    return (
        minute_bars.select(*DAY_KEY, "bar_time", "first.received_at", "first.end_price")
        .withColumn(
            "is_fresh", col("received_at") == F.min("received_at").over(latest_first)
        )
        .filter("is_fresh")
        .withColumns(
            {
                "previous_price": lead("end_price").over(latest_first),
                "is_latest": row_number().over(latest_first) == 1,
            }
        )
        .withColumn("price_ratio", col("end_price") / col("previous_price"))
    )
