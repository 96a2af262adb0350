"""A bar table with upsert semantics: resends and corrections replace earlier versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from candlemill.functions.numbers import null_if_nan
from candlemill.model import PRICE_COLUMNS
from candlemill.operators.bars import drop_incomplete
from candlemill.operators.relational import sort_aggregate
from candlemill.sinks.versioned import VersionedTable, day_filter_in

BAR_KEY = ("security_id", "trade_date", "bar_time")

_SCHEMA = """security_id bigint, trade_date date, bar_time string, isin string,
    start_price double, end_price double, min_price double, max_price double,
    traded_volume bigint, received_at timestamp_ntz, versions bigint"""

# Keep the latest arrival. The other columns break ties, so the result is independent of row order.
_PRECEDENCE = (
    "received_at",
    "traded_volume",
    "end_price",
    "start_price",
    "min_price",
    "max_price",
    "isin",
)


class BarTable:
    """The latest bar per order book and minute, with a ``versions`` count, partitioned by trade date."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = VersionedTable(spark, path, _SCHEMA, "trade_date")

    def upsert(self, bars: DataFrame, load_id: str) -> None:
        """Upsert live bars, rewriting only the affected partitions. Idempotent per ``load_id``."""
        incoming = (
            drop_incomplete(bars, BAR_KEY)
            .withColumns(
                {price_col: null_if_nan(col(price_col)) for price_col in PRICE_COLUMNS}
            )
            .withColumn("versions", lit(1).cast("bigint"))
            .select(*self.table.schema.names)
        )
        partition_filter = day_filter_in(incoming, "trade_date")
        candidates = self.table.read(partition_filter).unionByName(incoming)
        self.table.replace(_get_latest_versions(candidates), load_id, partition_filter)

    def read(self) -> DataFrame:
        """Return the latest version of each bar."""
        return self.table.read()


def _get_latest_versions(candidates: DataFrame) -> DataFrame:
    latest = F.max(struct(*_PRECEDENCE)).alias("winner")
    deduplicated = sort_aggregate(
        candidates, BAR_KEY, latest, F.sum("versions").alias("versions")
    )
    return deduplicated.select(*BAR_KEY, "winner.*", "versions")
