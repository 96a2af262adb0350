"""The current report table, maintained by upserting each run's report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from candlemill.functions.dates import period_start
from candlemill.functions.logic import first_matching_label
from candlemill.model import DAY_KEY, REPORT_COLUMNS
from candlemill.runtime import cached
from candlemill.sinks.versioned import VersionedTable, day_filter_in

_SCHEMA = """isin string, trade_date date, opening_price_eur double, closing_price_eur double,
    minimum_price_eur double, maximum_price_eur double, daily_traded_volume bigint,
    change_prev_closing_pct double, inserted_by string, written_by string, month date"""


class ReportTable:
    """One row per instrument and day, partitioned by month. Upserts rewrite only the affected partitions."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = VersionedTable(spark, path, _SCHEMA, "month")

    def upsert(self, report: DataFrame, merge_id: str) -> None:
        """Insert new keys and overwrite all measures of existing keys, even when the new value is null."""
        incoming = report.select(
            *DAY_KEY,
            *REPORT_COLUMNS.measures,
            lit(merge_id).alias("inserted_by"),
            lit(merge_id).alias("written_by"),
            period_start(col("trade_date"), "month").alias("month"),
        )
        with cached(incoming):
            partition_filter = day_filter_in(incoming, "month")
            self.table.replace(
                _merge(self.table.read(partition_filter), incoming),
                merge_id,
                partition_filter,
            )

    def read(self) -> DataFrame:
        """Return the current report."""
        return self.table.read().select(*DAY_KEY, *REPORT_COLUMNS.measures)

    def read_with_actions(self, merge_id: str) -> DataFrame:
        """Return the current report with each row's ``merge_action``. ``merge_id`` must be the latest merge."""
        actions = {
            "inserted": col("inserted_by") == merge_id,
            "replaced": col("written_by") == merge_id,
        }
        action = first_matching_label(actions, otherwise="kept").alias("merge_action")
        return self.table.read().select(*DAY_KEY, *REPORT_COLUMNS.measures, action)


def _merge(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    has_incoming_row = col("new.written_by").isNotNull()
    merged_columns = [
        when(has_incoming_row, col(f"new.{name}"))
        .otherwise(col(f"old.{name}"))
        .alias(name)
        for name in (*REPORT_COLUMNS.measures, "written_by")
    ]
    inserted_by = coalesce("old.inserted_by", "new.inserted_by").alias("inserted_by")
    join_keys = [*DAY_KEY, "month"]
    return (
        existing.alias("old")
        .join(incoming.alias("new"), join_keys, "full")
        .select(*join_keys, *merged_columns, inserted_by)
    )
