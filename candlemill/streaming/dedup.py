"""Deduplicate redelivered bars in the live stream."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_and,
    coalesce,
    col,
    collect_list,
    expr,
    grouping_id,
    lit,
    pmod,
    struct,
    unix_date,
    when,
    xxhash64,
)

from candlemill.model import LIVE_BAR_SCHEMA
from candlemill.operators.relational import join_null_safe
from candlemill.runtime import create_local_df, create_scratch_folder, store_in
from candlemill.storage import ScratchFolder
from candlemill.streaming.job import TableJob

_BOOK_MINUTE = ("security_id", "trade_date", "bar_time")
_BARS_PER_TASK = 250_000
_EPOCH = date(1970, 1, 1)

# Sentinel epoch day for null dates.
_NO_DAY = -(1 << 31)


class BarDedup(TableJob):
    """Appends each distinct bar on first delivery. Corrections are not exact duplicates, so they are kept.

    Duplicates share an order book and minute, so a batch is compared only with stored bars that
    match on that key, regardless of their age. A single shuffle both co-locates duplicates and
    partitions the bars for writing, with partition sizes independent of the batch size.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._bars = self.add_table(
            "bars", LIVE_BAR_SCHEMA, "trade_date", rebalance=False
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*self._bars.schema.names)

    def absorb(self, batch: DataFrame, batch_id: str) -> None:
        existing_days = self._bars.days()
        flagged_bars = batch.withColumn("is_new", lit(True))
        with create_scratch_folder(self.spark) as scratch:
            day_counts, join_keys = _get_day_counts_and_keys(
                batch, existing_days, scratch
            )
            if overlapping_days := existing_days & day_counts.keys():
                existing_bars = join_null_safe(
                    self._bars.read(lambda day: day in overlapping_days),
                    join_keys,
                    _BOOK_MINUTE,
                    "left_semi",
                )
                flagged_bars = flagged_bars.unionByName(
                    existing_bars.withColumn("is_new", lit(False))
                )
            grouped = _assign_tasks(flagged_bars, day_counts, batch.columns).groupBy(
                "task", *batch.columns
            )
            deduplicated = grouped.agg(bool_and("is_new").alias("is_new"))
            self._bars.append(deduplicated.filter("is_new"), batch_id)

    def read(self) -> DataFrame:
        """Return the deduplicated bars."""
        return self._bars.read()


def _get_day_counts_and_keys(
    bars: DataFrame, existing_days: set[date | None], scratch: ScratchFolder
) -> tuple[dict[date | None, int], DataFrame]:
    """Compute bar counts per day and the distinct (order book, minute) keys on ``existing_days`` in one scan."""
    grouped = bars.groupingSets([["trade_date"], list(_BOOK_MINUTE)], *_BOOK_MINUTE)
    counts = grouped.agg(
        F.count("*").alias("size"), (grouping_id() > 0).alias("is_day")
    )
    is_day_total = col("is_day")
    observation = Observation()
    day_counts = collect_list(
        when(is_day_total, struct(unix_date("trade_date"), "size"))
    ).alias("sizes")
    observed_counts = counts.filter(is_day_total | _is_in_days(existing_days)).observe(
        observation, day_counts
    )
    # Materialize the keys so Spark knows whether they are small enough to broadcast before it scans the table.
    join_keys = store_in(
        scratch, observed_counts.filter(~is_day_total).select(*_BOOK_MINUTE)
    )
    return {
        None if day is None else _EPOCH + timedelta(day): count
        for day, count in observation.get["sizes"]
    }, join_keys


def _is_in_days(days: set[date | None]) -> Column:
    # A SQL string takes one JVM call even for years of dates, whereas ``isin`` makes several per date.
    date_literals = ", ".join(f"DATE '{day}'" for day in days - {None})
    matches_date = (
        expr(f"trade_date IN ({date_literals})") if date_literals else lit(False)
    )
    return matches_date | (col("trade_date").isNull() & lit(None in days))


def _assign_tasks(
    df: DataFrame, day_counts: Mapping[date | None, int], values: Sequence[str]
) -> DataFrame:
    """Split each day into partitions based on its row count. Rows with equal ``values`` get the same ``task``."""
    partition_counts = [
        -(-row_count // _BARS_PER_TASK) for row_count in day_counts.values()
    ]
    days = lit(
        [_NO_DAY if day is None else (day - _EPOCH).days for day in day_counts]
    ).cast("array<int>")
    day_index = (
        array_position(days, coalesce(unix_date("trade_date"), lit(_NO_DAY))).cast(
            "int"
        )
        - 1
    )
    offset, num_partitions = (
        lit(list(per_day)).cast("array<int>")[day_index]
        for per_day in (accumulate(partition_counts, initial=0), partition_counts)
    )
    partition_id = offset + pmod(xxhash64(*values), num_partitions).cast("int")
    return df.withColumn("task", partition_id).repartitionById(
        max(sum(partition_counts), 1), "task"
    )
