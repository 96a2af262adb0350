"""Convert a directory of small CSV deliveries to typed Parquet, partitioned by trade date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from candlemill.model import DELIVERY_COLUMNS, SourceColumns
from candlemill.runtime import cached
from candlemill.sinks.files import read_exports, write_partitioned_by_day, write_parquet
from candlemill.sources.deliveries import get_readable_bars, malformed_lines
from candlemill.storage import join_path


def archive_deliveries(
    parsed: DataFrame,
    path: str,
    columns: SourceColumns = DELIVERY_COLUMNS,
    *,
    replace: bool = False
) -> DataFrame:
    """Write parsed lines to ``<path>/bars`` and ``<path>/malformed``, and return the archived bars.

    Bars are partitioned by their own trade date, regardless of source file. With ``replace``, an
    existing archive is overwritten, which makes reruns idempotent.
    """
    bars = get_readable_bars(parsed)
    bars_path = join_path(path, "bars")
    with cached(parsed):
        write_partitioned_by_day(bars, bars_path, columns.trade_date, replace=replace)
        write_parquet(
            malformed_lines(parsed).hint("rebalance"),
            join_path(path, "malformed"),
            replace=replace,
        )
    return read_exports(parsed.sparkSession, [bars_path], bars.schema)


def summarize_archive(
    bars: DataFrame, columns: SourceColumns = DELIVERY_COLUMNS
) -> DataFrame:
    """Compute daily statistics for reconciling the archive against its source."""
    # Pre-aggregate first, because two distinct counts make Spark replicate every input row.
    partial_aggs = bars.groupBy(columns.trade_date, "object_key", columns.isin).agg(
        count("*").alias("bars"),
        F.sum(columns.traded_volume).alias("volume"),
        F.min(columns.min_price).alias("low_price"),
        F.max(columns.max_price).alias("high_price"),
    )
    return partial_aggs.groupBy(columns.trade_date).agg(
        F.sum("bars").alias("bars"),
        count_distinct("object_key").alias("source_files"),
        count_distinct(columns.isin).alias("instruments"),
        F.sum("volume").alias("volume"),
        F.min("low_price").alias("low_price"),
        F.max("high_price").alias("high_price"),
    )
