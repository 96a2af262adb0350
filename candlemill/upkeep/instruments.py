"""Instrument master data derived from bars: order book identifier history and ISIN lineages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lead, struct

from candlemill.model import DAY_KEY
from candlemill.operators.bars import drop_incomplete, filter_usable_bars
from candlemill.operators.candles import aggregate_bars
from candlemill.operators.components import with_component
from candlemill.operators.relational import sort_aggregate
from candlemill.operators.skew import join_group_aggregates
from candlemill.runtime import materialize


def build_order_book_history(bars: DataFrame) -> DataFrame:
    """Build a type 2 slowly changing dimension of each order book's ISIN and ticker.

    Each day uses the book's most frequent ISIN and ticker pair, so a few mistyped bars do not create a version.
    ``valid_to`` is exclusive, and null for the current version.
    """
    group_keys = ("security_id", "trade_date", "isin", "mnemonic")
    most_frequent = F.min(
        struct(-col("count"), struct("isin", "mnemonic").alias("identity"))
    )
    daily_identifiers = (
        drop_incomplete(bars, group_keys)
        .groupBy(*group_keys)
        .count()
        .groupBy("security_id", "trade_date")
        .agg(most_frequent["identity"].alias("identity"))
    )

    book_window = Window.partitionBy("security_id").orderBy("trade_date")
    starts_version = ~col("identity").eqNullSafe(lag("identity").over(book_window))
    versions = (
        daily_identifiers.withColumn("starts_version", starts_version)
        .withColumn(
            "version_no", count_if("starts_version").over(book_window).cast("int")
        )
        .groupBy("security_id", "version_no", "identity.isin", "identity.mnemonic")
        .agg(F.min("trade_date").alias("valid_from"), count("*").alias("days_traded"))
    )

    valid_to = lead("valid_from").over(
        Window.partitionBy("security_id").orderBy("version_no")
    )
    return versions.select(
        "security_id",
        "version_no",
        "isin",
        "mnemonic",
        "valid_from",
        valid_to.alias("valid_to"),
        "days_traded",
    )


def build_isin_lineages(bars: DataFrame) -> DataFrame:
    """Assign each ISIN to a lineage: the connected component of ISINs linked by shared order books."""
    listings = materialize(
        drop_incomplete(bars, ["isin"]).select("isin", "security_id").distinct()
    )
    # Link each book's ISINs to its smallest ISIN (the anchor) to avoid generating all pairwise edges.
    book_anchors = sort_aggregate(
        listings, ["security_id"], F.min("isin").alias("anchor")
    )
    edges = listings.join(book_anchors, "security_id", "left")
    # Each book belongs to one lineage, so counting it only at its anchor avoids double counting.
    vertices = edges.groupBy("isin").agg(
        count_if(col("isin") == col("anchor")).alias("books")
    )
    members = materialize(
        with_component(vertices, "isin", edges.select("isin", "anchor"), "lineage_id")
    )
    sizes = members.groupBy("lineage_id").agg(
        count("*").alias("lineage_isins"), F.sum("books").alias("lineage_books")
    )
    return join_group_aggregates(
        members, sizes, ["lineage_id"], size="lineage_isins"
    ).select("isin", *sizes.columns)


def compute_lineage_closes(bars: DataFrame) -> DataFrame:
    """Compute a continuous series of daily closes and returns per lineage, with the ISIN of each close."""
    lineages = build_isin_lineages(bars).select("isin", "lineage_id")
    candles = aggregate_bars(filter_usable_bars(bars), DAY_KEY, time="minute").join(
        lineages, "isin"
    )
    last_trade = F.max(struct("closing", "isin")).alias("last")
    daily_closes = sort_aggregate(
        candles,
        ["lineage_id", "trade_date"],
        last_trade,
        F.sum("volume").alias("volume"),
    )
    close = col("last.closing.price")
    daily_return = (
        close / lag(close).over(Window.partitionBy("lineage_id").orderBy("trade_date"))
        - 1
    )
    measures = [
        close.alias("close_price"),
        "volume",
        daily_return.alias("daily_return"),
    ]
    return daily_closes.select("lineage_id", "trade_date", "last.isin", *measures)
