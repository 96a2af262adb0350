"""Parse delivered CSV files into typed bars. Malformed lines are flagged without failing the file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    struct,
    when,
)

from candlemill.functions.dates import parse_date
from candlemill.functions.logic import any_of, first_matching_label
from candlemill.functions.numbers import parse_decimal, parse_whole
from candlemill.functions.text import named, null_if_missing, quote_identifier
from candlemill.model import DELIVERY_COLUMNS, SourceColumns
from candlemill.sources.csv_files import CsvFiles


def parse_deliveries(
    files: CsvFiles, source_columns: SourceColumns = DELIVERY_COLUMNS
) -> DataFrame:
    """Parse the date, price and volume columns of every data line.

    Missing values become null and do not invalidate a line. An unparseable value or an extra field
    makes the line malformed, and ``reason`` holds the first failed check. Split the result with
    ``get_readable_bars`` and ``malformed_lines``.
    """
    raw_df = files.records(source_columns.required)
    parsers = {
        source_columns.trade_date: parse_date,
        **dict.fromkeys(source_columns.prices, parse_decimal),
        source_columns.traded_volume: parse_whole,
    }
    parsed_values = struct(
        *(parse(named(name)).alias(name) for name, parse in parsers.items())
    )
    # Use a generator so each value is parsed once rather than in every downstream filter on reason.
    typed_df = raw_df.withColumn("typed", explode(array(parsed_values)))

    def get_parsed_value(name: str) -> Column:
        return (
            expr(f"typed.{quote_identifier(name)}")
            if name in parsers
            else null_if_missing(name)
        )

    def has_parse_error(*names: str) -> Column:
        return any_of(
            isnull(get_parsed_value(name)) & isnotnull(null_if_missing(name))
            for name in names
        )

    reason = first_matching_label(
        {
            "too_many_fields": col("too_many_fields"),
            "bad_date": has_parse_error(source_columns.trade_date),
            "bad_price": has_parse_error(*source_columns.prices),
            "bad_volume": has_parse_error(source_columns.traded_volume),
        }
    )
    return typed_df.withColumn("reason", reason).select(
        "object_key",
        *(get_parsed_value(name).alias(name) for name in source_columns.required),
        "reason",
        when(col("reason").isNotNull(), col("line_text")).alias("line_text"),
    )


def get_readable_bars(parsed_df: DataFrame) -> DataFrame:
    """Return ``object_key`` and the source columns for valid lines, preserving duplicates and nulls."""
    return parsed_df.filter(col("reason").isNull()).drop("reason", "line_text")


def malformed_lines(parsed_df: DataFrame) -> DataFrame:
    """Return ``object_key``, the raw ``line_text`` and ``reason`` for malformed lines."""
    return parsed_df.filter(col("reason").isNotNull()).select(
        "object_key", "line_text", "reason"
    )
