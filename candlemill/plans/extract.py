"""Extract daily candles and malformed lines in a single pass over the source files.

Each run needs both. Parsing twice would double its main cost, and caching the parsed lines would take
about as much space as the files. Instead, one aggregation groups bars by instrument and day and
malformed lines by their text, and only its small result is cached.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when

from candlemill.model import DAY_KEY, SourceColumns
from candlemill.operators.bars import has_values, alias_source_columns
from candlemill.operators.candles import aggregate_bars, with_open_close_prices
from candlemill.runtime import cached


@dataclass(frozen=True)
class ExtractResult:
    """Daily candles from complete bars, and each file's distinct malformed lines with counts in ``copies``."""

    days: DataFrame
    malformed: DataFrame


@contextmanager
def extracted(
    parsed: DataFrame, source: SourceColumns, *extra: Column
) -> Iterator[ExtractResult]:
    """Aggregate the output of ``parse_deliveries``, adding any ``extra`` aggregates to the daily candles."""
    is_malformed = col("reason").isNotNull()
    parse_error = when(is_malformed, struct("object_key", "line_text", "reason")).alias(
        "fault"
    )
    passthrough_cols = [name for name in parsed.columns if name not in source.required]
    lines_df = parsed.filter(is_malformed | has_values(parsed, source.required))
    bars_df = lines_df.select(
        *alias_source_columns(source), *passthrough_cols, parse_error
    )

    with cached(aggregate_bars(bars_df, [*DAY_KEY, "fault"], *extra)) as agg_df:
        malformed_df = agg_df.filter(col("fault").isNotNull()).select(
            "fault.*", col("bars").alias("copies")
        )
        yield ExtractResult(
            with_open_close_prices(agg_df.filter(col("fault").isNull())), malformed_df
        )
