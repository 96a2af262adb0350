"""Find pairs of instruments with matching daily series, without materializing a cross join.

Instruments are hashed into blocks of bounded size. Each pair of blocks forms a tile, which one task
compares using matrix multiplication, emitting only the matches. Larger buckets just produce more
tiles, so no task holds more than two blocks and no candidate is dropped.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import product
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from candlemill.operators.histories import to_matrix_by_date, flatten_histories

BLOCK_SIZE = 4096

# Tiles are processed in square sub-blocks of this size so the matrix products fit in the CPU cache.
_SUB_BLOCK_SIZE = 256

_TASKS_PER_CORE = 4


class PairComparator(Protocol):
    """Compares pairs of rows in one instruments-by-days matrix, where missing days are NaN."""

    def matches(
        self, left_rows: np.ndarray, right_rows: np.ndarray
    ) -> list[np.ndarray]:
        """Return the matches between two sets of rows: left indices, right indices and one array per measure."""


def find_matching_pairs(
    histories_df: DataFrame,
    value_column: str,
    comparator_factory: Callable[[np.ndarray], PairComparator],
    measures_ddl: str,
    bucket_columns: Sequence[str] = (),
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return ``isin_a``, ``isin_b`` and the measures for each match within a bucket, smaller ISIN first.

    ``histories_df`` holds histories of ``value_column`` and is read twice. ``measures_ddl`` is the DDL
    schema of the measures that the comparator returns.
    """
    histories_df = histories_df.select(
        "isin",
        "trade_date",
        value_column,
        struct(lit(0), *bucket_columns).alias("bucket"),
    )
    block_counts = histories_df.groupBy("bucket").agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    tiles = (
        histories_df.join(block_counts, "bucket")
        .withColumn("block", pmod(xxhash64("isin"), "blocks"))
        .withColumn("partner", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
    )
    schema = StructType.fromDDL(f"left string, right string, {measures_ddl}")

    def compare_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.concat_batches(list(batches))
        dates = tile["trade_date"]
        comparator = comparator_factory(
            to_matrix_by_date(
                dates, tile[value_column], np.unique(flatten_histories(dates))
            )
        )
        for left, right, *measures in _match_tile(tile, comparator):
            isins = [tile["isin"].take(left), tile["isin"].take(right)]
            yield pa.record_batch(
                [*isins, *map(pa.array, measures)], names=schema.names
            )

    # Tiles are small but CPU-heavy. A fixed partition count stops AQE from coalescing them by size.
    tile_key = ["bucket", "low", "high"]
    num_partitions = (
        _TASKS_PER_CORE * histories_df.sparkSession.sparkContext.defaultParallelism
    )
    matches = (
        tiles.repartition(num_partitions, *tile_key)
        .groupBy(*tile_key)
        .applyInArrow(compare_tile, schema)
    )
    return matches.select(
        least("left", "right").alias("isin_a"),
        greatest("left", "right").alias("isin_b"),
        *schema.names[2:],
    )


def _match_tile(
    tile: pa.RecordBatch, comparator: PairComparator
) -> Iterator[list[np.ndarray]]:
    """Yield matches by row index, between a tile's two blocks or within its single block."""
    block, low, high = (tile[name].to_numpy() for name in ("block", "low", "high"))
    is_same_block = low[0] == high[0]
    for left_rows, right_rows in product(_pieces(block == low), _pieces(block == high)):
        if is_same_block and right_rows[0] < left_rows[0]:
            continue
        left, right, *measures = comparator.matches(left_rows, right_rows)
        dedup_mask = (left < right) | (not is_same_block)
        if dedup_mask.any():
            yield [column[dedup_mask] for column in (left, right, *measures)]


def _pieces(is_member: np.ndarray) -> list[np.ndarray]:
    row_indices = np.flatnonzero(is_member)
    return [
        row_indices[start : start + _SUB_BLOCK_SIZE]
        for start in range(0, len(row_indices), _SUB_BLOCK_SIZE)
    ]
