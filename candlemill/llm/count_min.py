"""A distributed count-min sketch, stored as a table so that it scales with its input without saturating.

Counters are arranged in blocks of three rows by 64 columns. Each key maps to one block and one
counter in each of its rows, so a lookup is a single join. Consecutive blocks form shards, which
are merged independently. No part of the sketch is collected to the driver.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import getbit, shiftright, shiftrightunsigned

from candlemill.functions.logic import all_of
from candlemill.llm.arrays import run_start_mask
from candlemill.llm.frames import Workspace

_ROWS, _COLUMN_BITS = 3, 6
_SKETCH_WIDTH = 1 << _COLUMN_BITS
_BLOCKS_PER_SHARD = 1024
_CELLS_PER_SHARD = _BLOCKS_PER_SHARD * _ROWS * _SKETCH_WIDTH
_KEYS_PER_FLUSH = 1 << 18
_MASK_COLUMNS = [f"twice_{row}" for row in range(_ROWS)]


def filter_candidate_duplicates(
    workspace: Workspace, df: DataFrame, key: str, keys_per_block: int = 16
) -> DataFrame:
    """Return the rows whose ``key``, a 64-bit hash, has an estimated count of at least two.

    The sketch never undercounts, so there are no false negatives. With 16 keys per block, the false
    positive rate is about 1%. ``df`` is read three times and should be materialized.
    """
    blocks = df.count() // keys_per_block + 1
    partial_sketches = df.select(key).mapInArrow(
        partial(_sketch_partition, blocks),
        "shard long, cells array<int>, counts array<tinyint>",
    )
    schema = ", ".join(f"{name} long" for name in ["block", *_MASK_COLUMNS])
    sketch = workspace.store(
        partial_sketches.groupBy("shard").applyInArrow(_merge_shard, schema)
    )

    bit_positions = (
        shiftright(key, row * _COLUMN_BITS).bitwiseAND(_SKETCH_WIDTH - 1)
        for row in range(_ROWS)
    )
    is_candidate = all_of(
        getbit(mask, pos) == 1
        for mask, pos in zip(_MASK_COLUMNS, bit_positions, strict=True)
    )
    with_block = df.withColumn(
        "block", shiftrightunsigned(key, _ROWS * _COLUMN_BITS) % blocks
    )
    return with_block.join(sketch, "block").filter(is_candidate).select(*df.columns)


def _sketch_partition(
    blocks: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    key_buffer = []
    for batch in batches:
        key_buffer.append(batch.column(0).to_numpy())
        if sum(map(len, key_buffer)) >= _KEYS_PER_FLUSH:
            yield _build_sparse_sketch(np.concatenate(key_buffer), blocks)
            key_buffer = []
    if key_buffer:
        yield _build_sparse_sketch(np.concatenate(key_buffer), blocks)


def _build_sparse_sketch(keys: np.ndarray, blocks: int) -> pa.RecordBatch:
    """Return the nonzero counters for ``keys`` by shard. Counts are capped at two, enough to detect duplicates."""
    block = ((keys.view(np.uint64) >> _ROWS * _COLUMN_BITS) % blocks).astype(np.int64)
    cell_ids = [
        (block * _ROWS + row) * _SKETCH_WIDTH
        + (keys >> row * _COLUMN_BITS) % _SKETCH_WIDTH
        for row in range(_ROWS)
    ]
    cells, counts = np.unique(np.concatenate(cell_ids), return_counts=True)
    shards, cells = np.divmod(cells, _CELLS_PER_SHARD)
    shard_starts = np.flatnonzero(run_start_mask(shards))
    offsets = np.append(shard_starts, len(cells))
    return pa.record_batch(
        {
            "shard": shards[shard_starts],
            "cells": pa.ListArray.from_arrays(offsets, cells.astype(np.int32)),
            "counts": pa.ListArray.from_arrays(
                offsets, np.minimum(counts, 2).astype(np.int8)
            ),
        }
    )


def _merge_shard(
    key: tuple[pa.Scalar, ...], sketches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum a shard's counters across partitions and yield bitmasks marking counts of at least two."""
    counters = np.zeros(_CELLS_PER_SHARD)
    for batch in sketches:
        cells, counts = (
            batch[name].flatten().to_numpy() for name in ("cells", "counts")
        )
        counters += np.bincount(cells, counts, _CELLS_PER_SHARD)
    masks = np.packbits(counters >= 2, bitorder="little").view("<i8").reshape(-1, _ROWS)
    active_blocks = np.flatnonzero(masks.all(axis=1))
    columns = [
        key[0].as_py() * _BLOCKS_PER_SHARD + active_blocks,
        *(masks[active_blocks, row] for row in range(_ROWS)),
    ]
    yield pa.record_batch(columns, names=["block", *_MASK_COLUMNS])
