"""Helpers for corpus operators: run Arrow kernels, persist intermediate tables and append result columns."""

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    broadcast,
    call_function,
    col,
    from_json,
    getbit,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from candlemill.llm.arrays import sizes_to_offsets, iter_slices
from candlemill.runtime import materialize, create_scratch_folder
from candlemill.storage import escape_glob

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Keep row groups small: a task buffers a full row group for each table it reads or writes.
_WRITE_OPTIONS = {"compression": "zstd", "parquet.block.size": 8 << 20}
# Vectored reads leave a column-sized native buffer allocated on every thread that served one.
_READ_OPTIONS = {"parquet.hadoop.vectored.io.enabled": False}

# monotonically_increasing_id() stores the row number in this many low bits, and the partition ID above them.
_ROW_BITS = 33

# Caps the broadcast bitmap at about a million 64-bit words.
_FILTER_BITS = 1 << 26


def make_arrow_udf(
    kernel: Callable[..., pa.Array | list], return_ddl: str
) -> Callable[..., Column]:
    """Wrap ``kernel``, which returns one value per row, in an Arrow UDF.

    The kernel receives slices of Arrow arrays, sized according to its first argument.
    """
    _configure_arrow_batch_size(SparkSession.active())
    return_type = DataType.fromDDL(return_ddl)
    arrow_type = to_arrow_type(return_type)

    def run(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in iter_slices(columns[0]):
                values = kernel(*(column[row_slice] for column in columns))
                yield (
                    values.cast(arrow_type)
                    if isinstance(values, pa.Array)
                    else pa.array(values, arrow_type)
                )

    return arrow_udf(run, return_type)


def apply_table_kernel(
    df: DataFrame, kernel: Callable[..., Sequence], schema_ddl: str
) -> DataFrame:
    """Apply ``kernel`` to all columns, sliced as in ``make_arrow_udf``. It may return any number of rows."""
    _configure_arrow_batch_size(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch.column(0)):
                yield pa.record_batch(
                    list(kernel(*batch[row_slice].columns)), schema=arrow_schema
                )

    return df.mapInArrow(run, schema)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Append the fields of ``struct``, replacing columns of the same name (case-insensitive)."""
    temp_col = _get_unused_column_name(df)
    struct_df = df.withColumn(temp_col, struct)
    return (
        struct_df.drop(*struct_df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def with_lookup_fields(
    df: DataFrame,
    lookup_df: DataFrame,
    lookup_key: str,
    key_expr: Column,
    derive_fields: Callable[[Column], Column],
) -> DataFrame:
    """Left join ``lookup_df`` and append the fields that ``derive_fields`` builds from each match.

    Rows match when ``lookup_key`` equals ``key_expr``. The match is passed as a struct, or null if
    there is none, so the columns of ``lookup_df`` cannot collide with those of ``df``.
    """
    keyed_df = df.withColumn(key_col := _get_unused_column_name(df), key_expr)
    match_col = _get_unused_column_name(keyed_df)
    joined_df = keyed_df.join(
        lookup_df.select(
            col(lookup_key).alias(key_col), F.struct("*").alias(match_col)
        ),
        key_col,
        "left",
    )
    return with_struct_fields(joined_df, derive_fields(col(match_col))).drop(
        key_col, match_col
    )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Drop most rows whose ``key`` is not in ``keys_df`` before a join, without shuffling the wide ``df``.

    The filter is a fixed-size bitmap with no false negatives. Beyond tens of millions of keys, it
    only lets more false positives through to the join.
    """
    bit_position = pmod(xxhash64(key), _FILTER_BITS).cast("int")
    word_index = shiftright(bit_position, 6)
    bit_offset = bit_position % 64
    bits = bit_or(call_function("shiftleft", lit(1).cast("long"), bit_offset)).alias(
        "filter_bits"
    )
    bitmap = broadcast(keys_df.groupBy(word_index.alias("filter_word")).agg(bits))
    return df.join(
        bitmap,
        (word_index == col("filter_word")) & (getbit("filter_bits", bit_offset) == 1),
        "left_semi",
    )


def literal_array(values: Sequence | np.ndarray, element_type: str = "long") -> Column:
    """Build an array literal that is a single query plan node regardless of its length."""
    return from_json(
        lit(json.dumps(np.asarray(values).tolist())), f"array<{element_type}>"
    )


class Workspace:
    """Store an operator's intermediate tables in the shared scratch folder until the ``with`` block exits.

    Stored tables survive executor loss. Their shuffle files are released immediately, so an
    operator's peak disk usage is that of its largest step rather than the sum of all steps.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = create_scratch_folder(spark)
        self._tables = 0

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._folder.discard()

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a temporary Parquet table that is valid inside the ``with`` block."""
        self._tables += 1
        path = self._folder.path(f"table-{self._tables}")
        with self._releasing_shuffles():
            df.write.options(**_WRITE_OPTIONS).parquet(path)
        return (
            self._spark.read.options(**_READ_OPTIONS)
            .schema(df.schema)
            .parquet(escape_glob(path))
        )

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` for the lifetime of the application."""
        with self._releasing_shuffles():
            return materialize(df)

    def numbered(
        self,
        df: DataFrame,
        order_by: Sequence[Column | str],
        group_col: str | None = None,
    ) -> DataFrame:
        """Store ``df`` with a zero-based row ``number`` in ``order_by`` order, avoiding a single-partition sort.

        If ``group_col`` names a column of small non-negative integers, numbering restarts for each
        group. Only one count per range partition and group is collected to the driver.
        """
        sorted_df = df.orderBy(*([group_col] if group_col else []), *order_by)
        stored_df = self.store(
            sorted_df.withColumn("number", monotonically_increasing_id())
        )
        partition_id = shiftright("number", _ROW_BITS).cast("int")
        group_id = col(group_col) if group_col else lit(0)
        sizes = (
            stored_df.groupBy(partition_id.alias("part"), group_id.alias("member"))
            .count()
            .toArrow()
        )
        partition_ids, group_ids, counts = (
            column.to_numpy() for column in sizes.columns
        )

        def get_offsets(keys: np.ndarray) -> Column:
            return literal_array(
                sizes_to_offsets(np.bincount(keys, counts).astype(np.int64))
            )

        row_in_partition = col("number").bitwiseAND((1 << _ROW_BITS) - 1)
        return stored_df.withColumn(
            "number",
            get_offsets(partition_ids)[partition_id]
            + row_in_partition
            - get_offsets(group_ids)[group_id],
        )

    @contextmanager
    def _releasing_shuffles(self) -> Iterator[None]:
        previous_value = self._spark.conf.get(_SHUFFLE_CLEANUP_CONF, None)
        self._spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            yield
        finally:
            if previous_value is None:
                self._spark.conf.unset(_SHUFFLE_CLEANUP_CONF)
            else:
                self._spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured, as several copies of each text batch are held off-heap."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")


def _get_unused_column_name(df: DataFrame) -> str:
    name = "_held"
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
