"""Apply vectorized NumPy kernels to the daily histories of many instruments.

Recurrences, where each day depends on the previous day's result, cannot be expressed as window
functions. Instead, Spark collects each instrument's days into arrays, bounded in length by the
calendar, and tasks iterate over the days for a batch of a few hundred instruments at a time.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, struct, when
from pyspark.sql.types import DoubleType, StructField, StructType

from candlemill.operators.series import MAX_PLAUSIBLE_RETURN, compute_daily_returns

Kernel = Callable[..., Sequence[np.ndarray]]

_INSTRUMENT_BATCH_SIZE = 256


def build_histories(
    daily_df: DataFrame, *columns: str, only: Column | None = None
) -> DataFrame:
    """Return one row per ``isin``, with ``trade_date`` and each of ``columns`` as arrays sorted by date.

    If the predicate ``only`` is given, the arrays contain just the matching days and may be empty.
    """
    day_struct = struct("trade_date", *columns)
    history = sort_array(
        collect_list(day_struct if only is None else when(only, day_struct))
    )
    array_columns = (
        col("series")[name].alias(name) for name in ("trade_date", *columns)
    )
    return (
        daily_df.groupBy("isin")
        .agg(history.alias("series"))
        .select("isin", *array_columns)
    )


def build_return_histories(bars: DataFrame) -> DataFrame:
    """Build the ``daily_return`` history of each instrument with a usable bar, excluding implausible returns."""
    return build_histories(
        compute_daily_returns(bars),
        "daily_return",
        only=F.abs("daily_return") <= MAX_PLAUSIBLE_RETURN,
    )


def to_matrix_by_position(histories: pa.ListArray) -> np.ndarray:
    """Build a matrix with one left-aligned row per history, right-padded with NaN."""
    presence_mask = _build_presence_mask(histories)
    matrix = np.full(presence_mask.shape, np.nan)
    matrix[presence_mask] = flatten_histories(histories)
    return matrix


def to_matrix_by_date(
    dates: pa.ListArray, values: pa.ListArray, calendar: np.ndarray
) -> np.ndarray:
    """Build a matrix with one row per history and one column per ``calendar`` date. Missing days are NaN."""
    matrix = np.full((len(dates), len(calendar)), np.nan)
    row_indices = np.repeat(np.arange(len(dates)), dates.value_lengths().to_numpy())
    matrix[row_indices, np.searchsorted(calendar, flatten_histories(dates))] = (
        flatten_histories(values)
    )
    return matrix


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Replace NaN with 0 and L2-normalize each row. All-zero rows are left unchanged."""
    filled = np.nan_to_num(matrix)
    norms = np.linalg.norm(filled, axis=1, keepdims=True)
    return filled / np.where(norms > 0, norms, 1)


def flatten_histories(histories: pa.ListArray) -> np.ndarray:
    """Concatenate the values of all histories into a flat array."""
    return histories.flatten().to_numpy(zero_copy_only=False)


def with_daily_results(
    daily_df: DataFrame,
    kernel: Kernel,
    input_columns: Sequence[str],
    output_columns: Sequence[str],
) -> DataFrame:
    """Add ``output_columns`` to ``daily_df``, which has one row per ``isin`` and ``trade_date``.

    ``kernel`` takes one ``to_matrix_by_position`` matrix per input column and returns a matrix of the
    same shape per output column. Null inputs become NaN, and NaN outputs become null.
    """
    histories_df = build_histories(
        daily_df, *daily_df.drop("isin", "trade_date").columns
    )
    schema = _add_double_fields(
        daily_df.select(*histories_df.columns).schema, output_columns
    )

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _split_batches(batches):
            presence_mask = _build_presence_mask(chunk["trade_date"])
            results = kernel(
                *(to_matrix_by_position(chunk[name]) for name in input_columns)
            )
            columns = [
                chunk["isin"].take(presence_mask.nonzero()[0]),
                *(histories.flatten() for histories in chunk.columns[1:]),
                *(
                    pa.array(result[presence_mask], from_pandas=True)
                    for result in results
                ),
            ]
            yield pa.record_batch(columns, names=schema.names)

    return histories_df.mapInArrow(apply_kernel, schema)


def reduce_histories(
    histories_df: DataFrame,
    kernel: Kernel,
    input_columns: Sequence[str],
    output_columns: Sequence[str],
) -> DataFrame:
    """Reduce the ``input_columns`` arrays from ``build_histories`` to scalar ``output_columns`` per instrument."""
    passthrough_schema = histories_df.drop(*input_columns).schema
    schema = _add_double_fields(passthrough_schema, output_columns)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _split_batches(batches):
            results = kernel(
                *(to_matrix_by_position(chunk[name]) for name in input_columns)
            )
            columns = [
                *(chunk[name] for name in passthrough_schema.names),
                *map(pa.array, results),
            ]
            yield pa.record_batch(columns, names=schema.names)

    return histories_df.mapInArrow(apply_kernel, schema)


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _INSTRUMENT_BATCH_SIZE):
            yield batch.slice(start, _INSTRUMENT_BATCH_SIZE)


def _build_presence_mask(histories: pa.ListArray) -> np.ndarray:
    lengths = histories.value_lengths().to_numpy()
    return np.arange(lengths.max()) < lengths[:, None]


def _add_double_fields(schema: StructType, names: Sequence[str]) -> StructType:
    return StructType(
        [*schema.fields, *(StructField(name, DoubleType()) for name in names)]
    )
