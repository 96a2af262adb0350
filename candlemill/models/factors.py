"""Extract the principal factors that explain most of the daily returns across all instruments."""

from collections.abc import Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exists, explode, size

from candlemill.operators.histories import (
    to_matrix_by_date,
    build_return_histories,
    normalize_rows,
)
from candlemill.runtime import materialize, create_local_df

_SCHEMA = "factor_no int, trade_date date, weight double, explained_share double"


def compute_return_factors(
    bars: DataFrame, num_factors: int = 3, min_days: int = 40
) -> DataFrame:
    """Compute the top principal components of the instruments' L2-normalized plausible returns.

    Executors aggregate any number of instruments into a single days-by-days Gram matrix. Only that
    matrix (50 MB for ten years) is collected to the driver and decomposed.
    """
    returns = col("daily_return")
    is_eligible = (size(returns) >= min_days) & exists(
        returns, lambda value: value != 0
    )
    histories_df = materialize(build_return_histories(bars).filter(is_eligible))
    trade_dates = sorted(
        day
        for (day,) in histories_df.select(explode("trade_date")).distinct().collect()
    )
    if not trade_dates:
        return create_local_df(bars.sparkSession, [], _SCHEMA)

    eigenvalues, eigenvectors = np.linalg.eigh(
        _compute_gram_matrix(histories_df, trade_dates)
    )
    rows = []
    for factor_no in range(1, min(num_factors, len(trade_dates)) + 1):
        weights, explained_share = (
            eigenvectors[:, -factor_no],
            eigenvalues[-factor_no] / eigenvalues.sum(),
        )
        # An eigenvector's sign is arbitrary. Making its largest weight positive keeps runs comparable.
        weights = weights * np.sign(weights[np.abs(weights).argmax()])
        rows += [
            (factor_no, day, weight, explained_share)
            for day, weight in zip(trade_dates, weights, strict=True)
        ]
    return create_local_df(bars.sparkSession, rows, _SCHEMA)


def _compute_gram_matrix(
    histories_df: DataFrame, trade_dates: list[date]
) -> np.ndarray:
    """Sum the products of normalized returns over all instruments, for each pair of dates."""
    calendar = np.array(trade_dates, dtype="datetime64[D]")

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_gram = np.zeros((len(calendar), len(calendar)))
        for batch in batches:
            vectors = normalize_rows(
                to_matrix_by_date(batch["trade_date"], batch["daily_return"], calendar)
            )
            partial_gram += vectors.T @ vectors
        yield pa.record_batch(
            {"day_no": np.arange(len(calendar)), "products": list(partial_gram)}
        )

    rows = (
        histories_df.mapInArrow(sum_partition, "day_no bigint, products array<double>")
        .groupBy("day_no")
        .agg(Summarizer.sum(array_to_vector("products")).alias("products"))
        .collect()
    )
    return np.array(
        [row.products.toArray() for row in sorted(rows, key=lambda row: row.day_no)]
    )
