"""Compare Spark results with DuckDB results, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from candlemill.analytics.sql import PLAUSIBLE_RETURNS

TABLES = (
    "minute_bars",
    "feed_files",
    "feed_lines",
    "run_ledger",
    "report_history",
    "corporate_actions",
    "market_calendar",
    "fx_rates",
    "documents",
    "embeddings",
)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in TABLES:
            if table in sql:
                path = Path(data_dir, f"{table}.parquet")
                connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def load_return_matrix(data_dir: str) -> pd.DataFrame:
    """Load plausible daily returns as a date-by-instrument matrix, with NaN for missing values."""
    returns = run_sql(PLAUSIBLE_RETURNS, data_dir).to_pandas()
    return returns.pivot(index="trade_date", columns="isin", values="daily_return")


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows in any order. Floats use a tolerance, as summation order varies."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted by non-float columns and then float columns, with nulls last."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(
        zip(*(column.to_pylist() for column in sorted_table.columns), strict=True)
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-10)
    return got == wanted
