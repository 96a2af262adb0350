"""Test each query against the reference SQL statement of the same name in its package."""

import inspect
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from typing import NamedTuple

import pytest

from tests.compare import assert_same_rows, run_sql

PACKAGES = (
    "operators",
    "sources",
    "sinks",
    "plans",
    "upkeep",
    "quality",
    "analytics",
    "streaming",
)

# Every query runs on the dirty dataset. These and all analytics queries also run on the sample dataset.
ALSO_ON_SAMPLE = {"daily_report", "incremental_run", "csv_scan"}

# These queries take a separate code path when there is no data to read, write or sample.
ALSO_ON_EMPTY = {
    "daily_report",
    "ordered_report",
    "incremental_run",
    "date_range_scan",
    "csv_to_parquet_archive",
    "calendar_filled_closes",
    "bad_tick_detection",
    "correlation_clusters",
    "stream_sealed_candles",
}


class Case(NamedTuple):
    query: Callable
    sql: str
    market: str


def discover_cases() -> Iterator[Case]:
    for package in PACKAGES:
        queries, statements = (
            import_module(f"candlemill.{package}.{name}") for name in ("queries", "sql")
        )
        for name, query in inspect.getmembers(queries, inspect.isfunction):
            sql = getattr(statements, name.upper(), None)
            if sql is None or query.__module__ != queries.__name__:
                continue
            yield Case(query, sql, "odd_market")
            if package == "analytics" or name in ALSO_ON_SAMPLE:
                yield Case(query, sql, "sample_market")
            if name in ALSO_ON_EMPTY:
                yield Case(query, sql, "empty_market")


@pytest.fixture(scope="module")
def results(spark, request):
    """Map each selected case to a future. Cases run concurrently because a single query leaves most cores idle."""

    def run_query(query, data_dir):
        return query(spark, data_dir).toArrow()

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        case: pool.submit(run_query, case.query, request.getfixturevalue(case.market))
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "case",
    list(discover_cases()),
    ids=lambda case: f"{case.query.__name__}-{case.market}",
)
def test_query_matches_reference_sql(request, results, case):
    expected = run_sql(case.sql, request.getfixturevalue(case.market))
    assert expected.num_rows > 0 or case.market == "empty_market"
    assert_same_rows(results[case].result(), expected)
