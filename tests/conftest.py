"""Shared test fixtures: a Spark session and three datasets."""

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from candlemill.runtime import build_session
from tests.odd_market import make_edge_case_tables, write_market_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local Spark session. Uses a non-UTC time zone to expose time-zone-dependent results."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_market() -> str:
    """Return the path to the shared medium-sized dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the shared data sets")
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_market(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small dataset of dirty records and edge cases, and return its path."""
    return write_market_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_market(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a dataset of empty tables and return its path."""
    return write_market_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def run_on(spark: SparkSession, tmp_path: Path) -> Callable[..., DataFrame]:
    """Return a function that writes the given bars and other tables, then runs a query on them."""

    def run_query(
        query: Callable, bars: Iterable[dict] = (), **tables: list[tuple]
    ) -> DataFrame:
        return query(
            spark,
            write_market_tables(
                tmp_path,
                {"minute_bars": [tuple(row.values()) for row in bars], **tables},
            ),
        )

    return run_query


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that sets a Spark config value. Overridden keys are unset on teardown."""
    overridden_keys = []

    def set_conf(name: str, value: str) -> None:
        overridden_keys.append(name)
        spark.conf.set(name, value)

    yield set_conf
    for name in overridden_keys:
        spark.conf.unset(name)


@pytest.fixture
def cluster_like(configure: Callable[[str, str], None]) -> None:
    """Force large-scale execution plans on small data: split files, many tasks and no automatic broadcast joins."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.files.maxPartitionBytes", "4096")
