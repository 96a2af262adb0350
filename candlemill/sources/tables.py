"""Readers for the Parquet tables of a market dataset. See the README for table descriptions."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.storage import escape_glob, join_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table stored in the file or folder ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(escape_glob(join_path(data_dir, f"{name}.parquet")))


def read_live_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the live feed's minute bars."""
    return read_table(spark, data_dir, "minute_bars")
