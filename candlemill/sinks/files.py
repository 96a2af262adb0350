"""Write DataFrames as CSV or Parquet directories and read them back unchanged."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from candlemill.errors import TargetExistsError, UnsupportedFormatError
from candlemill.functions.numbers import null_if_nan
from candlemill.functions.text import named
from candlemill.operators.bars import get_float_columns
from candlemill.runtime import cached, create_local_df
from candlemill.sources.csv_files import CSV_OPTIONS, read_csv
from candlemill.storage import Folder, escape_glob

log = logging.getLogger(__name__)

FILE_FORMATS = ("csv", "parquet")

# Spark writes this marker last, after all data files have been committed.
SUCCESS_MARKER = "_SUCCESS"

# An explicit line separator preserves carriage returns in fields; the default timestamp format drops microseconds.
_EXPORT_OPTIONS = {"lineSep": "\n", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}

# Limit file size: fields may contain line breaks, so the CSV files are not splittable.
_ROWS_PER_CSV_FILE = 1_000_000

_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def validate_format(file_format: str) -> None:
    """Raise ``UnsupportedFormatError`` unless the format is exactly ``csv`` or ``parquet``."""
    if file_format not in FILE_FORMATS:
        raise UnsupportedFormatError(
            f"the file format must be one of {FILE_FORMATS}, not {file_format!r}"
        )


def write_csv(
    rows: DataFrame, path: str, *, replace: bool = False, compress: bool = False
) -> None:
    """Write UTF-8 CSV with a header in every file. Nulls, NaNs and empty strings become empty fields.

    If ``compress`` is set, the output is gzipped as ``.csv.gz`` files.
    """
    cleaned_df = rows.withColumns(
        {name: null_if_nan(named(name)) for name in get_float_columns(rows)}
    )
    writer = _create_writer(cleaned_df, path, replace).options(
        **CSV_OPTIONS, **_EXPORT_OPTIONS
    )
    if compress:
        writer = writer.options(**_GZIP_OPTIONS)
    writer.option("maxRecordsPerFile", _ROWS_PER_CSV_FILE).csv(
        path, header=True, emptyValue=""
    )


def write_parquet(rows: DataFrame, path: str, *, replace: bool = False) -> None:
    """Write ``rows`` to ``path`` as Parquet."""
    _create_writer(rows, path, replace).parquet(path)


def write_partitioned_by_day(
    rows: DataFrame,
    path: str,
    day_column: str,
    *,
    replace: bool = False,
    keep_other_days: bool = False,
    rebalance: bool = True,
) -> None:
    """Write Parquet partitioned by ``day_column`` to allow partition pruning.

    Rebalancing writes a small partition as one file and splits a large one across tasks; disable it
    if the input is already distributed that way. ``keep_other_days`` enables dynamic partition
    overwrite, which replaces only the days present in ``rows``.
    """
    writer = _create_writer(
        rows.hint("rebalance", named(day_column)) if rebalance else rows,
        path,
        replace,
        day_column,
    )
    overwrite_mode = "dynamic" if keep_other_days else "static"
    writer.option("partitionOverwriteMode", overwrite_mode).partitionBy(
        day_column
    ).parquet(path)


def write_as(
    rows: DataFrame,
    path: str,
    file_format: str,
    *,
    replace: bool = False,
    compress: bool = False,
) -> None:
    """Write ``rows`` in ``file_format``. ``compress`` applies only to CSV; Parquet has its own codec."""
    validate_format(file_format)
    write = (
        partial(write_csv, compress=compress) if file_format == "csv" else write_parquet
    )
    write(rows, path, replace=replace)
    log.info("wrote %s", path)


def write_if_not_empty(
    rows: DataFrame, path: str, file_format: str, *, replace: bool = False
) -> bool:
    """Write ``rows`` if it is not empty, and return whether anything was written.

    Empty input is skipped for every format. A skipped or rejected write creates no output.
    """
    with cached(rows):
        if rows.isEmpty():
            log.info("nothing to write to %s", path)
            return False
        write_as(rows, path, file_format, replace=replace)
    return True


def read_exports(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    file_format: str = "parquet",
) -> DataFrame:
    """Read directories written by this module. Return an empty DataFrame if ``paths`` is empty."""
    validate_format(file_format)
    if not paths:
        return create_local_df(spark, [], schema)
    if file_format == "csv":
        return read_csv(spark, paths, schema, mode="FAILFAST", **_EXPORT_OPTIONS)
    return (
        spark.read.schema(schema)
        .parquet(*map(escape_glob, paths))
        .select(*map(named, schema.names))
    )


def store(rows: DataFrame, path: str) -> DataFrame:
    """Materialize ``rows`` in a new Parquet directory and return a DataFrame that reads from it."""
    write_parquet(rows, path)
    return read_exports(rows.sparkSession, [path], rows.schema)


def _create_writer(
    rows: DataFrame, path: str, replace: bool, day_column: str | None = None
) -> DataFrameWriter:
    """Create a writer for a new path or, with ``replace``, a path that contains only a previous export."""
    target = Folder(rows.sparkSession, path)
    target_exists = target.exists()
    if target_exists and not replace:
        raise TargetExistsError(f"{path} exists already")
    if target_exists and not _is_export(target, day_column):
        raise TargetExistsError(f"{path} holds something other than an earlier export")
    writer = rows.write.mode("overwrite" if target_exists else "errorifexists")
    return writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


def _is_export(target: Folder, day_column: str | None) -> bool:
    export_prefixes = (
        f"{day_column}=" if day_column else "part-",
        SUCCESS_MARKER,
        "_temporary",
        ".spark-staging",
    )
    return not target.is_file() and all(
        name.startswith(export_prefixes) for name in target.find()
    )
