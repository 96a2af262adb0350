"""Publish and read immutable reports identified by their run timestamp."""

import logging
import posixpath
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, regexp_extract, row_number
from pyspark.sql.types import DataType, LongType, StructType

from candlemill.errors import TargetExistsError
from candlemill.functions.text import named
from candlemill.runtime import cached, create_local_df
from candlemill.sinks.files import (
    SUCCESS_MARKER,
    validate_format,
    read_exports,
    write_as,
)
from candlemill.sources.csv_files import read_csv
from candlemill.storage import Folder, escape_glob

log = logging.getLogger(__name__)

# Format of the run timestamp in report names, e.g. 20220507_180000.
STAMP_FORMAT = "%Y%m%d_%H%M%S"

_RUNS_SCHEMA = "report_uri string, run_stamp string, published_at timestamp_ntz, is_adopted boolean"


@dataclass(frozen=True)
class ReportSeries:
    """A series of ``<prefix><stamp>.<file_format>`` directories, one per run with a non-empty report.

    Single files named ``<prefix><stamp><file_format>``, without the dot, are legacy reports adopted
    from a previous installation. They are read-only, and their columns are mapped by position.
    """

    prefix: str
    file_format: str = "parquet"
    stamp_format: str = STAMP_FORMAT

    def __post_init__(self) -> None:
        validate_format(self.file_format)

    def path(self, run_time: datetime) -> str:
        """Return the output path for ``run_time``."""
        return f"{self.prefix}{run_time.strftime(self.stamp_format)}.{self.file_format}"

    def publish(
        self, report_df: DataFrame, run_time: datetime, order: Sequence[str] = ()
    ) -> int:
        """Write ``report_df``, sorted by ``order`` within and across files, and return its row count.

        Empty reports are skipped. The report is cached so that counting, sampling the sort ranges
        and writing compute it only once.

        Retries with the same run time are idempotent: a complete report with identical rows is left
        unchanged, and partial output is quarantined. A complete report with different rows raises
        ``TargetExistsError``.
        """
        with cached(report_df):
            row_count = report_df.count()
            if row_count and not self._is_published(report_df, run_time):
                output_df = (
                    report_df.orderBy(*map(named, order))
                    if order
                    else report_df.hint("rebalance")
                )
                write_as(output_df, self.path(run_time), self.file_format)
        return row_count

    def complete_runs(self, spark: SparkSession) -> list[datetime]:
        """Return the run times of all complete reports, oldest first."""
        return sorted(self._complete_reports(spark))

    def read(
        self, spark: SparkSession, schema: StructType, run_time: datetime
    ) -> DataFrame:
        """Read the report for ``run_time``. Return an empty DataFrame if it is missing or incomplete."""
        is_complete = Folder(spark, self.path(run_time)).exists(SUCCESS_MARKER)
        return self._scan(spark, schema, [run_time] if is_complete else [])

    def read_all(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read all complete reports, adding ``run_stamp``, ``published_at`` and ``is_adopted``."""
        uris = self._complete_reports(spark)
        report_uri = (
            regexp_extract("_metadata.file_path", "(.*)/", 1) if uris else lit("")
        )
        df = self._scan(spark, schema, list(uris)).withColumn("report_uri", report_uri)
        reports = [(uri, ts, False) for ts, uri in uris.items()]

        folder, legacy_keys = self._find(spark, self.file_format)
        if legacy_keys:
            df = df.union(
                self._scan_adopted(
                    spark, schema, list(map(folder.path, legacy_keys.values()))
                )
            )
            reports += [(folder.uri(key), ts, True) for ts, key in legacy_keys.items()]
        run_metadata = [
            (uri, ts.strftime(self.stamp_format), ts, is_adopted)
            for uri, ts, is_adopted in reports
        ]
        return df.join(
            create_local_df(spark, run_metadata, _RUNS_SCHEMA), "report_uri"
        ).drop("report_uri")

    def read_current(
        self,
        spark: SparkSession,
        schema: StructType,
        key_columns: Sequence[str],
        with_stamp: bool = False,
    ) -> DataFrame:
        """Return the latest record per key across complete reports. Ties prefer non-legacy reports."""
        window = Window.partitionBy(*map(named, key_columns)).orderBy(
            desc("published_at"), "is_adopted"
        )
        ranked_df = self.read_all(spark, schema).withColumn(
            "age", row_number().over(window)
        )
        return ranked_df.filter(col("age") == 1).select(
            *map(named, schema.names), *(["run_stamp"] if with_stamp else [])
        )

    def _is_published(self, report_df: DataFrame, run_time: datetime) -> bool:
        """Return whether ``report_df`` is already published, quarantining any partial output at its path."""
        spark = report_df.sparkSession
        target = Folder(spark, self.path(run_time))
        if target.exists(SUCCESS_MARKER):
            existing_df = self._scan(spark, report_df.schema, [run_time])
            if (
                not existing_df.exceptAll(report_df)
                .union(report_df.exceptAll(existing_df))
                .isEmpty()
            ):
                raise TargetExistsError(
                    f"{target.root} holds other rows; run again under a later clock"
                )
            return True
        if target.exists() and not target.is_file():
            parent, name = posixpath.split(target.root)
            quarantine_name = f"_unfinished-{uuid.uuid4().hex[:8]}-{name}"
            Folder(spark, parent).move_in({target.root: quarantine_name})
            log.warning(
                "%s was half written and is kept as %s", target.root, quarantine_name
            )
        return False

    def _complete_reports(self, spark: SparkSession) -> dict[datetime, str]:
        """Map run times to the URIs of this series' directories that have a success marker."""
        folder, markers = self._find(spark, f".{self.file_format}/{SUCCESS_MARKER}")
        return {
            run_time: folder.uri(posixpath.dirname(key))
            for run_time, key in markers.items()
        }

    def _find(
        self, spark: SparkSession, suffix: str
    ) -> tuple[Folder, dict[datetime, str]]:
        """Return the parent folder and its keys matching ``<prefix><stamp><suffix>``, indexed by run time."""
        parent, _, name_prefix = self.prefix.rpartition("/")
        folder = Folder(spark, parent or ".")
        stamp_glob = "/".join("*" for _ in self.stamp_format.split("/"))
        name_format = f"{name_prefix.replace('%', '%%')}{self.stamp_format}{suffix}"
        keys = folder.find(f"{escape_glob(name_prefix)}{stamp_glob}{suffix}")
        return folder, {
            run_time: key
            for key in keys
            if (run_time := _parse_run_time(key, name_format))
        }

    def _scan_adopted(
        self, spark: SparkSession, schema: StructType, paths: Sequence[str]
    ) -> DataFrame:
        df = (
            read_csv(spark, paths)
            if self.file_format == "csv"
            else spark.read.parquet(*map(escape_glob, paths))
        )

        def cast_column(name: str, data_type: DataType) -> Column:
            # Legacy reports may format integers as decimals, e.g. 40.0.
            return (
                named(name).cast("decimal(38, 0)")
                if data_type == LongType()
                else named(name)
            ).cast(data_type)

        columns = (
            cast_column(name, field.dataType)
            for name, field in zip(df.columns, schema, strict=True)
        )
        return df.select(*columns, "_metadata.file_path")

    def _scan(
        self, spark: SparkSession, schema: StructType, run_times: Sequence[datetime]
    ) -> DataFrame:
        df = read_exports(
            spark,
            [self.path(run_time) for run_time in run_times],
            schema,
            self.file_format,
        )
        # String columns in a report are never null, so an empty CSV field must be an empty string.
        return df.fillna("") if self.file_format == "csv" else df


def with_row_position(df: DataFrame) -> DataFrame:
    """Prepend a 1-based ``row_position`` column to a Parquet scan, ordered by file name and row index."""
    if not df.inputFiles():
        return df.select(lit(None).cast("bigint").alias("row_position"), "*")
    indexed_df = df.select("*", "_metadata.file_name", "_metadata.row_index")
    # This unpartitioned window processes only one row per file.
    preceding_files = Window.orderBy("file_name").rowsBetween(
        Window.unboundedPreceding, -1
    )
    rows_before = coalesce(F.sum("count").over(preceding_files), lit(0))
    offsets_df = (
        indexed_df.groupBy("file_name")
        .count()
        .select("file_name", rows_before.alias("rows_before"))
    )
    position = col("rows_before") + col("row_index") + 1
    return indexed_df.join(offsets_df, "file_name").select(
        position.alias("row_position"), *map(named, df.columns)
    )


def _parse_run_time(name: str, name_format: str) -> datetime | None:
    try:
        return datetime.strptime(name, name_format)
    except ValueError:
        return None
