"""The ledger: a directory of CSV files that tracks which dates were processed, and when.

It is the only state persisted between runs. It is append-only, so a failed write cannot lose existing
rows. A single-file CSV ledger is never modified: new entries go to the directory ``<file>.d``.
"""

from collections import defaultdict
from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from candlemill.errors import LedgerError
from candlemill.functions.dates import format_date, format_timestamp, timestamp_literal
from candlemill.functions.text import null_if_missing
from candlemill.operators.relational import union_by_name
from candlemill.runtime import create_local_df
from candlemill.sources.csv_files import CSV_OPTIONS, Layout, read_csv
from candlemill.storage import Folder, escape_glob

# The ledger's two columns: the processed date, and the timestamp of the run that processed it.
LEDGER_COLUMNS = ("source_date", "datetime_of_processing")


class Ledger:
    """The ledger at ``path``. One that does not exist yet is empty; other failures are raised."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        location = Folder(spark, path)
        self._adopted = location if location.is_file() else None
        self._folder = (
            Folder(spark, f"{location.root}.d") if self._adopted else location
        )

    def check(self) -> None:
        """Raise ``LedgerError`` unless every file has exactly the two ledger columns, in either order."""
        self._files_by_header()

    def read(self) -> DataFrame:
        """Read all rows as untrimmed strings, converting missing-value tokens to null."""
        dfs = [
            read_csv(self._spark, paths, _build_string_schema(header))
            for header, paths in self._files_by_header().items()
        ]
        df = (
            union_by_name(dfs)
            if dfs
            else create_local_df(self._spark, [], _build_string_schema(LEDGER_COLUMNS))
        )
        return df.select(
            *(null_if_missing(name).alias(name) for name in LEDGER_COLUMNS)
        )

    def record(self, dates_df: DataFrame, run_time: datetime) -> bool:
        """Append an entry at ``run_time`` for each ``source_date`` in ``dates_df``, even if already recorded."""
        return self.append(
            dates_df.select(
                format_date(col("source_date")).alias("source_date"),
                format_timestamp(timestamp_literal(run_time)).alias(
                    "datetime_of_processing"
                ),
            )
        )

    def append(self, df: DataFrame) -> bool:
        """Append string rows in the ledger's existing column order, and return whether any were written."""
        header = next(iter(self._files_by_header()), LEDGER_COLUMNS)
        if df.isEmpty():
            return False
        # A run adds one row per calendar day. Writing a single file makes the append atomic.
        writer = (
            df.select(*header)
            .repartition(1)
            .write.mode("append")
            .options(**CSV_OPTIONS)
        )
        writer.csv(self._folder.root, header=True)
        return True

    def _files_by_header(self) -> dict[tuple[str, ...], list[str]]:
        standalone_files = [(self._adopted, "")] if self._adopted else []
        paths_by_header = defaultdict(list)
        for folder, key in [
            *standalone_files,
            *((self._folder, key) for key in _list_committed_files(self._folder)),
        ]:
            if header := folder.first_line(key):
                columns = Layout(header).names
                if sorted(columns) != sorted(LEDGER_COLUMNS):
                    raise LedgerError(
                        f"{folder.path(key)} has the columns {columns}, not {LEDGER_COLUMNS}"
                    )
                paths_by_header[tuple(columns)].append(folder.path(key))
        return paths_by_header


def _list_committed_files(folder: Folder, prefix: str = "") -> Iterator[str]:
    """List files recursively, skipping marker files and uncommitted writes (names starting with ``_`` or ``.``)."""
    for key in folder.find(f"{escape_glob(prefix)}[!_.]*"):
        yield from (
            [key] if folder.is_file(key) else _list_committed_files(folder, f"{key}/")
        )


def _build_string_schema(columns: tuple[str, ...]) -> StructType:
    return StructType([StructField(name, StringType()) for name in columns])
