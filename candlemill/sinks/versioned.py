"""A versioned Parquet table with atomic, idempotent commits.

Plain Parquet does not support safe merges: overwriting a directory that the same query reads
destroys the data, and retrying an append duplicates rows. Instead, each change is written to a new
directory and committed by creating a small manifest that lists the table's data directories.
Readers see the previous version until the manifest exists.

Versions are looked up by number and applied changes by ID, so no operation lists the table's history.

Only one writer at a time is supported. Unreferenced directories are retained unless
``remove_superseded`` is called on the instance that wrote them.
"""

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from candlemill.errors import ConcurrentModificationError
from candlemill.functions.text import named
from candlemill.operators.relational import select_columns
from candlemill.runtime import create_local_df
from candlemill.sinks.files import write_partitioned_by_day, write_parquet
from candlemill.storage import Folder, ManagedFolder, escape_glob

DayFilter = Callable[[date | None], bool]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def all_days(_day: date | None) -> bool:
    """Match every partition."""
    return True


def day_filter_in(df: DataFrame, column: str) -> DayFilter:
    """Return a filter matching the dates in ``column``. Dates have low cardinality, so they are safe to collect."""
    days = {day for (day,) in df.select(column).distinct().collect()}
    return lambda day: day in days


def day_filter_since(start_date: date) -> DayFilter:
    """Return a filter matching dates on or after ``start_date``."""
    return lambda day: day is not None and day >= start_date


@dataclass(frozen=True)
class _Version:
    number: int = 0
    change_id: str | None = None
    folders: list[str] = field(default_factory=list)
    notes: dict[str, str] = field(default_factory=dict)


class VersionedTable:
    """A table at ``path``, initially empty and optionally partitioned by the date column ``day_column``.

    Every change has a caller-supplied ID and is skipped if that ID has already been committed.
    Disable ``rebalance`` if the input is already distributed by day; see ``write_partitioned_by_day``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        day_column: str | None = None,
        *,
        rebalance: bool = True,
    ) -> None:
        self.schema = StructType.fromDDL(schema)
        self._spark = spark
        self._folder = Folder(spark, path)
        self._day_column = day_column
        self._rebalance = rebalance
        self._known = _Version()
        self._own: dict[str, ManagedFolder] = {}

    def has_applied(self, change_id: str) -> bool:
        """Return whether ``change_id`` has been committed."""
        return self._current().change_id == change_id or self._folder.exists(
            _marker_key(change_id)
        )

    def notes(self) -> dict[str, str]:
        """Return the metadata that the latest commit stored for the next one."""
        return self._current().notes

    def days(self) -> set[date | None]:
        """Return the dates of non-empty partitions without scanning any data."""
        return {self._day_of(folder) for folder in self._current().folders}

    def read(self, days: DayFilter = all_days) -> DataFrame:
        """Read a snapshot of the partitions matching ``days``. Later commits do not affect the result."""
        folders = [
            folder for folder in self._current().folders if days(self._day_of(folder))
        ]
        if not folders:
            return create_local_df(self._spark, [], self.schema)
        reader = self._spark.read.schema(self.schema).option(
            "basePath", self._folder.path("data")
        )
        df = reader.parquet(
            *(escape_glob(self._folder.path(folder)) for folder in folders)
        )
        return df.select(*map(named, self.schema.names))

    def append(
        self, df: DataFrame, change_id: str, notes: Mapping[str, str] | None = None
    ) -> None:
        """Append ``df`` to the table."""
        self.replace(df, change_id, lambda _day: False, notes)

    def replace(
        self,
        df: DataFrame,
        change_id: str,
        days: DayFilter = all_days,
        notes: Mapping[str, str] | None = None,
        extremes: Sequence[Column] = (),
    ) -> None:
        """Overwrite the partitions matching ``days`` with ``df``, which may be derived from this table.

        ``extremes`` are aliased min or max aggregates observed during the write. If ``df`` is not empty,
        each is stored in the commit's notes under its alias. Sums would double-count retried tasks.
        """
        if self.has_applied(change_id):
            return
        base_version = self._current()
        retained_folders = [
            folder for folder in base_version.folders if not days(self._day_of(folder))
        ]
        df = select_columns(df, self.schema.names).to(self.schema)
        observation = Observation()
        new_folders = self._write(
            df.observe(observation, *extremes) if extremes else df
        )
        # Spark may optimize the observation away if the plan produces no rows.
        metrics = observation.get if extremes and new_folders else {}
        notes = dict(notes or {}) | {
            name: str(value) for name, value in metrics.items() if value is not None
        }
        if self._current().number != base_version.number:
            raise ConcurrentModificationError(
                f"{self._folder.root} changed while {change_id} was being written"
            )
        # A manifest records only its own change ID, so mark the previous change as applied before committing.
        if base_version.number and not self._folder.exists(
            marker := _marker_key(base_version.change_id)
        ):
            self._folder.create(marker, "")
        new_version = _Version(
            base_version.number + 1, change_id, retained_folders + new_folders, notes
        )
        self._folder.create(
            _version_key(new_version.number), json.dumps(asdict(new_version))
        )

    def compact(self) -> None:
        """Rewrite the table to compact the small files left by repeated appends."""
        self.replace(
            self.read().hint("rebalance"),
            f"compact-{uuid.uuid4().hex}",
            notes=self.notes(),
        )

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned directories, safe to delete when no write or older read is running."""
        all_folders = self._folder.find("data/*/*=*" if self._day_column else "data/*")
        return sorted(
            map(self._folder.path, set(all_folders) - set(self._current().folders))
        )

    def remove_superseded(self) -> None:
        """Delete unused directories written by this instance. Those from earlier runs stay in ``unused_folders``."""
        for key in self._own.keys() - set(self._current().folders):
            target = self._own.pop(key)
            target.discard(target.key_of(self._folder.path(key)))

    def _write(self, df: DataFrame) -> list[str]:
        """Write ``df`` to an uncommitted location and return the keys of the new directories."""
        target = ManagedFolder(self._spark, self._folder.path("data"), "write_id=w")
        new_folders = [self._folder.key_of(target.root)]
        if self._day_column is None:
            write_parquet(df, target.root)
        else:
            write_partitioned_by_day(
                df, target.root, self._day_column, rebalance=self._rebalance
            )
            new_folders = self._folder.find(f"{new_folders[0]}/*=*")
        self._own |= dict.fromkeys(new_folders, target)
        return new_folders

    def _current(self) -> _Version:
        """Find the latest version by exponential search from the cached one; version numbers are contiguous."""
        number, step = self._known.number, 1
        while step:
            version_exists = self._folder.exists(_version_key(number + step))
            number, step = (
                (number + step, step * 2) if version_exists else (number, step // 2)
            )
        if number > self._known.number:
            self._known = _Version(
                **json.loads(self._folder.first_line(_version_key(number)))
            )
        return self._known

    def _day_of(self, folder: str) -> date | None:
        value = folder.rpartition("=")[2]
        return (
            None
            if self._day_column is None or value == _NULL_PARTITION
            else date.fromisoformat(value)
        )


def _version_key(number: int) -> str:
    return f"versions/{number:012d}.json"


def _marker_key(change_id: str) -> str:
    return f"applied/change-{quote(change_id, safe='')}"
