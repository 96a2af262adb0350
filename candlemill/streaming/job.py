"""Base classes for streaming jobs.

Bars can arrive days late and must not be dropped, so a watermark could never evict their state.
Most jobs therefore keep state in their output tables instead of the state store: each batch goes
through a regular aggregation, which handles skewed instruments, and is merged into the affected days.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from candlemill.sinks.versioned import VersionedTable
from candlemill.storage import join_path


class StreamJob(ABC):
    """A resumable streaming job that stores its checkpoint and output under ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Trigger a micro-batch every ``interval``. If omitted, process all available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.writer(stream).option(
            "checkpointLocation", join_path(self.path, "progress")
        )
        return writer.trigger(**trigger).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Resume from the checkpoint and block until all available data is processed."""
        self.start(stream).awaitTermination()


class TableJob(StreamJob):
    """A job that idempotently merges each micro-batch into versioned tables, which ignore replays.

    ``tables`` exposes them by name so they can be compacted while the job is stopped.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.tables: dict[str, VersionedTable] = {}

    def add_table(
        self, name: str, schema: str, day_column: str | None = None, **options: bool
    ) -> VersionedTable:
        """Register a table in this job's folder, passing ``options`` to ``VersionedTable``."""
        self.tables[name] = VersionedTable(
            self.spark, join_path(self.path, name), schema, day_column, **options
        )
        return self.tables[name]

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Filter and project the stream. Only operations applied here, before the sink, are pushed down to the scan."""

    @abstractmethod
    def absorb(self, batch: DataFrame, batch_id: str) -> None:
        """Write a prepared micro-batch. Any table that later batches depend on must be updated last."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        stream_writer = self.prepare(stream).writeStream
        return stream_writer.foreachBatch(
            lambda batch, batch_id: self.absorb(batch, f"batch-{batch_id}")
        )
