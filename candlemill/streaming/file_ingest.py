"""Ingest CSV deliveries as they arrive, writing each file's bars exactly once."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from candlemill.functions.numbers import sum_or_zero
from candlemill.model import DELIVERY_COLUMNS
from candlemill.operators.bars import has_values
from candlemill.operators.relational import union_by_name
from candlemill.runtime import cached
from candlemill.sources.csv_files import CsvFiles
from candlemill.sources.deliveries import (
    get_readable_bars,
    malformed_lines,
    parse_deliveries,
)
from candlemill.sources.listing import list_files_for_days
from candlemill.streaming.job import TableJob

_FILES_SCHEMA = "object_key string, path string, size_bytes bigint, load_id string"

_BARS_SCHEMA = """object_key string, ISIN string, Mnemonic string, Date date, Time string,
    StartPrice double, EndPrice double, MinPrice double, MaxPrice double, TradedVolume bigint"""

_QUARANTINE_SCHEMA = "object_key string, line_text string, reason string"


class FileIngest(TableJob):
    """Ingests date-prefixed files from the ``deliveries`` folder into bar and quarantine tables.

    Spark's file source ignores names that start with ``_`` or a dot, so the stream only triggers
    polling. Each batch lists the folder, registers new keys under one load ID, and passes them to
    the batch reader. Any interrupted load is completed first.
    """

    def __init__(self, spark: SparkSession, path: str, deliveries: str) -> None:
        super().__init__(spark, path)
        self._deliveries = deliveries
        self._files = self.add_table("files", _FILES_SCHEMA)
        self._bars = self.add_table("bars", _BARS_SCHEMA)
        self._quarantine = self.add_table("quarantine", _QUARANTINE_SCHEMA)

    def ticks(self) -> DataFrame:
        """Return the trigger stream to start this job with, which emits one row per folder poll."""
        return (
            self.spark.readStream.format("rate-micro-batch")
            .options(rowsPerBatch=1, numPartitions=1)
            .load()
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream

    def absorb(self, batch: DataFrame, batch_id: str) -> None:
        self._finish_load()
        new_files = list_files_for_days(self.spark, self._deliveries).join(
            self._files.read(), "object_key", "left_anti"
        )
        with cached(new_files):
            if not new_files.isEmpty():
                load_id = f"load-{uuid.uuid4().hex}"
                manifest = new_files.withColumn("load_id", lit(load_id)).hint(
                    "rebalance"
                )
                self._files.append(manifest, load_id, notes={"load_id": load_id})
        self._finish_load()

    def _finish_load(self) -> None:
        load_id = self._files.notes().get("load_id")
        if load_id is None or self._quarantine.has_applied(load_id):
            return
        manifest = self._files.read().filter(col("load_id") == load_id)
        repartitioned = manifest.repartition(
            self.spark.sparkContext.defaultParallelism, "object_key"
        )
        with CsvFiles(repartitioned) as files, cached(
            parse_deliveries(files)
        ) as parsed:
            self._bars.append(get_readable_bars(parsed), load_id)
            self._quarantine.append(malformed_lines(parsed).hint("rebalance"), load_id)

    def read(self) -> DataFrame:
        """Return the ingested bars with their source file's ``object_key``."""
        return self._bars.read()

    def read_quarantine(self) -> DataFrame:
        """Return the malformed lines with their source file and rejection reason."""
        return self._quarantine.read()

    def summary(self) -> DataFrame:
        """Return bar counts, malformed line counts and total volume per file."""
        lines = union_by_name([self.read(), self.read_quarantine()])
        return lines.groupBy("object_key").agg(
            count_if(col("reason").isNull()).alias("bars"),
            count_if(has_values(lines, DELIVERY_COLUMNS.required)).alias(
                "complete_bars"
            ),
            count("reason").alias("malformed_lines"),
            sum_or_zero(DELIVERY_COLUMNS.traded_volume).alias("volume"),
        )
