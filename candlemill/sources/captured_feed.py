"""Read a source directory captured as two tables and replay it as files.

``feed_files`` lists the deliveries and ``feed_lines`` holds their raw lines. Replaying them lets
file-based jobs rerun on the exact data that was delivered, in arrival order.
"""

import codecs
import posixpath
import uuid
from collections.abc import Iterator
from datetime import datetime
from functools import partial
from itertools import groupby, pairwise
from typing import Self

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    concat,
    count,
    lit,
    percentile_approx,
    when,
)

from candlemill.functions.dates import timestamp_literal
from candlemill.runtime import arrow_batches_of, create_scratch_folder
from candlemill.sources.listing import list_files, resolve_filesystem
from candlemill.sources.tables import read_table

# Stay well below Spark's 64 MB default: a writer holds several copies of a batch (Arrow, lines, joined, encoded).
_BATCH_BYTES = 1 << 20


def read_captured_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``feed_files`` and add ``data_lines``, the line count after the header (0 without a header)."""
    files, lines = _read_capture(spark, data_dir)
    line_counts_df = lines.groupBy("file_id").agg(count("*").alias("data_lines"))
    data_lines = coalesce(
        when(col("header_line").isNotNull(), col("data_lines")), lit(0)
    )
    return files.join(line_counts_df, "file_id", "left").withColumn(
        "data_lines", data_lines
    )


class FeedReplay:
    """Replay captured files byte for byte into the directory ``path``.

    Executors write the files, streaming lines through a sort that can spill to disk. Each file is
    staged and then renamed, so readers and retried tasks never see a partial file. Characters that
    the file's charset cannot encode become ``?``. Output goes to a scratch directory; use a ``with``
    block to delete it early, provided no lazy result still depends on it.
    """

    def __init__(self, files: DataFrame, lines: DataFrame) -> None:
        self._scratch = create_scratch_folder(files.sparkSession)
        self.path = self._scratch.path("deliveries")
        self._files = self._waiting = files
        self._lines = lines
        self._scratch.make("deliveries")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._scratch.discard()

    @classmethod
    def of_data_set(cls, spark: SparkSession, data_dir: str) -> Self:
        """Create a replay of the dataset's captured feed with all files pending."""
        return cls(*_read_capture(spark, data_dir))

    def listing(self) -> DataFrame:
        """List the delivered files with their captured ``charset`` and ``separator``."""
        dialects_df = self._files.selectExpr(
            "object_key", "charset_name AS charset", "field_sep AS separator"
        )
        return list_files(dialects_df.sparkSession, self.path).join(
            dialects_df, "object_key"
        )

    def arrival_cuts(self, num_batches: int) -> list[datetime]:
        """Return cutoff times that split the pending files into at most ``num_batches`` similarly sized batches."""
        quantiles = [i / num_batches for i in range(1, num_batches + 1)]
        return sorted(
            set(
                self._waiting.agg(
                    percentile_approx("last_modified", quantiles)
                ).first()[0]
                or []
            )
        )

    def deliver(self, until: datetime = datetime.max) -> Self:
        """Write the pending files that arrived at or before ``until`` to their object keys."""
        is_due = col("last_modified") <= timestamp_literal(until)
        due_df, self._waiting = self._waiting.filter(is_due), self._waiting.filter(
            ~is_due
        )
        file_columns = ["file_id", "object_key", "charset_name"]
        headers_df = due_df.select(*file_columns, col("header_line").alias("line_text"))
        lines_df = self._lines.join(
            due_df.filter(col("header_line").isNotNull()).select(*file_columns),
            "file_id",
        )
        # Each file needs a single writer. Range partitioning balances line counts, so a large file gets its own task.
        sorted_df = (
            headers_df.unionByName(lines_df, allowMissingColumns=True)
            .repartitionByRange("file_id")
            .sortWithinPartitions("file_id", asc_nulls_first("line_id"))
            .select(
                *file_columns,
                coalesce(concat("line_text", lit("\n")), lit("")).alias("text"),
            )
        )
        write_partition = partial(
            _write_files, self._scratch.resolved(), self._scratch.resolved("deliveries")
        )
        with arrow_batches_of(sorted_df.sparkSession, _BATCH_BYTES):
            sorted_df.mapInArrow(write_partition, "object_key string").count()
        return self


def _read_capture(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "feed_files"), read_table(
        spark, data_dir, "feed_lines"
    )


def _write_files(
    drafts: str, folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for (key, charset), chunks in groupby(
        _split_batches_by_file(batches), lambda chunk: chunk[0]
    ):
        (filesystem, staging_path), (_, target_path) = resolve_filesystem(
            f"{drafts}/{uuid.uuid4().hex}"
        ), resolve_filesystem(f"{folder}/{key}")
        if ".." in key.split("/"):
            raise ValueError(f"the key {key} leaves {folder}")
        encoder = codecs.getincrementalencoder(charset)("replace")
        with filesystem.open_output_stream(staging_path) as stream:
            stream.writelines(encoder.encode(text) for _, text in chunks if text)
        filesystem.create_dir(posixpath.dirname(target_path))
        filesystem.move(staging_path, target_path)
        yield pa.record_batch({"object_key": [key]})


def _split_batches_by_file(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, str], str]]:
    for batch in batches:
        for start, end in pairwise(
            [0, *pc.run_end_encode(batch["file_id"]).run_ends.to_pylist()]
        ):
            file_info = (
                batch["object_key"][start].as_py(),
                batch["charset_name"][start].as_py(),
            )
            yield file_info, "".join(batch["text"][start:end].to_pylist())
