"""Spark session setup, shared working storage and intermediate results that survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import chain, islice, starmap

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candlemill.errors import ConfigError
from candlemill.storage import ScratchFolder, escape_glob, join_path

_CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_MIN_SPLIT_BYTES = 1 << 20


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession for this library's jobs. Sizing is left to ``spark-submit`` or ``settings``."""
    builder = (
        SparkSession.builder.appName("candlemill")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # When enabled, each column expression makes about a dozen JVM calls to capture its call site.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=dict(settings or {}))
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ConfigError(
            f"set {_CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="candlemill-"))
    return sc.getCheckpointDir()


def new_workspace_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder for persistent output."""
    return join_path(get_shared_folder(spark), f"{prefix}-{uuid.uuid4().hex[:16]}")


def create_scratch_folder(spark: SparkSession) -> ScratchFolder:
    """Create a temporary folder under the shared folder that is removed by the time the application exits."""
    return ScratchFolder(spark, get_shared_folder(spark))


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in the shared folder and read it back, truncating the lineage.

    Unlike a checkpoint, Parquet supports pruning and gives the optimizer real size statistics, so
    broadcast decisions are based on the measured size.
    """
    return store_in(create_scratch_folder(rows.sparkSession), rows)


def store_in(scratch: ScratchFolder, rows: DataFrame) -> DataFrame:
    """Like ``materialize``, but write to ``scratch``, which the caller discards when no longer needed."""
    path = scratch.path(f"rows-{uuid.uuid4().hex[:8]}")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the ``with`` block. Lost partitions are recomputed from lineage."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def arrow_batches_of(spark: SparkSession, batch_bytes: int) -> Iterator[None]:
    """Temporarily limit Arrow batches sent to Python. Each ends with the row that reaches ``batch_bytes``."""
    previous_value = spark.conf.get(_ARROW_BATCH_SETTING, None)
    spark.conf.set(_ARROW_BATCH_SETTING, batch_bytes)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(_ARROW_BATCH_SETTING)
        else:
            spark.conf.set(_ARROW_BATCH_SETTING, previous_value)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, such as settings or file names.

    Spark knows its size and can read it without a Python task.
    """
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_batches([_to_record_batch(rows, to_arrow_schema(spark_schema))]),
        spark_schema,
    )


def flat_map(
    rows: DataFrame,
    func: Callable[..., Iterable[Sequence]],
    schema: str,
    batch_rows: int = 4096,
) -> DataFrame:
    """Apply ``func`` to each row's values and flatten the results. Intended for file-level rows, not bars."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            values
            for batch in batches
            for values in zip(*(column.to_pylist() for column in batch.columns))
        )
        output_rows = chain.from_iterable(starmap(func, input_rows))
        while chunk := list(islice(output_rows, batch_rows)):
            yield _to_record_batch(chunk, arrow_schema)

    return rows.mapInArrow(map_batches, spark_schema)


def compute_split_bytes(spark: SparkSession, total_bytes: int) -> int:
    """Compute a split size in bytes that keeps all cores busy, respecting Spark's file source settings."""
    sql_conf = spark._jsparkSession.sessionState().conf()
    min_partitions = int(
        spark.conf.get("spark.sql.files.minPartitionNum", None)
        or spark.sparkContext.defaultParallelism
    )
    return min(
        sql_conf.filesMaxPartitionBytes(),
        max(_MIN_SPLIT_BYTES, -(-total_bytes // min_partitions)),
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution coalesces them."""
    return spark._jsparkSession.sessionState().conf().numShufflePartitions()


def _to_record_batch(rows: Iterable[Sequence], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
