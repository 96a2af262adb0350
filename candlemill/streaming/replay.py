"""Replay stored bars through a streaming job in arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx

from candlemill.functions.dates import timestamp_literal
from candlemill.runtime import create_scratch_folder
from candlemill.sinks.files import store
from candlemill.streaming.job import StreamJob


def replay_bars(bars: DataFrame, job: StreamJob, num_batches: int = 3) -> None:
    """Deliver ``bars`` in batches of similar size. After each batch, ``job`` resumes, catches up and stops.

    Bars with the same ``received_at`` are delivered together. Each batch is written separately,
    since a partitioned write would sort all bars first.
    """
    spark = bars.sparkSession
    batched_bars = _with_wave(bars, num_batches)
    with create_scratch_folder(spark) as scratch:
        scratch.make("delivered")
        stream = spark.readStream.schema(bars.schema).parquet(
            scratch.path("delivered"), recursiveFileLookup=True
        )
        for batch_index in range(num_batches):
            batch, staging_path = batched_bars.filter(col("wave") == batch_index).drop(
                "wave"
            ), scratch.path(f"undelivered/{batch_index}")
            if not store(batch, staging_path).isEmpty():
                scratch.move_in({staging_path: f"delivered/{batch_index}"})
                job.catch_up(stream)


def _with_wave(bars: DataFrame, num_batches: int) -> DataFrame:
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    cutoffs = (
        bars.agg(percentile_approx("received_at", quantiles, accuracy=100)).first()[0]
        or []
    )
    after_cutoff_flags = [
        (col("received_at") > timestamp_literal(cutoff)).cast("int")
        for cutoff in cutoffs[:-1]
    ]
    return bars.withColumn("wave", sum(after_cutoff_flags, lit(0)))
