"""Run streaming jobs against a replayed dataset. Each job stops and resumes between deliveries."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.defaults import FIRST_DATE
from candlemill.model import LIVE_COLUMNS
from candlemill.runtime import new_workspace_path
from candlemill.sources.captured_feed import FeedReplay
from candlemill.sources.tables import read_live_bars
from candlemill.streaming.candles import LiveReport, FinalizedCandles
from candlemill.streaming.dedup import BarDedup
from candlemill.streaming.file_ingest import FileIngest
from candlemill.streaming.job import StreamJob
from candlemill.streaming.prices import PriceAlerts, PriceBoard
from candlemill.streaming.replay import replay_bars
from candlemill.streaming.sessions import ActivitySessions
from candlemill.streaming.throughput import FeedThroughput


def stream_file_ingest(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Ingest CSV deliveries as they arrive and return a per-file summary."""
    with FeedReplay.of_data_set(spark, data_dir) as feed:
        job = FileIngest(spark, new_workspace_path(spark, "ingest"), feed.path)
        for cutoff in feed.arrival_cuts(num_batches):
            feed.deliver(until=cutoff)
            job.catch_up(job.ticks())
    return job.summary()


def stream_daily_report(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Build the daily report incrementally from the bar stream."""
    return _replay_and_read(
        LiveReport(spark, new_workspace_path(spark, "live-report"), FIRST_DATE),
        data_dir,
        num_batches,
    )


def stream_bar_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streamed bars with duplicates removed."""
    job = BarDedup(spark, new_workspace_path(spark, "dedup"))
    replay_bars(read_live_bars(spark, data_dir), job)
    return job.read()


def stream_sealed_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finalized 15-minute candles, accepting bars up to 10 minutes after each window ends."""
    job = FinalizedCandles(spark, new_workspace_path(spark, "candles"))
    _replay_prices(job, data_dir)
    job.close()
    return job.read()


def stream_latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price board as of the end of the stream."""
    return _replay_and_read(
        PriceBoard(spark, new_workspace_path(spark, "board")), data_dir
    )


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each move of more than 5% from an instrument's last known price."""
    job = PriceAlerts(spark, new_workspace_path(spark, "alerts"))
    _replay_prices(job, data_dir)
    job.close()
    return job.read()


def stream_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each instrument's trading activity, splitting on gaps longer than 30 minutes."""
    return _replay_and_read(
        ActivitySessions(spark, new_workspace_path(spark, "sessions")), data_dir
    )


def stream_feed_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of received, incomplete and late bars."""
    return _replay_and_read(
        FeedThroughput(spark, new_workspace_path(spark, "throughput")), data_dir
    )


def _replay_and_read(job: StreamJob, data_dir: str, num_batches: int = 3) -> DataFrame:
    _replay_prices(job, data_dir, num_batches)
    return job.read()


def _replay_prices(job: StreamJob, data_dir: str, num_batches: int = 3) -> None:
    """Replay all bars, omitting the descriptive columns that only deduplication needs."""
    bars = read_live_bars(job.spark, data_dir).select(
        *LIVE_COLUMNS.required, "security_id", "received_at"
    )
    replay_bars(bars, job, num_batches)
