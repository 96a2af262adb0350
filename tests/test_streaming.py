"""Tests for streaming restarts, crash recovery and late data. A new job instance processes each batch."""

import math
from contextlib import contextmanager
from datetime import date
from functools import partial
from itertools import pairwise

import pytest
from pyspark.errors import StreamingQueryException

from candlemill.runtime import store_in
from candlemill.sinks.versioned import VersionedTable
from candlemill.storage import Folder
from candlemill.streaming import candles, dedup, sessions
from candlemill.streaming.candles import LiveReport, FinalizedCandles
from candlemill.streaming.dedup import BarDedup
from candlemill.streaming.file_ingest import FileIngest
from candlemill.streaming.prices import PriceAlerts, PriceBoard
from candlemill.streaming.sessions import ActivitySessions, join_sessions
from candlemill.streaming.throughput import FeedThroughput
from tests.builders import (
    BAR_SCHEMA,
    HEADER,
    EDGE_CASE_KEYS,
    april,
    at,
    make_bar,
    make_bars_df,
    make_csv_line,
    write_files,
)
from tests.compare import collect_rows

DAY = april(4)


@pytest.fixture
def send(spark, tmp_path):
    """Provide a function that writes input bars, runs a job from its checkpoint and returns the job."""

    def run_job(job_class, *bars):
        input_dir = str(tmp_path / "inbox")
        if bars:
            make_bars_df(spark, bars).coalesce(1).write.mode("append").parquet(
                input_dir
            )
        job = job_class(spark, str(tmp_path / "job"))
        job.catch_up(spark.readStream.schema(BAR_SCHEMA).parquet(input_dir))
        return job

    return run_job


@pytest.fixture
def scans_of(spark, tmp_path):
    """Like ``send``, but the function returns how many times the job scanned the input bars."""

    def count_scans(job_class, *bars):
        input_dir = str(tmp_path / "inbox")
        make_bars_df(spark, bars).coalesce(1).write.mode("append").parquet(input_dir)
        query = job_class(spark, str(tmp_path / "job")).start(
            spark.readStream.schema(BAR_SCHEMA).parquet(input_dir)
        )
        query.awaitTermination()
        return sum(progress.numInputRows for progress in query.recentProgress) / len(
            bars
        )

    return count_scans


@pytest.fixture
def written_plans(monkeypatch, capsys):
    """Capture the physical plan of each DataFrame passed to ``VersionedTable.replace``, in call order."""
    plans = []
    original_replace = VersionedTable.replace

    def explain_and_replace(table, df, *args, **kwargs):
        df.explain()
        plans.append(capsys.readouterr().out)
        original_replace(table, df, *args, **kwargs)

    monkeypatch.setattr(VersionedTable, "replace", explain_and_replace)
    return plans


@contextmanager
def crash_after_changing(table_name):
    """Crash the job after it commits a batch to ``table_name`` but before Spark checkpoints the batch."""
    original_create = Folder.create

    def create_and_crash(folder, key, text):
        original_create(folder, key, text)
        if folder.root.endswith(table_name):
            raise InterruptedError("killed")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="killed"
    ):
        patch.setattr(Folder, "create", create_and_crash)
        yield


def test_live_report_counts_replayed_batch_once_and_duplicate_bar_twice(send):
    with crash_after_changing("report"):
        send(LiveReport, make_bar())
    assert collect_rows(send(LiveReport, make_bar()).read(), "daily_traded_volume") == [
        (200,)
    ]


def test_dedup_drops_arbitrarily_late_duplicates_and_keeps_corrections(send):
    years_later = at(date(2030, 1, 1), "09:00")
    send(BarDedup, make_bar(), make_bar(trade_date=None))
    job = send(
        BarDedup,
        make_bar(received_at=years_later),
        make_bar(trade_date=None),
        make_bar(traded_volume=7),
    )
    assert collect_rows(job.read(), "trade_date", "traded_volume") == [
        (DAY, 7),
        (DAY, 100),
        (None, 100),
    ]


def test_dedup_computes_daily_counts_and_lookup_minutes_in_one_scan(scans_of):
    assert scans_of(BarDedup, make_bar()) == 2
    assert scans_of(BarDedup, make_bar(), make_bar("A", april(5))) == 2


def test_dedup_materializes_lookup_minutes_only_for_existing_partitions(
    send, monkeypatch
):
    materialized_rows = []

    def store_and_capture(scratch, df):
        materialized_rows.extend(collect_rows(stored_df := store_in(scratch, df)))
        return stored_df

    monkeypatch.setattr(dedup, "store_in", store_and_capture)
    send(BarDedup, make_bar())
    send(
        BarDedup,
        make_bar(),
        make_bar(),
        *(make_bar("A", april(5), f"09:0{minute}") for minute in range(5)),
    )
    assert materialized_rows == [(1, DAY, "09:00")]


def test_dedup_handles_null_keys_and_edge_case_dates(send):
    null_keys = {"security_id": None, "bar_time": None}
    null_date_bar = make_bar(trade_date=None, **null_keys)
    first_batch = [
        null_date_bar,
        make_bar(**null_keys),
        make_bar(security_id=None),
        make_bar(bar_time=None),
        make_bar(trade_date=date(1582, 10, 10)),
    ]
    second_batch = [
        make_bar("B", **null_keys),
        make_bar("B", trade_date=None, **null_keys),
        make_bar("A", april(5), **null_keys),
    ]
    send(BarDedup, null_date_bar)
    send(BarDedup, *first_batch * 2)
    job = send(BarDedup, *first_batch, *second_batch * 2)
    assert collect_rows(job.read()) == collect_rows(
        make_bars_df(job.spark, first_batch + second_batch).drop("received_at")
    )


def test_dedup_appends_batch_exactly_once_despite_crash(send):
    with crash_after_changing("bars"):
        send(BarDedup, make_bar(), make_bar())
    assert collect_rows(send(BarDedup, make_bar("B")).read(), "isin") == [
        ("A",),
        ("B",),
    ]


def test_dedup_splits_large_day_across_tasks_and_colocates_duplicates(
    send, monkeypatch, tmp_path
):
    monkeypatch.setattr(dedup, "_BARS_PER_TASK", 40)
    large_day_bars = [make_bar(traded_volume=volume) for volume in range(57)] + [
        make_bar(end_price=math.nan),
        make_bar(mnemonic=None),
    ]
    other_bars = [make_bar("A", april(5)), make_bar(trade_date=None)]
    assert (
        send(
            BarDedup,
            *large_day_bars * 2,
            make_bar(min_price=0.0),
            make_bar(min_price=-0.0),
            *other_bars * 2,
        )
        .read()
        .count()
        == 62
    )
    assert [
        len(list(tmp_path.glob(f"job/bars/data/*/trade_date={day}/part-*")))
        for day in (DAY, april(5))
    ] == [3, 1]
    assert (
        send(
            BarDedup,
            *large_day_bars,
            make_bar(min_price=-0.0),
            *other_bars,
            make_bar("A", april(6)),
        )
        .read()
        .count()
        == 63
    )


def test_candle_is_finalized_after_deadline_and_never_updated(send):
    deadline = at(DAY, "09:25")
    assert send(FinalizedCandles, make_bar(received_at=deadline)).read().isEmpty()
    with crash_after_changing("sealed"):
        send(
            FinalizedCandles,
            make_bar(received_at=deadline),
            make_bar("A", DAY, "09:30"),
        )
    job = send(
        FinalizedCandles,
        make_bar("A", DAY, "09:01"),
        make_bar("A", DAY, "09:02", received_at=at(DAY, "09:40")),
    )
    assert collect_rows(job.read(), "window_start", "bars") == [(at(DAY, "09:00"), 2)]
    assert collect_rows(job.read_late(), "bar_time") == [("09:01",), ("09:02",)]

    for _ in range(2):
        job.close()
    assert collect_rows(job.read(), "window_start", "bars") == [
        (at(DAY, "09:00"), 2),
        (at(DAY, "09:30"), 1),
    ]


def test_candles_and_late_bars_are_computed_in_one_scan(scans_of):
    assert (
        scans_of(FinalizedCandles, make_bar(), make_bar(received_at=at(DAY, "11:00")))
        == 1
    )


def test_late_bars_are_stored_separately_with_duplicates_and_nulls_preserved(send):
    late_arrival = {"received_at": at(april(6), "09:00")}
    prices = {"start_price": 2.0, "end_price": 3.0, "min_price": 5.0, "max_price": 4.0}
    late_bars = [
        *[make_bar("A", DAY, "09:05", security_id=None, **prices, **late_arrival)] * 3,
        make_bar("A", DAY, "09:05", security_id=2, traded_volume=0, **late_arrival),
        make_bar("a ", DAY, "00:00", **late_arrival),
        make_bar("A", DAY, "23:59", **late_arrival),
    ]
    invalid_bars = [
        make_bar(isin=None, **late_arrival),
        make_bar(trade_date=None),
        make_bar(bar_time="9:05"),
        make_bar(end_price=math.nan, **late_arrival),
    ]
    assert send(FinalizedCandles, *invalid_bars).read_late().isEmpty()
    job = send(FinalizedCandles, make_bar(), make_bar(), *late_bars)
    late_df = job.read_late().drop("window_start")
    assert collect_rows(late_df) == collect_rows(
        make_bars_df(job.spark, late_bars), *late_df.columns
    )
    assert collect_rows(job.read()) == [
        ("A", at(DAY, "09:00"), 10.0, 10.0, 10.0, 10.0, 200, 2)
    ]


def test_pending_candle_merges_open_and_close_across_batches(send):
    arrival = {"received_at": at(DAY, "09:20")}
    job = send(
        FinalizedCandles,
        make_bar("A", DAY, "09:02", 12.0, **arrival),
        make_bar("A", DAY, "09:10", 13.0, **arrival),
    )
    assert collect_rows(job.tables["pending"].read(), "opening.at") == [("09:02",)]
    job = send(
        FinalizedCandles,
        make_bar("A", DAY, "09:02", 11.0, **arrival),
        make_bar("A", DAY, "09:09", 14.0, **arrival),
    )
    job.close()
    assert collect_rows(job.read(), "open_price", "close_price", "bars") == [
        (11.0, 13.0, 4)
    ]


def test_merged_candles_are_written_without_extra_shuffle(send, written_plans):
    send(FinalizedCandles, make_bar(), make_bar("A", DAY, "10:00"))
    assert [
        "Exchange" in plan.partition("InMemoryRelation")[0] for plan in written_plans
    ] == [False] * 3


@pytest.mark.parametrize(("instruments", "files"), [(30, 1), (100, 3)])
def test_finalized_candle_file_count_scales_with_batch_size(
    send, monkeypatch, instruments, files
):
    monkeypatch.setattr(candles, "_CANDLES_PER_TASK", 40)
    finalized_df = send(
        FinalizedCandles,
        *(make_bar(f"A{i}") for i in range(instruments)),
        make_bar("B", DAY, "10:00"),
    ).read()
    assert (finalized_df.count(), len(finalized_df.inputFiles())) == (
        instruments,
        files,
    )


@pytest.mark.parametrize("job_class", [BarDedup, FinalizedCandles, ActivitySessions])
def test_empty_batch_leaves_output_unchanged(spark, send, tmp_path, job_class):
    def run_empty_batch():
        make_bars_df(spark, []).write.mode("append").parquet(str(tmp_path / "inbox"))
        return collect_rows(send(job_class).read())

    assert run_empty_batch() == []
    before = collect_rows(
        send(job_class, make_bar(), make_bar("A", DAY, "10:00")).read()
    )
    assert before and run_empty_batch() == before


def test_last_price_is_updated_by_corrections_but_not_by_older_bars(send):
    send(PriceBoard, make_bar("A", april(5), "10:00", 10.0))
    late_arrival = at(april(5), "11:00")
    job = send(
        PriceBoard,
        make_bar("A", april(5), "10:00", 9.0, received_at=late_arrival),
        make_bar("A", april(5), "09:00", 12.0, received_at=late_arrival),
        make_bar("A", april(4), "15:00", 50.0, received_at=late_arrival),
    )
    assert collect_rows(job.read()) == [("A", april(5), "10:00", 9.0, 300, 9.0, 12.0)]


def test_alerts_fire_exactly_once_despite_crash_and_ignore_out_of_order_bars(send):
    send(PriceAlerts, make_bar("A", DAY, "10:00", 100.0))
    with crash_after_changing("alerts"):
        out_of_order_bar = make_bar(
            "A", DAY, "09:00", 1.0, received_at=at(DAY, "10:30")
        )
        send(
            PriceAlerts,
            out_of_order_bar,
            make_bar("A", DAY, "11:00", 150.0),
            make_bar("A", DAY, "12:00", 75.0),
        )
    job = send(PriceAlerts)
    for _ in range(2):
        job.close()
    assert collect_rows(job.read()) == [
        ("A", DAY, "11:00", 150.0, 100.0, 1.5),
        ("A", DAY, "12:00", 75.0, 150.0, 0.5),
    ]


@pytest.mark.parametrize("cuts", [(), (1,), (2,), (1, 2)])
def test_alerts_for_tied_arrival_times_are_independent_of_batch_boundaries(send, cuts):
    same_arrival = {"received_at": at(DAY, "09:10")}
    bars = [
        make_bar("A", DAY, "09:00", 100.0),
        make_bar("A", DAY, "09:02", 104.0, **same_arrival),
        make_bar("A", DAY, "09:01", 106.0, **same_arrival),
    ]
    for start, end in pairwise([0, *cuts, len(bars)]):
        send(PriceAlerts, *bars[start:end])
    assert collect_rows(send(PriceAlerts, make_bar("B", DAY, "09:30")).read()) == [
        ("A", DAY, "09:01", 106.0, 100.0, 1.06)
    ]


@pytest.mark.parametrize(
    ("job_class", "table"), [(LiveReport, "report"), (ActivitySessions, "sessions")]
)
def test_late_bar_rewrites_only_affected_partition(send, job_class, table):
    before = (
        send(job_class, *(make_bar("A", april(day)) for day in range(4, 9)))
        .tables[table]
        .read()
        .inputFiles()
    )
    after = (
        send(job_class, make_bar("A", april(5), "08:50"))
        .tables[table]
        .read()
        .inputFiles()
    )
    assert ["=2022-04-05/" in path for path in set(before) ^ set(after)] == [True, True]


def test_late_bar_merges_into_multi_day_session(send):
    session_bars = [
        make_bar("A", april(day), f"{half_hour // 2:02}:{half_hour % 2 * 30:02}")
        for day in (4, 5, 6)
        for half_hour in range(48)
    ]
    send(ActivitySessions, *session_bars)
    assert collect_rows(
        send(ActivitySessions, make_bar("A", DAY, "09:15")).read(), "bars"
    ) == [(145,)]


def test_merged_sessions_are_written_without_intermediate_materialization(
    send, written_plans
):
    send(ActivitySessions, make_bar(), make_bar("A", DAY, "10:00"))
    assert [
        "Window" in plan.partition("InMemoryTableScan")[0] for plan in written_plans
    ] == [True]


def test_instrument_bars_are_preaggregated_per_half_hour_before_window(
    send, monkeypatch
):
    row_counts = []

    def count_and_merge(partial_sessions_df, max_pause_minutes):
        row_counts.append(partial_sessions_df.count())
        return join_sessions(partial_sessions_df, max_pause_minutes)

    monkeypatch.setattr(sessions, "join_sessions", count_and_merge)
    job = send(
        ActivitySessions,
        *(make_bar("A", DAY, f"09:{minute:02}") for minute in range(60)),
    )
    assert (row_counts, collect_rows(job.read())) == (
        [2],
        [("A", at(DAY, "09:00"), at(DAY, "09:59"), 60, 6000)],
    )


@pytest.mark.parametrize(
    ("pause", "expected"),
    [(0, [2, 1, 1, 1, 1]), (7, [4, 1, 1]), (30, [5, 1]), (31, [6]), (2000, [6])],
)
def test_session_splits_only_when_gap_exceeds_threshold(send, pause, expected):
    pre_epoch_date = date(1969, 12, 31)
    bars = [
        make_bar("A", pre_epoch_date, time)
        for time in ("08:52", "08:52", "08:53", "09:00", "09:30", "10:01")
    ]
    job = send(partial(ActivitySessions, max_pause_minutes=pause), *bars)
    assert [
        count for _, count in collect_rows(job.read(), "session_start", "bars")
    ] == expected


def test_max_session_day_span_persists_after_crash_invalid_bars_and_short_sessions(
    send,
):
    with crash_after_changing("sessions"):
        send(
            ActivitySessions,
            make_bar("A", DAY, "23:50"),
            make_bar("A", april(5), "00:10"),
        )
    for bars in (
        [make_bar(isin=None), make_bar(trade_date=None), make_bar(bar_time=None)],
        [make_bar("B", april(20))] * 2,
    ):
        job = send(ActivitySessions, *bars)
        assert job.tables["sessions"].notes() == {"midnights": "1"}
    assert collect_rows(job.read(), "isin", "bars") == [("A", 2), ("B", 2)]


def test_dedup_shuffles_only_stored_bars_with_matching_minute(
    send, monkeypatch, capsys
):
    send(BarDedup, make_bar(), make_bar("A", DAY, "09:01"))
    monkeypatch.setattr(
        VersionedTable, "append", lambda _table, df, _change_id: df.explain()
    )
    send(BarDedup, make_bar())
    join_to_scan_plan = (
        capsys.readouterr()
        .out.partition("BroadcastHashJoin")[2]
        .partition("FileScan")[0]
    )
    assert "LeftSemi" in join_to_scan_plan and "Exchange" not in join_to_scan_plan


def test_late_bar_merges_two_sessions_across_midnight(send):
    assert (
        send(
            ActivitySessions,
            make_bar("A", DAY, "23:40"),
            make_bar("A", april(5), "00:40"),
        )
        .read()
        .count()
        == 2
    )
    job = send(
        ActivitySessions,
        make_bar("A", april(5), "00:10", received_at=at(april(20), "09:00")),
    )
    assert collect_rows(job.read()) == [
        ("A", at(DAY, "23:40"), at(april(5), "00:40"), 3, 300)
    ]


def test_throughput_counts_all_bars_including_current_hour(send):
    send(FeedThroughput, make_bar(), make_bar("A", DAY, "10:10"))
    job = send(FeedThroughput, make_bar(mnemonic=None, received_at=at(DAY, "09:59")))
    assert collect_rows(job.read()) == [
        (at(DAY, "09:00"), 2, 1, 1, 3480),
        (at(DAY, "10:00"), 1, 0, 0, 5),
    ]


def test_running_query_processes_new_bars(spark, tmp_path):
    input_dir = write_files(tmp_path / "inbox", {})
    job = PriceBoard(spark, str(tmp_path / "job"))
    query = job.start(
        spark.readStream.schema(BAR_SCHEMA).parquet(input_dir),
        interval="100 milliseconds",
    )
    try:
        make_bars_df(spark, [make_bar()]).write.mode("append").parquet(input_dir)
        query.processAllAvailable()
        assert collect_rows(job.read(), "isin", "last_price") == [("A", 10.0)]
    finally:
        query.stop()


def test_each_file_is_ingested_exactly_once_despite_crash(spark, tmp_path):
    def ingest_files(files):
        job = FileIngest(
            spark, str(tmp_path / "job"), write_files(tmp_path / "in", files)
        )
        job.catch_up(job.ticks())
        return job

    # The last line is synthetic and deliberately malformed.
    lines = [HEADER, make_csv_line("A", DAY), "A,T,someday"]
    with crash_after_changing("bars"):
        ingest_files({"2022-04-04/09.csv": lines, "incoming/09.csv": lines})
    job = ingest_files({"2022-04-04/resend/09.csv": lines})
    assert collect_rows(job.summary()) == [
        ("2022-04-04/09.csv", 1, 1, 1, 100),
        ("2022-04-04/resend/09.csv", 1, 1, 1, 100),
    ]


def test_files_with_edge_case_keys_are_ingested_in_single_file_batches(spark, tmp_path):
    job = FileIngest(spark, str(tmp_path / "job"), str(tmp_path / "in"))
    for count, key in enumerate(EDGE_CASE_KEYS, 1):
        write_files(tmp_path / "in", {key: [HEADER, make_csv_line("A", DAY)]})
        job.catch_up(job.ticks())
        assert collect_rows(job.read(), "object_key") == [
            (expected_key,) for expected_key in sorted(EDGE_CASE_KEYS[:count])
        ]
