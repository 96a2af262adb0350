"""Test query plan and runtime properties that matter at cluster scale but do not affect results on small data."""

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, octet_length, spark_partition_id

from candlemill.analytics import queries as analytics
from candlemill.errors import ConfigError
from candlemill.operators import queries as operators
from candlemill.operators.relational import sort_aggregate
from candlemill.quality import queries as quality
from candlemill.runtime import (
    cached,
    flat_map,
    new_workspace_path,
    get_shared_folder,
    store_in,
)
from candlemill.sources import captured_feed, csv_files
from candlemill.sources.captured_feed import FeedReplay
from candlemill.sources.csv_files import CsvFiles
from candlemill.sources.deliveries import (
    get_readable_bars,
    malformed_lines,
    parse_deliveries,
)
from candlemill.sources.listing import list_files, build_manifest
from candlemill.sources.queries import date_range_scan
from candlemill.sources.text_files import TextFile
from tests.builders import HEADER, april, at, make_csv_line, write_files
from tests.odd_market import write_market_tables


@pytest.fixture
def plan_of(configure, capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    configure("spark.sql.maxMetadataStringLength", "2000")
    return explain


@pytest.fixture
def rows_replayed_in_small_batches(spark, monkeypatch):
    """Return an accumulator that counts rows passed to the replay writers in batches under 1.2 MB."""
    row_count = spark.sparkContext.accumulator(0)
    original_write = captured_feed._write_files

    def count_batch_rows(batch):
        row_count.add(batch.num_rows if batch.nbytes < 1_200_000 else 0)
        return batch

    def count_and_write(staging_folder, folder, batches):
        return original_write(staging_folder, folder, map(count_batch_rows, batches))

    monkeypatch.setattr(captured_feed, "_write_files", count_and_write)
    return row_count


def test_report_uses_column_pruning_filter_pushdown_and_partial_aggregation(
    spark, odd_market, plan_of
):
    plan = plan_of(operators.daily_report(spark, odd_market))
    assert "security_desc" not in plan
    assert re.search(r"PushedFilters: \[.*IsNotNull\(mnemonic\)", plan)
    assert plan.count("Exchange") == 2
    assert "partial_min" in plan.rpartition("Exchange")[2]


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (analytics.daily_vwap, 1),
        (analytics.moving_average_bands, 2),
        (analytics.max_drawdown, 2),
        (analytics.hourly_price_snapshots, 2),
        (analytics.realized_volatility, 2),
        (analytics.ema_macd, 2),
        (analytics.intraday_rsi, 2),
        (quality.incomplete_bar_audit, 2),
    ],
)
def test_bars_are_scanned_once_and_partially_aggregated_before_first_shuffle(
    spark, odd_market, plan_of, query, shuffles
):
    plan = plan_of(query(spark, odd_market))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, shuffles)
    assert "partial_" in plan.rpartition("Exchange")[2]
    assert "SinglePartition" not in plan


def test_bar_open_close_uses_no_window_operator(spark, odd_market, plan_of):
    assert "Window" not in plan_of(operators.bar_open_close(spark, odd_market))


def test_top_movers_applies_window_group_limit_before_shuffle(
    spark, odd_market, plan_of
):
    assert re.search(
        r"WindowGroupLimit .* Partial", plan_of(analytics.top_movers(spark, odd_market))
    )


def test_deliveries_are_scanned_once_with_one_parser_per_layout(
    spark, tmp_path, plan_of
):
    files = {f"{i}.csv": [HEADER + ",Extra" * (i % 2)] for i in range(10)}
    source = CsvFiles(list_files(spark, write_files(tmp_path, files)))
    parsed = parse_deliveries(source)
    for df in (
        get_readable_bars(parsed),
        malformed_lines(parsed),
        source.text_columns(["ISIN"]),
    ):
        plan = plan_of(df)
        assert (plan.count("MapInArrow"), plan.count("from_csv")) == (1, 2)
        assert "Exchange" not in plan.partition("MapInArrow")[0]


def test_manifest_lists_files_lazily_on_executors(spark, tmp_path, plan_of):
    manifest = build_manifest(spark, str(tmp_path), ["a"])
    assert "MapInArrow" in plan_of(manifest)
    write_files(tmp_path, {"a/later.csv": []})
    assert manifest.count() == 1


def test_large_file_among_small_files_is_split_across_tasks(spark, configure, tmp_path):
    configure("spark.sql.files.minPartitionNum", "4")
    line = make_csv_line("A" * 1000, april(4))
    files = {
        "large.csv": [HEADER, *[line] * 20_000],
        **{f"{i}.csv": [HEADER, line] for i in range(30)},
    }
    bars = get_readable_bars(
        parse_deliveries(CsvFiles(list_files(spark, write_files(tmp_path, files))))
    )
    rows_per_task = [
        count for _, count in bars.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_task) == 20_030
    assert max(rows_per_task) < 10_000


@pytest.mark.usefixtures("cluster_like")
def test_sort_aggregate_allows_aqe_skew_join(spark, configure, plan_of):
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    edges = spark.range(20_000, numPartitions=8).selectExpr(
        "if(id < 19000, 0, id) AS high", "id AS low"
    )
    joined = edges.join(
        sort_aggregate(edges, ["high"], F.min("low").alias("least")), "high"
    )
    joined.collect()
    assert "skew=true" in plan_of(joined)


def test_workspace_paths_are_unique_and_under_checkpoint_dir():
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs://name-node/shared"}, sparkContext=None
    )
    assert new_workspace_path(session, "job").startswith("hdfs://name-node/shared/job-")
    assert new_workspace_path(session, "job") != new_workspace_path(session, "job")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_outermost_cache_context_unpersists_even_after_error(spark):
    df = spark.range(3)
    with pytest.raises(InterruptedError), cached(df):
        with cached(df):
            pass
        assert df.is_cached
        raise InterruptedError
    assert not df.is_cached


def test_large_file_is_fully_read_in_small_chunks(tmp_path):
    lines = [make_csv_line(f"A{i}", april(4)) for i in range(30_000)]
    write_files(tmp_path, {"long.csv": [HEADER, *lines]})
    size = (tmp_path / "long.csv").stat().st_size
    chunks = list(
        TextFile(f"file:{tmp_path}/long.csv", size, "utf-8", strict=True).body(0, size)
    )
    assert "".join(chunks).splitlines() == lines
    assert all(chunk.endswith("\n") for chunk in chunks)
    assert max(map(len, chunks)) < 50_000


def test_file_listing_and_header_reads_use_one_python_worker_per_task(
    spark, tmp_path, monkeypatch, plan_of
):
    stages = []

    def explain_and_store(scratch, df):
        stages.extend(plan_of(df).split("Exchange"))
        return store_in(scratch, df)

    monkeypatch.setattr(csv_files, "store_in", explain_and_store)
    assert CsvFiles(
        list_files(spark, write_files(tmp_path, {"a.csv": ["ISIN"]}))
    ).names == {"ISIN"}
    assert max(stage.count("MapInArrow") for stage in stages) == 1


def test_scan_returns_all_lines_from_python_in_batches_under_one_megabyte(
    run_on, monkeypatch
):
    batch_bytes = []

    def flat_map_spy(rows, expand, schema, **options):
        result = flat_map(rows, expand, schema, **options)
        if "chunk" in result.columns:
            batch_bytes.append(
                result.agg(F.max(octet_length("chunk"))).first()[0]
                * options["batch_rows"]
            )
        return result

    monkeypatch.setattr(csv_files, "flat_map", flat_map_spy)
    file = (1, "2022-04-04/long.csv", at(april(4), "10:00"), "utf-8", ",", HEADER)
    lines = [(i, 1, make_csv_line(f"A{i}", april(4))) for i in range(20_000)]
    bars = run_on(date_range_scan, feed_files=[file], feed_lines=lines)
    assert bars.agg(F.count("*"), count_distinct("ISIN")).first() == (20_000, 20_000)
    assert max(batch_bytes) < 1_000_000


def test_replay_writes_long_lines_intact_in_small_batches(
    spark, tmp_path, rows_replayed_in_small_batches
):
    texts = [f"{i},{'€ notice ' * 1200}" for i in range(600)]
    file = (1, "long.csv", at(april(4), "10:00"), "utf-16", ",", "no,text")
    lines = [(i, 1, text) for i, text in enumerate(texts)]
    data_dir = write_market_tables(
        tmp_path, {"feed_files": [file], "feed_lines": lines}
    )
    with FeedReplay.of_data_set(spark, data_dir).deliver() as feed:
        written = Path(urlparse(feed.path).path, "long.csv").read_bytes()
    assert written.decode("utf-16").split("\n") == ["no,text", *texts, ""]
    assert rows_replayed_in_small_batches.value == 601


@pytest.mark.parametrize("own_limit", [None, "8m"])
def test_replay_restores_arrow_batch_limit_after_error(spark, tmp_path, own_limit):
    session = spark.newSession()
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if own_limit:
        session.conf.set(config_key, own_limit)
    data_dir = write_market_tables(
        tmp_path,
        {"feed_files": [(1, "../out.csv", at(april(4), "10:00"), "utf-8", ",", "a")]},
    )
    with FeedReplay.of_data_set(session, data_dir) as feed, pytest.raises(
        Exception, match="leaves"
    ):
        feed.deliver()
    assert session.conf.get(config_key, None) == own_limit


def test_scan_sends_long_lines_to_python_in_small_batches(
    run_on, rows_replayed_in_small_batches
):
    file = (
        1,
        "2022-04-04/wide.csv",
        at(april(4), "10:00"),
        "utf-8",
        ",",
        f"{HEADER},SecurityDesc",
    )
    lines = [
        (i, 1, f"{make_csv_line(f'A{i}', april(4))},{'€ notice ' * 1200}")
        for i in range(600)
    ]
    bars = run_on(date_range_scan, feed_files=[file], feed_lines=lines)
    assert sorted(bar.ISIN for bar in bars.collect()) == sorted(
        f"A{i}" for i in range(600)
    )
    assert rows_replayed_in_small_batches.value == 601


def test_daily_report_sorts_narrow_rows_without_structs(spark, odd_market, plan_of):
    sort_input_plan = plan_of(operators.daily_report(spark, odd_market)).rpartition(
        "Sort ["
    )[2]
    projection = sort_input_plan.partition("FileScan")[0]
    assert "bar_time" in projection and "struct(" not in projection
