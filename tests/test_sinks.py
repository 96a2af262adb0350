"""Tests for file exports, timestamped reports and versioned tables."""

import gzip
import math
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from candlemill.errors import (
    ConcurrentModificationError,
    TargetExistsError,
    UnsupportedFormatError,
)
from candlemill.runtime import create_local_df
from candlemill.sinks import versioned
from candlemill.sinks.files import (
    read_exports,
    write_as,
    write_partitioned_by_day,
    write_csv,
    write_if_not_empty,
)
from candlemill.sinks.reports import ReportSeries, with_row_position
from candlemill.sinks.versioned import VersionedTable, day_filter_since, day_filter_in
from tests.builders import april, snapshot_folder, write_files
from tests.compare import collect_rows

DAY_VALUE_SCHEMA = "day date, value string"
NOON = datetime(2022, 4, 5, 12)
EVENING = datetime(2022, 4, 5, 18)


def make_day_value_df(spark, *rows):
    return create_local_df(
        spark, [(day and april(day), value) for day, value in rows], DAY_VALUE_SCHEMA
    )


def inject_task_failure(df):
    return df.withColumn(
        "value", expr("if(value = 'bad', raise_error('lost task'), value)")
    )


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_export_round_trips_and_overwrites_only_with_replace(
    spark, tmp_path, file_format
):
    path = str(tmp_path / "export")
    rows = [(' a,"b"\r\n', 0.1 + 0.2), ("NA", -math.inf), (None, None)]
    df = create_local_df(spark, rows, "text string, `change_%` double")
    write_as(df.repartition(3), path, file_format)
    with pytest.raises(TargetExistsError):
        write_as(df, path, file_format)
    write_as(df, path, file_format, replace=True)
    assert collect_rows(read_exports(spark, [path], df.schema, file_format)) == rows


def test_every_csv_part_file_has_header(spark, tmp_path):
    write_csv(spark.range(10, numPartitions=3), str(tmp_path / "export"))
    assert [
        file.read_text().split("\n")[0] for file in tmp_path.glob("export/*.csv")
    ] == ["id"] * 3


def test_compressed_export_matches_and_is_overwritten_by_uncompressed_export(
    spark, tmp_path
):
    df = spark.range(5000, numPartitions=1).withColumn("text", lit(' a,"b"\r\n'))
    target = tmp_path / "export"
    write_as(df, str(target), "csv", compress=True)
    (compressed,) = (file.read_bytes() for file in target.glob("part-*"))
    assert collect_rows(
        read_exports(spark, [str(target)], df.schema, "csv")
    ) == collect_rows(df)
    write_as(df, str(target), "csv", replace=True)
    (uncompressed,) = (file.read_bytes() for file in target.glob("part-*"))
    assert gzip.decompress(compressed) == uncompressed
    assert len(compressed) < len(uncompressed) / 3


def test_replace_never_overwrites_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for target in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(TargetExistsError):
            write_csv(spark.range(1), str(target), replace=True)
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_empty_input_or_unsupported_format_writes_no_files(spark, tmp_path):
    path = str(tmp_path / "export")
    assert not write_if_not_empty(spark.range(0), path, "parquet")
    assert not write_if_not_empty(spark.range(0), path, "json")
    for file_format in ("json", "CSV"):
        with pytest.raises(UnsupportedFormatError):
            write_if_not_empty(spark.range(1), path, file_format)
    assert not any(tmp_path.iterdir())


def test_partition_overwrite_leaves_other_partitions_untouched(spark, tmp_path):
    path = str(tmp_path / "table")
    old_df = make_day_value_df(spark, (4, "old"), (5, "old"), (5, "gone"))
    new_df = make_day_value_df(spark, (5, "new"), (6, "new"))
    write_partitioned_by_day(old_df, path, "day")
    before = snapshot_folder(Path(path, "day=2022-04-04"))
    for _ in range(2):
        write_partitioned_by_day(
            new_df, path, "day", replace=True, keep_other_days=True
        )
    assert snapshot_folder(Path(path, "day=2022-04-04")) == before
    assert collect_rows(read_exports(spark, [path], old_df.schema)) == [
        (april(4), "old"),
        (april(5), "new"),
        (april(6), "new"),
    ]

    write_partitioned_by_day(new_df, path, "day", replace=True)
    assert collect_rows(read_exports(spark, [path], old_df.schema)) == collect_rows(
        new_df
    )


@pytest.mark.parametrize("stamp_format", ["%Y%m%d_%H%M%S", "%d.%m.%Y/%H h"])
@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_reads_use_latest_complete_report(spark, tmp_path, file_format, stamp_format):
    series = ReportSeries(f"{tmp_path}/daily_", file_format, stamp_format)
    first_df = make_day_value_df(spark, (4, "first"), (5, "first"))
    second_df = make_day_value_df(spark, (5, "second"))
    assert series.publish(first_df, NOON) == 2
    assert series.publish(second_df, EVENING) == 1
    assert collect_rows(series.read_current(spark, first_df.schema, ["day"])) == [
        (april(4), "first"),
        (april(5), "second"),
    ]

    Path(series.path(EVENING), "_SUCCESS").unlink()
    assert series.complete_runs(spark) == [NOON]
    assert series.read(spark, first_df.schema, EVENING).isEmpty()
    assert collect_rows(
        series.read_current(spark, first_df.schema, ["day"])
    ) == collect_rows(first_df)


def test_legacy_single_file_reports_are_read_by_column_position(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "daily_20220405_120000csv": [
                "Date,volume_%",
                "2022-04-04,40.0",
                "2022-04-05,1",
            ]
        },
    )
    series = ReportSeries(f"{tmp_path}/daily_", "csv")
    report_df = create_local_df(spark, [(april(5), 2)], "day date, volume long")
    series.publish(report_df, NOON)
    assert collect_rows(series.read_current(spark, report_df.schema, ["day"])) == [
        (april(4), 40),
        (april(5), 2),
    ]


def test_published_report_is_never_overwritten(spark, tmp_path):
    series = ReportSeries(f"{tmp_path}/daily_")
    assert series.path(NOON) == f"{tmp_path}/daily_20220405_120000.parquet"
    series.publish(make_day_value_df(spark, (4, "first")), NOON)
    with pytest.raises(TargetExistsError):
        series.publish(make_day_value_df(spark, (4, "second")), NOON)


@pytest.mark.usefixtures("cluster_like")
def test_report_is_sorted_across_part_files(spark, tmp_path):
    series = ReportSeries(f"{tmp_path}/daily_")
    report_df = spark.range(1000).select((col("id") * 7 % 1000).alias("rank"))
    series.publish(report_df, NOON, order=["rank"])
    files = sorted(Path(series.path(NOON)).glob("part-*"))
    assert len(files) > 1
    assert [
        rank for file in files for rank in pq.read_table(file)["rank"].to_pylist()
    ] == list(range(1000))
    positions_df = with_row_position(series.read(spark, report_df.schema, NOON))
    assert collect_rows(positions_df) == [(rank + 1, rank) for rank in range(1000)]


def test_append_is_idempotent_per_change_id(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), DAY_VALUE_SCHEMA)
    assert table.read().isEmpty()
    for change_id in ("load 1/*", "1", "load 1/*", "1"):
        table.append(make_day_value_df(spark, (4, change_id)), change_id)
    assert collect_rows(table.read(), "value") == [("1",), ("load 1/*",)]


def test_commit_does_not_list_version_history(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        versioned.Folder, "_glob", lambda *_: pytest.fail("the history was listed")
    )
    for i in range(7):
        VersionedTable(spark, str(tmp_path), DAY_VALUE_SCHEMA).replace(
            make_day_value_df(spark, (4, str(i))), str(i)
        )
    table = VersionedTable(spark, str(tmp_path), DAY_VALUE_SCHEMA)
    assert [table.has_applied(str(i)) for i in range(8)] == [True] * 7 + [False]
    assert collect_rows(table.read(), "value") == [("6",)]


def test_replace_overwrites_or_clears_only_matching_partitions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), DAY_VALUE_SCHEMA, "day")
    table.append(
        make_day_value_df(spark, (4, "old"), (5, "old"), (6, "old"), (None, "old")),
        "first",
    )
    snapshot_df = table.read()
    table.replace(
        make_day_value_df(spark, (6, "new")), "second", day_filter_since(april(5))
    )
    assert collect_rows(table.read()) == [
        (april(4), "old"),
        (april(6), "new"),
        (None, "old"),
    ]
    assert collect_rows(
        table.read(day_filter_in(make_day_value_df(spark, (None, "")), "day"))
    ) == [(None, "old")]
    assert snapshot_df.count() == 4


@pytest.mark.parametrize("day_column", ["day", None])
def test_commit_metadata_records_max_of_written_rows(spark, tmp_path, day_column):
    table = VersionedTable(spark, str(tmp_path), DAY_VALUE_SCHEMA, day_column)
    df = make_day_value_df(spark, (4, "a"), (None, "b"), (5, None)).repartition(2)
    recorded_values = []
    for condition in ("true", "value IS NULL", "value = 'z'", "true"):
        table.replace(
            df.filter(condition),
            condition,
            notes={"last": "-"},
            extremes=[F.max("value").alias("last")],
        )
        recorded_values.append(table.notes()["last"])
    assert recorded_values == ["b", "-", "-", "-"]


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), DAY_VALUE_SCHEMA, "day")
    table.append(make_day_value_df(spark, (4, "old")), "first")
    with pytest.raises(Exception, match="lost task"):
        table.replace(
            inject_task_failure(
                make_day_value_df(spark, (4, "good"), (5, "bad")).repartition(2)
            ),
            "second",
        )
    assert collect_rows(table.read()) == [(april(4), "old")]
    table.replace(make_day_value_df(spark, (4, "new")), "second")
    assert collect_rows(table.read()) == [(april(4), "new")]


@pytest.mark.parametrize("day_column", ["day", None])
def test_compaction_preserves_rows_and_change_ids_and_leaves_old_folders_unreferenced(
    spark, tmp_path, day_column
):
    table = VersionedTable(spark, str(tmp_path), DAY_VALUE_SCHEMA, day_column)
    for change_id in ("a", "b"):
        table.append(make_day_value_df(spark, (4, change_id)), change_id)
    assert table.unused_folders() == []
    table.compact()
    assert collect_rows(table.read()) == [(april(4), "a"), (april(4), "b")]
    assert table.has_applied("a")
    assert (len(table.read().inputFiles()), len(table.unused_folders())) == (1, 2)


def test_concurrent_write_is_detected_and_first_commit_wins(
    spark, tmp_path, monkeypatch
):
    table = VersionedTable(spark, str(tmp_path), DAY_VALUE_SCHEMA)

    def write_after_concurrent_commit(df, path):
        monkeypatch.undo()
        table.append(make_day_value_df(spark, (5, "quick")), "quick")
        versioned.write_parquet(df, path)

    monkeypatch.setattr(versioned, "write_parquet", write_after_concurrent_commit)
    with pytest.raises(ConcurrentModificationError):
        table.append(make_day_value_df(spark, (4, "slow")), "slow")
    assert collect_rows(table.read()) == [(april(5), "quick")]
