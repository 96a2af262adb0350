"""Tests for table maintenance with repeated, out-of-order and failed loads."""

from datetime import date

import pytest
from pyspark.sql.functions import lit, pmod, raise_error, xxhash64

from candlemill.operators.report import build_report
from candlemill.sources.csv_files import CsvFiles
from candlemill.sources.deliveries import parse_deliveries
from candlemill.sources.listing import list_files
from candlemill.sources.tables import read_live_bars
from candlemill.storage import Folder
from candlemill.upkeep.archive import archive_deliveries
from candlemill.upkeep.bar_table import BarTable
from candlemill.upkeep.instruments import build_order_book_history
from candlemill.upkeep.report_table import ReportTable
from candlemill.upkeep.retention import BarStore
from candlemill.upkeep.running_report import IncrementalReport
from tests.builders import (
    HEADER,
    april,
    at,
    make_bar,
    make_bars_df,
    make_csv_line,
    write_files,
)
from tests.compare import assert_same_rows, collect_rows

CHANGE_COLUMN = "change_prev_closing_pct"


def test_upsert_overwrites_with_nulls_and_is_idempotent(spark, tmp_path):
    table = ReportTable(spark, str(tmp_path))
    table.upsert(
        build_report(
            make_bars_df(
                spark, [make_bar("A", date(2022, 3, 31)), make_bar("A", april(4))]
            )
        ),
        "first",
    )
    updates_df = build_report(
        make_bars_df(
            spark, [make_bar("A", april(4), "09:00", 12.0), make_bar("B", april(4))]
        )
    )
    table.upsert(updates_df, "second")
    assert collect_rows(
        table.read_with_actions("second"),
        "merge_action",
        "opening_price_eur",
        CHANGE_COLUMN,
    ) == [
        ("inserted", 10.0, None),
        ("kept", 10.0, None),
        ("replaced", 12.0, None),
    ]
    assert len(list(tmp_path.glob("data/*/month=2022-03-01"))) == 1

    merged_rows = collect_rows(table.read())
    table.upsert(updates_df, "third")
    with pytest.raises(Exception, match="lost task"):
        table.upsert(
            updates_df.withColumn(
                CHANGE_COLUMN, raise_error("lost task").cast("double")
            ),
            "fourth",
        )
    assert collect_rows(table.read()) == merged_rows


def test_incremental_report_matches_full_rebuild_regardless_of_batching_and_order(
    spark, odd_market, tmp_path
):
    bars_df = read_live_bars(spark, odd_market)
    report = IncrementalReport(spark, str(tmp_path))
    for bucket in (2, 0, 2, 1):
        report.add(
            bars_df.filter(pmod(xxhash64("received_at"), lit(3)) == bucket),
            f"part-{bucket}",
        )
    assert_same_rows(report.read().drop("received_at"), build_report(bars_df))


def test_late_bar_updates_next_trade_date_across_multi_month_gap(spark, tmp_path):
    report = IncrementalReport(spark, str(tmp_path))
    increments = [
        ([make_bar("A", april(4), "09:00", 10.0)], [None]),
        ([make_bar("A", date(2022, 7, 1), "09:00", 20.0)], [None, 100.0]),
        ([make_bar("A", april(4), mnemonic=None)], [None, 100.0]),
        ([make_bar("A", april(4), "08:00", 5.0)], [None, 300.0]),
    ]
    for batch_id, (bars, expected_changes) in enumerate(increments):
        report.add(make_bars_df(spark, bars), str(batch_id))
        assert [
            change
            for _, change in collect_rows(report.read(), "trade_date", CHANGE_COLUMN)
        ] == expected_changes


def test_older_version_does_not_overwrite_correction(spark, tmp_path):
    table = BarTable(spark, str(tmp_path))
    table.upsert(
        make_bars_df(
            spark,
            [
                make_bar(end_price=None, received_at=at(april(6), "09:00")),
                make_bar("A", april(5)),
            ],
        ),
        "late",
    )
    for _ in range(2):
        table.upsert(make_bars_df(spark, [make_bar()]), "early")
    assert collect_rows(table.read(), "trade_date", "end_price", "versions") == [
        (april(4), None, 2),
        (april(5), 10.0, 1),
    ]
    assert len(list(tmp_path.glob("data/*/trade_date=2022-04-05"))) == 1


def test_expire_deletes_old_bars_idempotently_and_preserves_other_partitions(
    spark, tmp_path, monkeypatch
):
    store = BarStore(spark, str(tmp_path))
    bars = [
        make_bar(),
        make_bar(mnemonic=None),
        make_bar("A", april(5), "09:00", 12.0),
        make_bar(trade_date=None),
    ]
    store.add(make_bars_df(spark, bars), "a")
    retained_files = {
        path for path in store.table.read().inputFiles() if "2022-04-04" not in path
    }
    with monkeypatch.context() as patch:
        patch.setattr(Folder, "create", lambda *_: None)
        store.expire(april(5))
    store.expire(april(5))
    store.add(make_bars_df(spark, [make_bar("A", april(4), "08:00", 8.0)]), "late")
    for _ in range(2):
        store.expire(april(5))

    assert collect_rows(store.report(), "expired_bars", "kept_bars", CHANGE_COLUMN) == [
        (0, 1, 50.0),
        (2, 0, None),
    ]
    assert retained_files < set(store.table.read().inputFiles())
    on_disk_df = spark.read.parquet(str(tmp_path / "data"))
    assert collect_rows(on_disk_df.filter("summary IS NULL"), "trade_date") == [
        (april(5),),
        (None,),
    ]


def test_expire_lists_but_does_not_delete_files_from_previous_run(spark, tmp_path):
    BarStore(spark, str(tmp_path)).add(make_bars_df(spark, [make_bar()]), "a")
    reopened_store = BarStore(spark, str(tmp_path))
    reopened_store.expire(april(5))
    assert collect_rows(reopened_store.report(), "expired_bars", "kept_bars") == [
        (1, 0)
    ]
    assert len(reopened_store.table.unused_folders()) == 1


def test_archive_deliveries_is_idempotent(spark, tmp_path):
    files = {
        "2022-04-05/09.csv": [
            HEADER,
            make_csv_line("A", april(4)),
            make_csv_line("B", april(5)),
            "C,T,NA",
        ]
    }
    listing_df = list_files(spark, write_files(tmp_path / "in", files))
    for _ in range(2):
        archived_df = archive_deliveries(
            parse_deliveries(CsvFiles(listing_df)),
            str(tmp_path / "archive"),
            replace=True,
        )
        assert collect_rows(archived_df, "ISIN", "Date") == [
            ("A", april(4)),
            ("B", april(5)),
            ("C", None),
        ]
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/archive/bars/Date=2022-04-04"), "ISIN"
    ) == [("A",)]


def test_history_ignores_outlier_bar_and_adds_version_when_isin_reverts(spark):
    observations = [(4, "A"), (5, "A"), (5, "A"), (5, "typo"), (11, "B"), (12, "A")]
    history_df = build_order_book_history(
        make_bars_df(spark, [make_bar(isin, april(day)) for day, isin in observations])
    )
    assert collect_rows(
        history_df, "version_no", "isin", "valid_from", "valid_to", "days_traded"
    ) == [
        (1, "A", april(4), april(11), 2),
        (2, "B", april(11), april(12), 1),
        (3, "A", april(12), None, 1),
    ]
