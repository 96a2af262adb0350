"""Test the run ledger and the processing window derived from it."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from candlemill.errors import LedgerError
from candlemill.operators.backlog import (
    build_calendar_spine,
    date_range,
    get_dates_to_record,
    get_pending_window,
)
from candlemill.plans.ledger import Ledger
from candlemill.runtime import create_local_df
from tests.builders import april, snapshot_folder, write_files
from tests.compare import collect_rows

RUN_TIMESTAMP = datetime(2022, 4, 20, 18)
LEDGER_HEADER = "source_date,datetime_of_processing"


def days(spark, start_day, end_day):
    return build_calendar_spine(date_range(spark, april(start_day), april(end_day)))


@pytest.mark.parametrize(
    ("recorded", "first", "first_reported"),
    [
        ([], 18, 18),
        ([16, 17], 19, 19),
        ([16, 17], 16, 18),
        ([16, 17], 13, 13),
        ([19, 20], 20, None),
        ([], 21, None),
    ],
)
def test_pending_window_starts_day_before_earliest_unprocessed_date(
    spark, recorded, first, first_reported
):
    rows = [(str(april(day)), None) for day in recorded]
    ledger_df = create_local_df(
        spark, rows, "source_date string, datetime_of_processing string"
    )
    window_df = get_pending_window(
        date_range(spark, april(first), april(20)), ledger_df
    )
    expected = (
        [(april(day), april(first_reported)) for day in range(first_reported - 1, 21)]
        if first_reported
        else []
    )
    assert collect_rows(window_df, "source_date", "first_report_date") == expected
    assert (
        collect_rows(get_dates_to_record(window_df), "source_date", "first_report_date")
        == expected[1:]
    )


def test_missing_ledger_is_empty_until_first_date_is_recorded(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path / "ledger"))
    assert ledger.read().isEmpty()
    assert not ledger.record(days(spark, 5, 4), RUN_TIMESTAMP)
    assert not any(tmp_path.iterdir())
    for _ in range(2):
        assert ledger.record(days(spark, 4, 4), RUN_TIMESTAMP)
    assert collect_rows(ledger.read()) == [("2022-04-04", "2022-04-20 18:00:00")] * 2


def test_append_preserves_existing_rows_and_column_order(spark, tmp_path):
    swapped_header = "datetime_of_processing,source_date"
    ledger = Ledger(
        spark,
        write_files(
            tmp_path, {"old.csv": [swapped_header, " 2022-04-02,2022-04-01", "n/a,"]}
        ),
    )
    ledger.record(days(spark, 4, 4), RUN_TIMESTAMP)
    assert [file.read_text() for file in tmp_path.glob("part-*")] == [
        f"{swapped_header}\n2022-04-20 18:00:00,2022-04-04\n"
    ]
    assert collect_rows(ledger.read()) == [
        ("2022-04-01", " 2022-04-02"),
        ("2022-04-04", "2022-04-20 18:00:00"),
        (None, None),
    ]


@pytest.mark.parametrize(
    "header",
    [
        "day,datetime_of_processing",
        f"{LEDGER_HEADER},remark",
        "source_date",
        LEDGER_HEADER.upper(),
    ],
)
def test_rejects_schema_mismatch_in_any_file(spark, tmp_path, header):
    ledger = Ledger(
        spark,
        write_files(
            tmp_path, {"a.csv": [LEDGER_HEADER], "b.csv": [header, "2022-04-01"]}
        ),
    )
    initial_snapshot = snapshot_folder(tmp_path)
    with pytest.raises(LedgerError):
        ledger.read()
    with pytest.raises(LedgerError):
        ledger.record(days(spark, 4, 4), RUN_TIMESTAMP)
    assert snapshot_folder(tmp_path) == initial_snapshot


def test_single_file_ledger_appends_without_modifying_original_file(spark, tmp_path):
    write_files(
        tmp_path, {"ledger.csv": [LEDGER_HEADER, "2022-04-01,"], "wrong.csv": ["day"]}
    )
    initial_snapshot = snapshot_folder(tmp_path)
    Ledger(spark, str(tmp_path / "ledger.csv")).record(days(spark, 4, 4), RUN_TIMESTAMP)
    ledger_df = Ledger(spark, str(tmp_path / "ledger.csv")).read()
    assert collect_rows(ledger_df, "source_date") == [("2022-04-01",), ("2022-04-04",)]
    assert initial_snapshot.items() <= snapshot_folder(tmp_path).items()
    with pytest.raises(LedgerError):
        Ledger(spark, str(tmp_path / "wrong.csv")).check()


def test_failed_and_uncommitted_appends_add_no_rows(spark, tmp_path):
    files = {
        "old.csv": [LEDGER_HEADER, "2022-04-01,"],
        "_temporary/0/part-0.csv": [LEDGER_HEADER, "2022-04-02,"],
    }
    ledger = Ledger(spark, write_files(tmp_path, files))
    failing_expr = when(col("id") < 5, lit(april(4))).otherwise(
        raise_error("lost task")
    )
    with pytest.raises(Exception, match="lost task"):
        ledger.record(
            spark.range(10).select(failing_expr.alias("source_date")), RUN_TIMESTAMP
        )
    assert collect_rows(ledger.read()) == [("2022-04-01", None)]
