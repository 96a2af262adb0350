"""Test the incremental job end to end, from input files to the report and ledger."""

import json
import os
from dataclasses import replace
from datetime import UTC, datetime

import pytest

from candlemill import cli
from candlemill.errors import ConfigError, LedgerError, MissingColumnError
from candlemill.plans.config import get_packaged_config
from candlemill.plans.late_files import reprocess_late_files
from candlemill.plans.ledger import Ledger
from candlemill.plans.report_job import ReportJob, RunResult
from tests.builders import (
    HEADER,
    EDGE_CASE_KEYS,
    april,
    at,
    make_csv_line,
    snapshot_folder,
    write_files,
)
from tests.compare import collect_rows

CONFIG = get_packaged_config("daily_report.toml")
RUN_TIMESTAMP = at(april(5), "18:00")
CHANGE_COLUMNS = ("Date", "change_prev_closing_pct")


def deliver(tmp_path, key, lines, arrived_at):
    write_files(tmp_path / "deliveries", {key: [HEADER, *lines]})
    os.utime(
        tmp_path / "deliveries" / key, (0, arrived_at.replace(tzinfo=UTC).timestamp())
    )


def with_report_config(job, **overrides):
    return ReportJob(
        job.spark, replace(job.config, report=replace(job.config.report, **overrides))
    )


@pytest.fixture
def job(spark, tmp_path):
    """Create a job with one input file each for Friday, April 1, Monday, April 4 and Tuesday, April 5."""
    for day, price in ((april(1), 8.0), (april(4), 10.0), (april(5), 11.0)):
        deliver(
            tmp_path,
            f"{day}/09.csv",
            [make_csv_line("A", day, price=price)],
            at(day, "10:00"),
        )
    return ReportJob.from_file(spark, CONFIG, str(tmp_path))


def test_first_run_writes_report_quarantine_and_ledger(spark, job, tmp_path):
    # Synthetic record with an invalid date.
    deliver(tmp_path, "2022-04-05/10.csv", ["A,T,2022-13-01"] * 2, RUN_TIMESTAMP)
    assert job.run(RUN_TIMESTAMP) == RunResult(
        april(4), dates_scanned=3, dates_recorded=2, report_rows=2, quarantine_rows=1
    )
    published = spark.read.parquet(f"{tmp_path}/reports/daily_20220405_180000.parquet")
    assert collect_rows(published, *CHANGE_COLUMNS) == [
        (april(4), None),
        (april(5), 10.0),
    ]
    quarantine = spark.read.parquet(
        f"{tmp_path}/quarantine/malformed_20220405_180000.parquet"
    )
    assert collect_rows(quarantine) == [
        ("2022-04-05/10.csv", "A,T,2022-13-01", "bad_date", 2)
    ]
    assert collect_rows(job.ledger.read()) == [
        (f"2022-04-0{day}", "2022-04-05 18:00:00") for day in (4, 5)
    ]


def test_report_includes_files_with_edge_case_keys(job, tmp_path):
    for key in EDGE_CASE_KEYS:
        deliver(tmp_path, key, [make_csv_line(key, april(4))], RUN_TIMESTAMP)
    job.run(RUN_TIMESTAMP)
    assert {isin for (isin,) in collect_rows(job.current_report(), "ISIN")} == {
        "A",
        *EDGE_CASE_KEYS,
    }


def test_subsequent_runs_skip_processed_dates(job, tmp_path, monkeypatch):
    job.run(RUN_TIMESTAMP)
    before = snapshot_folder(tmp_path)
    with monkeypatch.context() as patch:
        patch.setattr(
            job,
            "list_deliveries",
            lambda days: pytest.fail("a caught-up run listed files"),
        )
        assert job.run(at(april(5), "19:00")) == RunResult()
    assert snapshot_folder(tmp_path) == before

    assert job.run(at(april(6), "18:00")) == RunResult(
        april(6), dates_scanned=2, dates_recorded=1
    )
    assert job.config.report.series.complete_runs(job.spark) == [RUN_TIMESTAMP]


def test_longer_lookback_spans_weekend(spark, job):
    long_lookback_job = ReportJob(spark, replace(job.config, lookback_days=3))
    long_lookback_job.run(RUN_TIMESTAMP, through=april(4))
    assert collect_rows(
        long_lookback_job.published_report(RUN_TIMESTAMP), *CHANGE_COLUMNS
    ) == [(april(4), 25.0)]
    assert collect_rows(long_lookback_job.ledger.read(), "source_date") == [
        ("2022-04-04",)
    ]


def test_corrupt_ledger_fails_run_before_any_write(job, tmp_path):
    write_files(tmp_path / "ledger", {"old.csv": ["day,processed"]})
    before = snapshot_folder(tmp_path)
    with pytest.raises(LedgerError):
        job.run(RUN_TIMESTAMP)
    assert snapshot_folder(tmp_path) == before


def test_missing_source_folder_leaves_ledger_empty(spark, job, tmp_path):
    with pytest.raises(ConfigError, match="does not exist"):
        ReportJob(spark, replace(job.config, deliveries=f"{tmp_path}/typo")).run(
            RUN_TIMESTAMP
        )
    assert job.ledger.read().isEmpty()


def test_failed_publish_leaves_ledger_empty(job, tmp_path):
    (tmp_path / "reports").write_text("a file in the place of the folder")
    with pytest.raises(Exception, match="reports"):
        job.run(RUN_TIMESTAMP)
    assert job.ledger.read().isEmpty()


def test_crash_before_ledger_update_causes_no_data_loss_or_double_counting(
    job, monkeypatch
):
    def simulate_crash(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Ledger, "record", simulate_crash)
        job.run(RUN_TIMESTAMP)
    assert job.run(at(april(5), "18:10")).report_rows == 2
    assert collect_rows(job.current_report(), "Date", "daily_traded_volume") == [
        (april(4), 100),
        (april(5), 100),
    ]
    assert job.ledger.read().count() == 2


@pytest.mark.parametrize("half_written", [[], ["reports"], ["reports", "quarantine"]])
def test_retry_with_same_run_timestamp_records_each_date_once(
    job, tmp_path, monkeypatch, half_written
):
    # Synthetic record with an invalid date.
    deliver(tmp_path, "2022-04-05/10.csv", ["A,T,2022-13-01"], RUN_TIMESTAMP)
    with monkeypatch.context() as patch:
        patch.setattr(Ledger, "record", lambda *_: False)
        job.run(RUN_TIMESTAMP)
    for folder in half_written:
        next(tmp_path.glob(f"{folder}/*/_SUCCESS")).unlink()

    assert job.run(RUN_TIMESTAMP) == RunResult(
        april(4), dates_scanned=3, dates_recorded=2, report_rows=2, quarantine_rows=1
    )
    assert collect_rows(job.published_report(RUN_TIMESTAMP), *CHANGE_COLUMNS) == [
        (april(4), None),
        (april(5), 10.0),
    ]
    assert job.ledger.read().count() == 2
    assert len(list(tmp_path.glob("*/_unfinished-*"))) == len(half_written)


def test_unknown_required_column_fails_run_before_any_write(job, tmp_path):
    def with_required_column(column):
        source = job.config.report.source
        return with_report_config(
            job, source=replace(source, required=(*source.required, column))
        )

    before = snapshot_folder(tmp_path)
    with pytest.raises(MissingColumnError, match="Mnemonik"):
        with_required_column("Mnemonik").run(RUN_TIMESTAMP)
    assert snapshot_folder(tmp_path) == before
    assert with_required_column("Currency").run(RUN_TIMESTAMP) == RunResult(
        april(4), dates_scanned=3, dates_recorded=2
    )


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_late_file_is_reprocessed_once(job, tmp_path, file_format):
    job = with_report_config(
        job, series=replace(job.config.report.series, file_format=file_format)
    )
    job.run(RUN_TIMESTAMP)
    deliver(
        tmp_path,
        "2022-04-04/08.csv",
        [make_csv_line("A", april(4), "08:00", 5.5)],
        at(april(6), "07:00"),
    )
    republished = reprocess_late_files(job, at(april(6), "08:00"))
    assert collect_rows(republished, "Date", "reason") == [
        (april(4), "late_bars"),
        (april(5), "follows"),
    ]
    assert collect_rows(job.current_report(), *CHANGE_COLUMNS) == [
        (april(4), -31.25),
        (april(5), 100.0),
    ]

    before = snapshot_folder(tmp_path)
    assert reprocess_late_files(job, at(april(6), "09:00")).isEmpty()
    assert snapshot_folder(tmp_path) == before


def test_cli_plans_runs_and_reports_errors(spark, job, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    arguments = [
        str(CONFIG),
        "--base",
        str(tmp_path),
        "--clock",
        "2022-04-05T20:00:00+02:00",
    ]
    assert cli.main(["plan", *arguments]) == 0
    assert json.loads(capsys.readouterr().out) == {
        "lookback": ["2022-04-03"],
        "report": ["2022-04-04", "2022-04-05"],
    }
    assert cli.main(["run", *arguments]) == 0
    assert json.loads(capsys.readouterr().out)["report_rows"] == 2
    assert job.config.report.series.complete_runs(spark) == [datetime(2022, 4, 5, 18)]
    assert cli.main(["run", str(tmp_path / "absent.toml")]) == 1
    assert "cannot read" in capsys.readouterr().err
