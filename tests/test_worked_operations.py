"""Test the maintenance, data quality and scheduling queries on small inputs against hand-calculated results."""

import math
from datetime import date

from candlemill.plans import queries as plans
from candlemill.quality import queries as quality
from candlemill.upkeep import queries as upkeep
from tests.builders import HEADER, april, at, make_bar, make_csv_line
from tests.compare import collect_rows

NOON = at(april(5), "12:00")
EVENING = at(april(5), "18:00")
CHANGE_COLUMN = "change_prev_closing_pct"


def make_report_history_row(
    report_key, published_at, day, opening_price=10.0, change=None, isin="A"
):
    return (
        report_key,
        published_at,
        isin,
        april(day),
        opening_price,
        10.0,
        10.0,
        10.0,
        100,
        change,
    )


def make_feed_tables(*files):
    """Build ``feed_files`` and ``feed_lines`` rows from ``(key, arrival_time, header, lines)`` tuples."""
    lines = [(file_id, line) for file_id, file in enumerate(files) for line in file[3]]
    return {
        "feed_files": [
            (file_id, *file[:2], "utf-8", ",", file[2])
            for file_id, file in enumerate(files)
        ],
        "feed_lines": [(line_id, *line) for line_id, line in enumerate(lines)],
    }


def recorded(*days):
    return [(str(april(day)), None) for day in days]


def test_compaction_breaks_ties_by_report_key_and_preserves_nulls(run_on):
    history = [
        make_report_history_row("z", NOON, 4, 1.0, 5.0),
        make_report_history_row("a", EVENING, 4, 2.0, 5.0),
        make_report_history_row("b", EVENING, 4, 3.0),
        make_report_history_row("z", NOON, 5, 4.0),
    ]
    compacted_df = run_on(upkeep.report_compaction, report_history=history)
    assert collect_rows(
        compacted_df,
        "report_key",
        "opening_price_eur",
        CHANGE_COLUMN,
        "versions",
        "first_published_at",
    ) == [
        ("b", 3, None, 3, NOON),
        ("z", 4, None, 1, NOON),
    ]


def test_restatements_detect_null_to_value_changes_and_treat_nans_as_equal(run_on):
    history = [
        *(
            make_report_history_row(key, NOON, 4, *metrics)
            for key, metrics in zip("abc", [(1.0,), (1.0,), (2.0, 0.5)])
        ),
        *(make_report_history_row(key, NOON, 5, change=math.nan) for key in "ab"),
    ]
    assert [
        row[2:]
        for row in collect_rows(
            run_on(upkeep.report_restatements, report_history=history)
        )
    ] == [
        ("c", CHANGE_COLUMN, "b", None, 0.5),
        ("c", "opening_price_eur", "b", 1, 2),
    ]


def test_only_missing_changes_are_repaired(run_on):
    daily_values = [
        (1, 8.0, None),
        (4, 10.0, math.nan),
        (5, 0.0, 7.0),
        (6, 0.0, None),
        (7, 3.0, None),
    ]
    repaired_df = run_on(
        upkeep.report_change_repair,
        report_history=[
            make_report_history_row("a", NOON, *values) for values in daily_values
        ],
    )
    changes = [row[4:] for row in collect_rows(repaired_df)]
    assert changes == [
        (None, False),
        (25, True),
        (7, False),
        (None, False),
        (math.inf, True),
    ]


def test_lineage_links_isins_transitively_by_non_null_security_id(run_on):
    id_pairs = [
        ("C", 1),
        ("B", 1),
        ("B", 2),
        ("A", 2),
        ("A", None),
        ("a", None),
        (None, 1),
    ]
    assert collect_rows(
        run_on(
            upkeep.instrument_lineage,
            [make_bar(isin, security_id=security_id) for isin, security_id in id_pairs],
        )
    ) == [
        *((isin, "A", 3, 2) for isin in "ABC"),
        ("a", "a", 1, 0),
    ]


def test_close_series_continues_across_isin_change(run_on):
    bars = [
        make_bar("OLD", april(4), "09:00", 8.0),
        make_bar("OLD", april(5), "09:00", 9.0),
        make_bar("NEW", april(5), "10:00", 10.0),
    ]
    assert collect_rows(run_on(upkeep.lineage_closes, bars)) == [
        ("NEW", april(4), "OLD", 8, 100, None),
        ("NEW", april(5), "NEW", 10, 200, 0.25),
    ]


def test_instrument_counts_as_dropped_only_when_all_bars_are_incomplete(run_on):
    bars = [
        make_bar(mnemonic=""),
        make_bar(min_price=math.nan),
        make_bar("B", mnemonic=None, traded_volume=None),
    ]
    assert collect_rows(
        run_on(quality.incomplete_bar_audit, [*bars, make_bar(trade_date=None)])
    ) == [
        (april(4), 3, 2, 0, 1, 0, 1, 1, 100, 1),
        (None, 1, 1, 0, 0, 0, 0, 0, 100, 1),
    ]


def test_duplicate_bars_require_null_safe_match_on_security_id(run_on):
    versions = [
        make_bar(security_id=None, traded_volume=volume, received_at=NOON)
        for volume in (5, 7)
    ]
    bars = [
        make_bar(security_id=None),
        *versions,
        make_bar(security_id=2),
        make_bar("B"),
        make_bar("B", security_id=2),
    ]
    assert collect_rows(run_on(quality.repeated_bar_impact, bars)) == [
        ("A", april(4), 4, 2, 212, 107)
    ]


def test_header_drift_is_case_sensitive_and_reports_all_columns_missing_for_null_header(
    run_on,
):
    drifted_header = HEADER.replace("Mnemonic", "mnemonic")
    feed_tables = make_feed_tables(
        ("a", NOON, drifted_header, ["", "x"]),
        ("b", EVENING, drifted_header, []),
        ("c", NOON, None, ["orphan"]),
    )
    assert collect_rows(run_on(quality.header_drift, **feed_tables)) == [
        ("", 1, 0, NOON, NOON, HEADER, ""),
        (drifted_header, 2, 2, NOON, EVENING, "Mnemonic", "mnemonic"),
    ]


def test_file_is_late_only_after_one_hour_grace_period(run_on):
    def make_hourly_file(hour, arrival_time, lines, folder="2022-04-04"):
        return (
            f"{folder}/2022-04-04_BARS_{hour}.csv",
            at(april(4), arrival_time),
            HEADER,
            lines,
        )

    feed_tables = make_feed_tables(
        make_hourly_file("07", "09:00:00", [""]),
        make_hourly_file("08", "10:00:01", []),
        make_hourly_file("09", "10:00:00", []),
        make_hourly_file("10", "11:00:00", ["x"], "2022-04-04/resend"),
    )
    completeness_df = run_on(
        quality.delivery_completeness,
        market_calendar=[(april(4), True, "07:30", "10:00")],
        **feed_tables,
    )
    assert [row[1:] for row in collect_rows(completeness_df)] == [
        (7, "ok", 1, False),
        (8, "late", 0, False),
        (9, "empty", 0, False),
        (10, "missing", 0, False),
    ]


def test_reconciliation_tolerates_one_percent_difference_and_compares_only_common_dates(
    run_on,
):
    lines = [
        make_csv_line(isin, april(4), price=price)
        for isin, price in (("A", 101), ("B", 101.01), ("C", 100))
    ]
    live_bars = [
        *(make_bar(isin, april(4), "09:00", 100.0) for isin in "ABD"),
        make_bar("A", april(5)),
    ]
    reconciliation_df = run_on(
        quality.feed_reconciliation,
        live_bars,
        **make_feed_tables(("2022-04-04/09.csv", NOON, HEADER, lines)),
    )
    assert collect_rows(reconciliation_df, "isin", "status") == list(
        zip("ABCD", ["agree", "price_break", "only_files", "only_live"])
    )


def test_ledger_report_audit_assigns_each_status(run_on):
    history = [make_report_history_row("a", NOON, day) for day in (4, 8, 11)] + [
        make_report_history_row("b", NOON, 8, isin="B")
    ]
    calendar = [(april(6), True, None, None), (april(9), False, None, None)]
    ledger = [*recorded(6, 7, 8, 9, 11, 11), ("n/a", None)]
    audit_df = run_on(
        quality.ledger_report_audit,
        report_history=history,
        run_ledger=ledger,
        market_calendar=calendar,
    )
    assert [row[1:] for row in collect_rows(audit_df)] == [
        (0, 1, 1, "unrecorded"),
        (0, 0, 0, "pending"),
        (1, 0, 0, "unpublished"),
        (1, 0, 0, "closed"),
        (1, 2, 2, "republished"),
        (1, 0, 0, "closed"),
        (0, 0, 0, "pending"),
        (2, 1, 1, "ok"),
    ]


def make_week_of_files():
    """Build feed tables for Wednesday, April 6 (second file arrives after the midday run), Friday and Monday."""

    def make_single_bar_file(day, time, price):
        return (
            f"{april(day)}/{time[:2]}.csv",
            at(april(day), time),
            HEADER,
            [make_csv_line("A", april(day), time, price)],
        )

    return make_feed_tables(
        make_single_bar_file(6, "09:00", 8),
        make_single_bar_file(6, "14:00", 9),
        make_single_bar_file(8, "09:00", 10),
        make_single_bar_file(11, "09:00", 12),
    )


def test_scheduled_run_marks_run_date_processed_and_uses_one_day_lookback(run_on):
    reports_df = run_on(plans.scheduled_runs, **make_week_of_files())
    assert collect_rows(
        reports_df, "run_stamp", "Date", "closing_price_eur", CHANGE_COLUMN
    ) == [
        ("20220406_123000", april(6), 8, None),
        ("20220410_180000", april(8), 10, 25),
        ("20220419_180000", april(11), 12, None),
    ]


def test_long_lookback_runs_process_complete_days_and_span_weekends(run_on):
    reports_df = run_on(plans.long_lookback_runs, **make_week_of_files())
    assert collect_rows(
        reports_df, "run_stamp", "Date", "closing_price_eur", CHANGE_COLUMN
    ) == [
        ("20220411_060000", april(6), 9, None),
        ("20220411_060000", april(8), 10, 25),
        ("20220418_060000", april(11), 12, 20),
    ]


def test_source_column_validation_accepts_column_present_in_only_some_files(run_on):
    line = make_csv_line("A", april(4))
    extended_header = f"{HEADER},TradingPhase"
    feed_tables = make_feed_tables(
        ("2022-04-04/a", NOON, HEADER, [line]),
        ("2022-04-04/b", NOON, extended_header, [f"{line},x"]),
    )
    assert collect_rows(run_on(plans.source_column_guard, **feed_tables)) == [
        ("Mnemonik", "rejected", 0, 0, 0),
        ("TradingPhase", "completed", 1, 100, 34),
        ("currency", "rejected", 0, 0, 0),
    ]


def test_missing_dates_exclude_lookback_day_and_include_today(run_on):
    ledger = [
        *recorded(4, 4, *range(6, 31)),
        *((f"2022-05-0{day}", None) for day in range(1, 7)),
    ]
    feed_tables = make_feed_tables(
        ("2022-04-05/a", NOON, HEADER, ["", "x"]), ("2022-04-05_b", NOON, None, ["x"])
    )
    assert collect_rows(
        run_on(plans.missing_dates, run_ledger=ledger, **feed_tables)
    ) == [
        (april(5), 2, 2, True),
        (date(2022, 5, 7), 0, 0, False),
    ]
