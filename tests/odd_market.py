"""A small market dataset covering the data quality issues that the jobs must handle.

All data, including the deliberately corrupted lines, is synthetic.
"""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candlemill.model import PRICE_COLUMNS, DEFAULT_HEADER
from tests.builders import (
    BAR_SCHEMA,
    HEADER,
    april,
    at,
    make_bar,
    make_csv_line,
    weekdays,
)

SCHEMAS = {
    "minute_bars": BAR_SCHEMA,
    "feed_files": """file_id bigint, object_key string, last_modified timestamp_ntz,
        charset_name string, field_sep string, header_line string""",
    "feed_lines": "line_id bigint, file_id bigint, line_text string",
    "run_ledger": "source_date string, datetime_of_processing string",
    "report_history": """report_key string, published_at timestamp_ntz, isin string, trade_date date,
        opening_price_eur double, closing_price_eur double, minimum_price_eur double,
        maximum_price_eur double, daily_traded_volume bigint, change_prev_closing_pct double""",
    "corporate_actions": """action_id bigint, isin string, ex_date date, action_type string,
        announced_at timestamp_ntz, price_factor double""",
    "market_calendar": "calendar_date date, is_trading_day boolean, session_open string, session_close string",
    "fx_rates": "rate_date date, currency string, units_per_eur double, published_at timestamp_ntz",
}

EDGE_CASE_STRINGS = (
    "",
    " ",
    " padded ",
    "NA",
    "null",
    "#hash",
    'say "x", y',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "two\r\nlines",
    "return\r",
    "\ttab",
    "nul\0, inside",
    "\0",
    "\N{ZERO WIDTH NO-BREAK SPACE}mark\N{LINE SEPARATOR}\N{NEXT LINE}",
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
    "\N{CHART WITH UPWARDS TREND}",
    "long " * 3000,
)

DAYS = weekdays(86)
ISINS = [f"XX{index:010d}" for index in range(12)]


def write_market_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table as Parquet, leaving omitted tables empty. Requires an active Spark session."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def make_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate randomly ordered rows for every table, keyed by table name."""
    rng = random.Random(seed)
    bars = _make_regular_bars(rng) + _make_edge_case_bars()
    bars += _make_busy_day_bars(rng, len(bars) // 2) + _make_resent_bars(rng, bars)
    files, lines = _make_feed(rng)
    tables = {
        "minute_bars": [tuple(row.values()) for row in bars],
        "feed_files": files,
        "feed_lines": lines,
        "run_ledger": _make_ledger(),
        "report_history": _make_report_history(rng),
        "corporate_actions": _make_corporate_actions(rng),
        "market_calendar": _make_calendar(),
        "fx_rates": _make_fx_rates(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _make_random_bar(
    rng: random.Random, isin: str, day: date, price: float, **overrides
) -> dict:
    time = f"{rng.randint(6, 17):02d}:{rng.choice([0, 1, 14, 15, 29, 30, 31, 59]):02d}"
    start_price, end_price = (round(price * rng.gauss(1, 0.002), 3) for _ in range(2))
    delay_seconds = rng.choice([65, 65, 65, 61.5, 660, 661, 1500, 90_000, 4_000_000])
    values = {
        "start_price": start_price,
        "end_price": end_price,
        "min_price": min(start_price, end_price),
        "max_price": max(start_price, end_price),
        "traded_volume": int(rng.lognormvariate(5, 1.5)),
        "received_at": at(day, time) + timedelta(seconds=delay_seconds),
    }
    return make_bar(isin, day, time, **values, **overrides)


def _make_regular_bars(rng: random.Random) -> list[dict]:
    """Generate bars for three groups of correlated instruments, with occasional missing days."""
    group_returns = [[rng.gauss(0, 0.02) for _ in DAYS] for _ in range(3)]
    bars = []
    for index, isin in enumerate(ISINS):
        price = 20.0
        for day, daily_return in zip(DAYS, group_returns[index % 3], strict=True):
            price *= 1 + daily_return + rng.gauss(0, 0.006)
            currencies = ["EUR"] if index < 8 else ["EUR", "USD", "SEK", "XXX", None]
            for _ in range(0 if rng.random() < 0.03 else rng.randint(1, 5)):
                currency = rng.choice(currencies)
                bars.append(
                    _make_random_bar(
                        rng,
                        isin,
                        day,
                        price,
                        security_id=100 + index,
                        currency=currency,
                    )
                )
    return bars


def _make_busy_day_bars(rng: random.Random, count: int) -> list[dict]:
    return [
        _make_random_bar(rng, ISINS[0], april(12), 20.0, security_id=1000 + index % 40)
        for index in range(count)
    ]


def _make_resent_bars(rng: random.Random, bars: list[dict]) -> list[dict]:
    resent_bars = []
    for row in rng.sample(bars, 150):
        resent_at = row["received_at"] + timedelta(days=rng.choice([0, 0, 1, 70]))
        correction = rng.choice(
            [{}, {}, {"traded_volume": 7}, {"end_price": 200.0}, {"isin": None}]
        )
        resent_bars.append({**row, "received_at": resent_at, **correction})
    return resent_bars


def _make_edge_case_bars() -> list[dict]:
    day = april(5)
    invalid_prices = (math.nan, math.inf, -math.inf, 0.0, -1.0)
    invalid_times = (
        "9:05",
        "24:00",
        "12:60",
        "12:00\n",
        " 9:00",
        "",
        "ab:cd",
        "12:00:30",
    )
    return [
        *(
            make_bar("GAPS", day, **{name: None})
            for name in make_bar()
            if name != "received_at"
        ),
        *(
            make_bar(f"ODD {name}", DAYS[n], **{name: value})
            for name in PRICE_COLUMNS
            for n, value in enumerate(invalid_prices * 2)
        ),
        *(
            make_bar("TIMES", day, "09:00", 1.0 + n, bar_time=time)
            for n, time in enumerate(invalid_times)
        ),
        *(
            make_bar(text, day, security_desc=text, security_id=None)
            for text in EDGE_CASE_STRINGS
        ),
        *(
            make_bar("ZERO", april(4 + n), "09:00", price)
            for n, price in enumerate([0.0, 0.0, 5.0, 0.0, -2.0])
        ),
        *(
            make_bar("HALVES", april(4 + n), "09:00", price)
            for n, price in enumerate([0.125, 1.005, 1.015, 0.545])
        ),
        *(
            make_bar(isin, flat_day, traded_volume=0, currency="NOK")
            for isin in ("FLAT", "flat")
            for flat_day in DAYS
        ),
        *(
            make_bar("VOLUME", day, traded_volume=volume)
            for volume in (-5, 0, 2**53 + 1, 3_000_000_000)
        ),
        *(
            make_bar(f"CHAIN {n * 7 % 11}", day, security_id=500 + offset)
            for n in range(11)
            for offset in (n, n + 1)
        ),
        *(
            make_bar("NIGHT", date(2022, 5, 31), time)
            for time in ("22:59", "23:30", "23:59")
        ),
        *(
            make_bar("NIGHT", date(2022, 6, 1), time)
            for time in ("00:00", "00:30", "01:01")
        ),
        *(
            make_bar("EDGE", day, received_at=at(day, time))
            for time in ("09:25:00", "09:25:00.000001", "08:59:59.5")
        ),
        *(
            make_bar(
                ISINS[1],
                date(year, 1, 1),
                security_id=101,
                received_at=at(day, "10:00"),
            )
            for year in (1969, 2099)
        ),
        make_bar(
            ISINS[2], april(9), "10:00", 20.0, security_id=102, security_type=None
        ),
        make_bar(ISINS[2], april(23), security_id=102, mnemonic="NEW"),
    ]


def _make_feed(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    headers = [
        DEFAULT_HEADER,
        tuple(reversed(DEFAULT_HEADER)),
        ("TradingPhase", *HEADER.split(","), "Extra"),
    ]
    deliveries = []
    for day in [*weekdays(27), april(3), date(2022, 5, 8)]:
        for hour in rng.sample(range(7, 16), 2):
            arrived_at = at(day, f"{hour:02d}:00") + timedelta(
                minutes=rng.choice([65, 65, 120, 121, 6000])
            )
            columns = rng.choice(headers)
            csv_lines = [
                _make_feed_line(rng, columns, day, ",")
                for _ in range(rng.randint(0, 9))
            ]
            deliveries.append(
                (
                    f"{day}/{day}_BARS_{hour:02d}.csv",
                    arrived_at,
                    "utf-8",
                    ",",
                    ",".join(columns),
                    csv_lines,
                )
            )

    arrived_at, day = datetime(2022, 4, 21, 9), april(13)
    legacy_lines = [
        _make_feed_line(rng, DEFAULT_HEADER, day, ";") + suffix
        for suffix in ("", "", ";")
    ]
    deliveries += [
        *(
            (
                f"{day}{name}",
                arrived_at,
                "utf-8",
                ",",
                HEADER,
                [make_csv_line("KEYS", day)],
            )
            for name in _EDGE_CASE_FILE_NAMES
        ),
        (f"{day}/dirty.csv", arrived_at, "utf-8", ",", HEADER, _MALFORMED_LINES),
        (
            f"{day}/zero.csv",
            arrived_at,
            "utf-8",
            ",",
            None,
            [make_csv_line("LOST", day)],
        ),
        (
            f"{day}/narrow.csv",
            arrived_at,
            "utf-8",
            ",",
            "isin,ISIN,Date",
            [f"x,NARROW,{day}"],
        ),
        (
            "2022-04-31/no_such_day.csv",
            arrived_at,
            "utf-8",
            ",",
            HEADER,
            [make_csv_line("NEVER", day)],
        ),
        (
            "legacy/old.csv",
            arrived_at,
            "iso-8859-1",
            ";",
            ";".join(DEFAULT_HEADER),
            legacy_lines,
        ),
    ]
    files = [(file_id, *delivery[:-1]) for file_id, delivery in enumerate(deliveries)]
    file_lines = [
        (file_id, text)
        for file_id, delivery in enumerate(deliveries)
        for text in delivery[-1]
    ]
    lines = [
        (line_id, *line)
        for line_id, line in enumerate(
            [*file_lines, (-1, make_csv_line("ORPHAN", day))], start=-5
        )
    ]
    return files, lines


def _make_feed_line(
    rng: random.Random, columns: tuple[str, ...], day: date, separator: str
) -> str:
    row = _make_random_bar(
        rng, rng.choice(ISINS[:5]), day - timedelta(days=rng.random() < 0.1), 20.0
    )
    values = {
        "ISIN": f'"{row["isin"]}"',
        "Mnemonic": rng.choice(["TICK", "TICK", "TICK", '"NA"']),
        "SecurityDesc": '"MÜLLER ""B""; VZ, \\"',
        "Date": row["trade_date"],
        "Time": row["bar_time"],
        "StartPrice": row["start_price"],
        "EndPrice": row["end_price"],
        "MinPrice": row["min_price"],
        "MaxPrice": row["max_price"],
        "TradedVolume": row["traded_volume"],
    }
    return separator.join(str(values.get(name, " x ")) for name in columns)


_EDGE_CASE_FILE_NAMES = (
    "_top.csv",
    "/re send/a+b 100%.csv",
    "/part=1/[x]{y,z}*?#ä.csv",
    "/no_suffix",
    "/_resend/.09:00",
)

_MALFORMED_LINES = [
    "",
    "   ",
    "\t",
    HEADER,
    HEADER,
    "SHORT",
    "SHORT,TICK,2022-04-13",
    ",,,,,,,,",
    ",,,,,,,,,",
    "#N/A,TICK,2022-04-13,09:00,1,1,1,1,1",
    '"A,B",in"side,2022-04-13, 9:00,1,1,1,1,1',
    ' "A","""",2022-04-13,"",1,1,1,1,1',
    'a""b,",",2022-04-13,"a\\",1,1,1,1,1,""',
    '"nul\0,",\N{LINE SEPARATOR}\N{NEXT LINE}\0,2022-04-13,09:00,1,1,1,1,1',
    "YEAR,TICK,0000-01-01",
    "YEAR,TICK,0001-01-01",
    "YEAR,TICK,9999-12-31",
    "FUTURE,TICK,2022-06-01,09:00,1,1,1,1,1",
    *(
        f"DATE,TICK,{text},09:00,x,1,1,1,1"
        for text in ("2022-02-30", "2022-4-13", " 2022-04-13", "13.04.2022", "NaN")
    ),
    *(
        f"PRICE,TICK,2022-04-13,09:00,1,1,{text},1,1"
        for text in (
            '"12,5"',
            " 1",
            "1d",
            "0x1p3",
            "inf",
            ".",
            "1e",
            "+.5",
            "5.",
            "1E-2",
            '"2"',
            "-nan",
            "١",
        )
    ),
    *(
        f"VOLUME,TICK,2022-04-13,09:00,1,1,1,1,{text}"
        for text in (
            "4.0",
            "4.5",
            "4 pcs",
            "4e2",
            "1.5e1",
            "400e-2",
            "41e-1",
            "-0.0",
            "+7",
            f"{2**53 + 1}.0",
            2**63,
        )
    ),
]


def _make_ledger() -> list[tuple]:
    valid_rows = [
        (str(april(day)), f"{april(day)} 18:00:00")
        for day in range(1, 29)
        if day not in (7, 20, 21)
    ]
    return [
        *valid_rows,
        *valid_rows[:3],
        *((text, text) for text in EDGE_CASE_STRINGS),
        (None, None),
        (" 2022-04-21 23:59:59 ", "n/a"),
        ("2022-04-12", " 2022-04-30"),
        *(
            (text, "2022-04-07 18:00:00")
            for text in ("2022-04-07 24:00:00", "2022-04-07T10:00:00", "2022-4-7")
        ),
        ("2022-02-30", "2022-04-07 18:00:00"),
    ]


def _make_report_history(rng: random.Random) -> list[tuple]:
    rows = []
    for run, published_day in enumerate([9, 10, 10, 12]):
        for isin in [*ISINS[:3], "GONE"]:
            for day in rng.sample(weekdays(10, date(2022, 3, 28)), 6):
                opening_price = rng.choice([0.0, 20.0, 20.0, 20.5])
                change_pct = rng.choice([None, None, math.nan, math.inf, 1.25])
                metrics = (
                    opening_price,
                    21.0,
                    19.0,
                    22.0,
                    2**53 + rng.randint(0, 1),
                    change_pct,
                )
                rows.append(
                    (
                        f"run-{run}",
                        datetime(2022, 4, published_day),
                        isin,
                        day,
                        *metrics,
                    )
                )
    return rows


def _make_corporate_actions(rng: random.Random) -> list[tuple]:
    return [
        (
            action_id,
            rng.choice([*ISINS[:3], "UNLISTED"]),
            rng.choice([april(9), april(12), date(2022, 6, 1), date(2022, 9, 1)]),
            rng.choice(["split", "dividend"]),
            datetime(2022, 4, rng.randint(1, 2)),
            rng.choice([0.5, 0.98, 0.98, 2.0, None, 0.0, math.nan, math.inf]),
        )
        for action_id in range(50)
    ]


def _make_calendar() -> list[tuple]:
    session_overrides = {
        april(5): (None, "15:30"),
        april(6): ("16:00", "07:00"),
        april(8): ("7:00", "15:30"),
        april(11): ("09:45", "09:15"),
    }
    days = [
        date(2022, 4, 1) + timedelta(days=offset)
        for offset in range(110)
        if offset != 40
    ]
    return [
        (
            day,
            day.weekday() < 5 and day != april(15),
            *session_overrides.get(day, ("07:00", "15:30")),
        )
        for day in days
    ]


def _make_fx_rates(rng: random.Random) -> list[tuple]:
    return [
        (
            day,
            currency,
            rng.choice(
                [rng.uniform(1, 2), rng.uniform(1, 2), None, 0.0, math.nan, math.inf]
            ),
            at(day, rng.choice(["16:00", "17:00"])),
        )
        for currency, days in (
            ("USD", DAYS[:60]),
            ("SEK", DAYS[30:]),
            ("EUR", DAYS[:5]),
        )
        for day in rng.choices(days, k=len(days))
    ]
