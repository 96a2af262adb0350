"""Builders for small test inputs. All instruments and prices are synthetic."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from itertools import accumulate
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from candlemill.model import DELIVERY_COLUMNS
from candlemill.runtime import create_local_df

BAR_SCHEMA = """isin string, mnemonic string, security_desc string, security_type string,
    currency string, security_id bigint, trade_date date, bar_time string, start_price double,
    end_price double, min_price double, max_price double, traded_volume bigint,
    number_of_trades bigint, received_at timestamp_ntz"""

HEADER = ",".join(DELIVERY_COLUMNS.required)

# One regular object key, followed by keys that Spark's built-in file sources skip or cannot open.
EDGE_CASE_KEYS = (
    "2022-04-04/a.csv",
    "2022-04-04/_b.csv",
    "2022-04-04/_resend/c.csv",
    "2022-04-04/.d.csv",
    "2022-04-04T09:00 [%20].csv",
)


def april(day: int) -> date:
    """Return the given day in April 2022. April 4 is a Monday."""
    return date(2022, 4, day)


def at(day: date, time: str) -> datetime:
    """Combine ``day`` and ``time`` into a datetime."""
    return datetime.fromisoformat(f"{day} {time}")


def weekdays(count: int, start_date: date = date(2022, 3, 31)) -> list[date]:
    """Return the first ``count`` weekdays on or after ``start_date``."""
    days = (start_date + timedelta(days=offset) for offset in range(2 * count + 2))
    return [day for day in days if day.weekday() < 5][:count]


def make_bar(
    isin: str = "A",
    day: date = date(2022, 4, 4),
    time: str = "09:00",
    price: float = 10.0,
    /,
    **overrides,
) -> dict:
    """Build a valid single-price bar received five seconds after its minute ends, then apply ``overrides``."""
    return {
        "isin": isin,
        "mnemonic": "TICK",
        "security_desc": "Example AG",
        "security_type": "Common stock",
        "currency": "EUR",
        "security_id": 1,
        "trade_date": day,
        "bar_time": time,
        "start_price": price,
        "end_price": price,
        "min_price": price,
        "max_price": price,
        "traded_volume": 100,
        "number_of_trades": 2,
        "received_at": at(day, time) + timedelta(seconds=65),
        **overrides,
    }


def make_bars_from_closes(isin: str, prices: Iterable[float]) -> list[dict]:
    """Build one bar per price on consecutive weekdays, starting April 4."""
    return [
        make_bar(isin, day, "09:00", float(price))
        for day, price in zip(weekdays(99, april(4)), prices)
    ]


def make_bars_from_returns(isin: str, returns: Iterable[float]) -> list[dict]:
    """Build daily bars whose closes start at 64 and compound by the given returns."""
    return make_bars_from_closes(
        isin,
        accumulate(returns, lambda price, change: price * (1 + change), initial=64),
    )


def make_bars_df(spark: SparkSession, bars: Iterable[dict]) -> DataFrame:
    """Create a DataFrame of bars with the live feed schema."""
    return create_local_df(spark, [tuple(row.values()) for row in bars], BAR_SCHEMA)


def make_csv_line(
    isin: str, day: date, time: str = "09:00", price: float = 10.0
) -> str:
    """Build a valid CSV line matching ``HEADER``."""
    return f"{isin},TICK,{day},{time},{price},{price},{price},{price},100"


def write_files(
    folder: Path, files: Mapping[str, Iterable[str]], encoding: str = "utf-8"
) -> str:
    """Write each file's lines to ``folder / key`` and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    for key, lines in files.items():
        (folder / key).parent.mkdir(parents=True, exist_ok=True)
        (folder / key).write_bytes(
            "".join(f"{line}\n" for line in lines).encode(encoding)
        )
    return str(folder)


def snapshot_folder(folder: Path) -> dict[Path, bytes]:
    """Return the contents of every file under ``folder``, keyed by path."""
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}
