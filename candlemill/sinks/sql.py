"""What the queries of this package return, in DuckDB's SQL. The tests compare the two."""

from candlemill.model import PRICE_COLUMNS
from candlemill.operators.sql import DAILY_REPORT, nan_to_null

_STRING_COLUMNS = (
    "isin",
    "mnemonic",
    "security_desc",
    "security_type",
    "currency",
    "bar_time",
)
_NULL_REPLACEMENTS = [
    *(f"nullif({name}, '') AS {name}" for name in _STRING_COLUMNS),
    *(f"{nan_to_null(name)} AS {name}" for name in PRICE_COLUMNS),
]

CSV_SINK = f"SELECT * REPLACE ({', '.join(_NULL_REPLACEMENTS)}) FROM minute_bars"

PARQUET_SINK = "SELECT * FROM minute_bars"

STAMPED_PUBLISH = f"SELECT '20220507_180000' AS run_stamp, * FROM ({DAILY_REPORT})"

ORDERED_REPORT = f"""
SELECT row_number() OVER (ORDER BY isin, trade_date) AS row_position, * FROM ({DAILY_REPORT})"""
