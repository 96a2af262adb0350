"""Column names for bars and reports.

Operators use the *standard* names, which match the live feed. ``SourceColumns`` maps other
source schemas to these names, and ``ReportColumns`` defines the output names.
"""

from dataclasses import asdict, dataclass

from candlemill.errors import ConfigError

PRICE_COLUMNS = ("start_price", "end_price", "min_price", "max_price")
DAY_KEY = ("isin", "trade_date")

# Schema of a live feed bar. Each delivered record also has ``received_at``.
LIVE_BAR_SCHEMA = """isin string, mnemonic string, security_desc string, security_type string, currency string,
    security_id bigint, trade_date date, bar_time string, start_price double, end_price double,
    min_price double, max_price double, traded_volume bigint, number_of_trades bigint"""


@dataclass(frozen=True)
class SourceColumns:
    """A source's required columns and their mapping to the standard names.

    A bar with a missing value in any ``required`` column is excluded from reports, even if that
    column is unmapped. One source column may map to several standard names.
    """

    required: tuple[str, ...]
    isin: str
    trade_date: str
    bar_time: str
    start_price: str
    end_price: str
    min_price: str
    max_price: str
    traded_volume: str

    def __post_init__(self) -> None:
        if len({name.lower() for name in self.required}) < len(self.required):
            raise ConfigError(f"source columns must differ: {list(self.required)}")
        unknown_columns = sorted(set(self.roles.values()) - set(self.required))
        if unknown_columns:
            raise ConfigError(
                f"roles name columns that are not source columns: {unknown_columns}"
            )

    @property
    def roles(self) -> dict[str, str]:
        """Mapping from standard name to source column name."""
        return {role: name for role, name in asdict(self).items() if role != "required"}

    @property
    def prices(self) -> tuple[str, ...]:
        """The distinct source columns that hold prices."""
        return tuple(dict.fromkeys(self.roles[role] for role in PRICE_COLUMNS))


@dataclass(frozen=True)
class ReportColumns:
    """Output names of the report columns, in schema order."""

    isin: str = "isin"
    trade_date: str = "trade_date"
    open_price: str = "opening_price_eur"
    close_price: str = "closing_price_eur"
    low_price: str = "minimum_price_eur"
    high_price: str = "maximum_price_eur"
    volume: str = "daily_traded_volume"
    change_pct: str = "change_prev_closing_pct"

    def __post_init__(self) -> None:
        names = list(self.mapping.values())
        if len({name.lower() for name in names}) < len(names):
            raise ConfigError(f"report column names must differ: {names}")

    @property
    def mapping(self) -> dict[str, str]:
        """Mapping from standard name to output column name."""
        return asdict(self)

    @property
    def key(self) -> tuple[str, str]:
        """Output names of the key columns: ISIN and trade date."""
        return self.isin, self.trade_date

    @property
    def measures(self) -> tuple[str, ...]:
        """Output names of the six measure columns."""
        return tuple(name for name in self.mapping.values() if name not in self.key)


REPORT_COLUMNS = ReportColumns()

LIVE_COLUMNS = SourceColumns(
    required=(
        "isin",
        "mnemonic",
        "trade_date",
        "bar_time",
        *PRICE_COLUMNS,
        "traded_volume",
    ),
    isin="isin",
    trade_date="trade_date",
    bar_time="bar_time",
    start_price="start_price",
    end_price="end_price",
    min_price="min_price",
    max_price="max_price",
    traded_volume="traded_volume",
)

# Header names of the nine columns that the report reads from delivered CSV files.
DELIVERY_COLUMNS = SourceColumns(
    required=(
        "ISIN",
        "Mnemonic",
        "Date",
        "Time",
        "StartPrice",
        "EndPrice",
        "MinPrice",
        "MaxPrice",
        "TradedVolume",
    ),
    isin="ISIN",
    trade_date="Date",
    bar_time="Time",
    start_price="StartPrice",
    end_price="EndPrice",
    min_price="MinPrice",
    max_price="MaxPrice",
    traded_volume="TradedVolume",
)

# The full CSV header that the exchange normally delivers.
DEFAULT_HEADER = (
    "ISIN",
    "Mnemonic",
    "SecurityDesc",
    "SecurityType",
    "Currency",
    "SecurityID",
    "Date",
    "Time",
    "StartPrice",
    "MaxPrice",
    "MinPrice",
    "EndPrice",
    "TradedVolume",
    "NumberOfTrades",
)
