"""Load TOML, JSON or YAML configuration files. See ``configs/`` next to this module for two examples.

Every setting is validated on load, so an invalid config fails before the job reads or writes any data.
"""

import json
import os
import tomllib
from collections.abc import Mapping
from contextlib import suppress
from dataclasses import dataclass, fields
from datetime import date
from importlib import resources
from importlib.resources.abc import Traversable
from pathlib import Path
from typing import Any
from urllib.parse import urlparse

from pyspark.sql import DataFrame

from candlemill.errors import ConfigError
from candlemill.model import LIVE_COLUMNS, ReportColumns, SourceColumns
from candlemill.operators.report import CHANGE_BASES, build_report
from candlemill.sinks.reports import STAMP_FORMAT, ReportSeries
from candlemill.sources.csv_files import STANDARD_DIALECT, Dialect
from candlemill.storage import join_path

ConfigFile = str | os.PathLike | Traversable


@dataclass(frozen=True)
class ReportConfig:
    """Configuration for a report's contents and output location."""

    first_date: date
    source: SourceColumns
    names: ReportColumns
    series: ReportSeries
    change_basis: str = "open"

    def __post_init__(self) -> None:
        if self.change_basis not in CHANGE_BASES:
            raise ConfigError(
                f"report.change_basis must be one of {list(CHANGE_BASES)}"
            )

    def build(self, bars_df: DataFrame) -> DataFrame:
        """Build the configured report from ``bars_df``."""
        return build_report(
            bars_df, self.first_date, self.source, self.names, self.change_basis
        )


@dataclass(frozen=True)
class JobConfig:
    """Configuration for the incremental job, including its report and storage paths."""

    report: ReportConfig
    deliveries: str
    ledger: str
    quarantine: ReportSeries
    dialect: Dialect = STANDARD_DIALECT
    lookback_days: int = 1
    lag_days: int = 0

    def __post_init__(self) -> None:
        if min(self.lookback_days, self.lag_days) < 0:
            raise ConfigError("job.lookback_days and job.lag_days must not be negative")


def get_packaged_config(name: str) -> Traversable:
    """Return a configuration file bundled with the library."""
    return resources.files(__package__) / "configs" / name


def load_report_config(file: ConfigFile, base_dir: str | None = None) -> ReportConfig:
    """Load the ``source`` and ``report`` sections. Paths resolve against ``base_dir`` or the file's directory."""
    return _build_report_config(_Settings.of_file(file, base_dir))


def load_job_config(file: ConfigFile, base_dir: str | None = None) -> JobConfig:
    """Load the ``source``, ``report`` and ``job`` sections."""
    settings = _Settings.of_file(file, base_dir)
    job = settings.section(
        "job",
        "deliveries",
        "ledger",
        "quarantine",
        "charset",
        "separator",
        "lookback_days",
        "lag_days",
    )
    return JobConfig(
        report=_build_report_config(settings),
        deliveries=job.path("deliveries"),
        ledger=job.path("ledger"),
        quarantine=ReportSeries(job.path("quarantine")),
        dialect=Dialect(
            job.get("charset", str, STANDARD_DIALECT.charset),
            job.get("separator", str, STANDARD_DIALECT.separator),
        ),
        lookback_days=job.get("lookback_days", int, 1),
        lag_days=job.get("lag_days", int, 0),
    )


def _build_report_config(settings: "_Settings") -> ReportConfig:
    output_fields = [field.name for field in fields(ReportColumns)]
    source = settings.section("source", "columns", "roles")
    roles = source.section("roles", *LIVE_COLUMNS.roles)
    report = settings.section(
        "report",
        "first_date",
        "prefix",
        "format",
        "stamp_format",
        "change_basis",
        "names",
    )
    names = report.section("names", *output_fields)
    return ReportConfig(
        first_date=report.day("first_date"),
        source=SourceColumns(
            required=tuple(map(str, source.get("columns", list))),
            **{role: roles.get(role, str) for role in LIVE_COLUMNS.roles},
        ),
        names=ReportColumns(
            **{field_name: names.get(field_name, str) for field_name in output_fields}
        ),
        series=ReportSeries(
            report.path("prefix"),
            report.get("format", str),
            report.get("stamp_format", str, STAMP_FORMAT),
        ),
        change_basis=report.get("change_basis", str, "open"),
    )


@dataclass(frozen=True)
class _Settings:
    """One section of a configuration file. Errors include the setting's fully qualified name."""

    values: Mapping[str, Any]
    base: str
    name: str = ""

    @classmethod
    def of_file(cls, file: ConfigFile, base_dir: str | None) -> "_Settings":
        file = Path(file) if isinstance(file, str | os.PathLike) else file
        try:
            values = _parse_config(
                file.read_text(encoding="utf-8"), Path(file.name).suffix
            )
        except (OSError, ValueError) as error:
            raise ConfigError(f"cannot read {file}: {error}") from error
        if not isinstance(values, dict):
            raise ConfigError(f"{file} holds no settings")
        return cls(values, base_dir or os.path.dirname(os.path.abspath(str(file))))

    def get(self, key: str, expected_type: type, default: Any = None) -> Any:
        value = self.values.get(key, default)
        if value is None or value == "":
            raise ConfigError(f"the setting {self.name}{key} is missing")
        if not isinstance(value, expected_type):
            raise ConfigError(
                f"the setting {self.name}{key} must be of type {expected_type.__name__}"
            )
        return value

    def section(self, key: str, *allowed_keys: str) -> "_Settings":
        values = self.get(key, dict)
        unknown_keys = sorted(set(values) - set(allowed_keys))
        if unknown_keys:
            raise ConfigError(f"unknown settings in {self.name}{key}: {unknown_keys}")
        return _Settings(values, self.base, f"{self.name}{key}.")

    def path(self, key: str) -> str:
        path = self.get(key, str)
        return (
            path
            if path.startswith("/") or urlparse(path).scheme
            else join_path(self.base, path)
        )

    def day(self, key: str) -> date:
        text = str(self.get(key, object))
        with suppress(ValueError):
            if (parsed_date := date.fromisoformat(text)).isoformat() == text:
                return parsed_date
        raise ConfigError(f"the setting {self.name}{key} must be a date as yyyy-MM-dd")


def _parse_config(text: str, suffix: str) -> Any:
    if suffix == ".toml":
        return tomllib.loads(text)
    if suffix == ".json":
        return json.loads(text)
    if suffix not in (".yaml", ".yml"):
        raise ValueError("expected a .toml, .json, .yaml or .yml file")
    try:
        import yaml
    except ImportError as error:
        raise ValueError("YAML needs the package PyYAML") from error
    try:
        return yaml.safe_load(text)
    except yaml.YAMLError as error:
        raise ValueError(str(error)) from error
