"""Test configuration file loading and validation."""

import json
import tomllib
from datetime import date

import pytest

from candlemill.errors import ConfigError, UnsupportedFormatError
from candlemill.model import DELIVERY_COLUMNS
from candlemill.plans.config import (
    load_job_config,
    load_report_config,
    get_packaged_config,
)

DAILY = get_packaged_config("daily_report.toml")


def write_modified_config(tmp_path, setting, value, suffix=".json"):
    """Write a copy of the packaged config with one setting overridden, or removed if ``value`` is ``None``."""
    settings = section = tomllib.loads(DAILY.read_text())
    *parents, key = setting.split(".")
    for parent in parents:
        section = section[parent]
    section[key] = value
    if value is None:
        del section[key]
    config_path = tmp_path / f"job{suffix}"
    config_path.write_text(json.dumps(settings, default=str))
    return config_path


def test_loads_packaged_job_config():
    config = load_job_config(DAILY, "s3a://bucket/prices")
    assert config.report.first_date == date(2022, 4, 4)
    assert config.report.source == DELIVERY_COLUMNS
    assert config.ledger == "s3a://bucket/prices/ledger"


@pytest.mark.parametrize("suffix", [".json", ".yaml"])
def test_only_relative_paths_resolve_against_config_directory(tmp_path, suffix):
    if suffix == ".yaml":
        pytest.importorskip("yaml")
    config = load_job_config(
        write_modified_config(tmp_path, "job.deliveries", "hdfs://name-node/in", suffix)
    )
    assert (config.deliveries, config.ledger) == (
        "hdfs://name-node/in",
        f"{tmp_path}/ledger",
    )


def test_report_config_does_not_require_job_section():
    config_path = get_packaged_config("start_price_report.toml")
    assert load_report_config(config_path).series.file_format == "csv"
    with pytest.raises(ConfigError, match="job is missing"):
        load_job_config(config_path)


@pytest.mark.parametrize(
    ("setting", "value", "message"),
    [
        ("source.roles.end_price", None, "source.roles.end_price is missing"),
        ("report.names.volume", None, "report.names.volume is missing"),
        ("report.format", None, "report.format is missing"),
        ("job.lookback", 3, "unknown settings in job"),
        ("job.lookback_days", -1, "negative"),
        ("job.lookback_days", "3", "of type int"),
        ("job.charset", "utf-9", "unknown charset"),
        ("report.first_date", "04/04/2022", "yyyy-MM-dd"),
        ("report.change_basis", "high", "change_basis"),
        ("report.names.volume", "isin", "must differ"),
        ("source.roles.isin", "Code", "not source columns"),
    ],
)
def test_invalid_setting_raises_descriptive_error(tmp_path, setting, value, message):
    with pytest.raises(ConfigError, match=message):
        load_job_config(write_modified_config(tmp_path, setting, value))


def test_rejects_unsupported_format_and_unreadable_file(tmp_path):
    with pytest.raises(UnsupportedFormatError):
        load_job_config(write_modified_config(tmp_path, "report.format", "json"))
    with pytest.raises(ConfigError, match="cannot read"):
        load_job_config(tmp_path / "absent.toml")
