"""Exception types. An operation that raises one of these leaves no changes visible to readers."""


class CandlemillError(Exception):
    """Base class of this library's errors."""


class ConfigError(CandlemillError):
    """A setting is missing, unknown or has an invalid value."""


class CharsetError(ConfigError):
    """A charset is unknown, or a file cannot be decoded with its configured charset."""


class MissingColumnError(CandlemillError):
    """A column referenced in the configuration is missing from the input."""


class UnsupportedFormatError(CandlemillError):
    """The requested file format is neither ``csv`` nor ``parquet``."""


class LedgerError(CandlemillError):
    """The stored ledger does not match the expected schema."""


class TargetExistsError(CandlemillError):
    """The target already contains data that must not be overwritten."""


class ConcurrentModificationError(CandlemillError):
    """Another writer modified the table while this writer was preparing its commit."""
