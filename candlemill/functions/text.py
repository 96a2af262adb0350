"""Expressions on text."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# The field values that stand for "no value" in CSV input: pandas' default set.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def quote_identifier(name: str) -> str:
    """``name``, which may hold dots or backticks, as an identifier."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """The column that is called exactly ``name``."""
    return expr(quote_identifier(name))


def matches(text: Column, pattern: str) -> Column:
    """Whether all of ``text`` matches ``pattern``. Unlike ``$``, this rejects a final line break."""
    return text.rlike(rf"\A(?:{pattern})\z")


def null_if_missing(name: str) -> Column:
    """The text in the column ``name``, or null if it is a missing-value token."""
    return expr(
        f"if({quote_identifier(name)} IN {MISSING_TOKENS}, NULL, {quote_identifier(name)})"
    )
