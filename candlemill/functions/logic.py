"""Expressions that combine conditions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, when


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(operator.or_, conditions, lit(False))


def first_matching_label(
    rules: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first matching rule, or ``otherwise`` if none matches."""
    labels = [when(condition, label) for label, condition in rules.items()]
    return coalesce(*labels, lit(otherwise))


def all_matching_labels(rules: Mapping[str, Column]) -> Column:
    """Return the comma-separated labels of all matching rules. Avoids array ``filter``, which lacks codegen."""
    return concat_ws(
        ",", *(when(condition, label) for label, condition in rules.items())
    )
