"""Price arithmetic and strict numeric parsing."""

import math
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    nanvl,
    regexp_extract,
    rint,
    rtrim,
    signum,
    when,
)

from candlemill.functions.text import matches

_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_DECIMAL_PARTS_PATTERN = r"\A[+-]?([0-9]*)\.?([0-9]*)[eE]?(.*)"


def percent_change(current: Column, previous: Column) -> Column:
    """Return the percentage change from ``previous`` to ``current``.

    A change from zero to a nonzero value gives signed infinity. The result is null if the change
    is undefined, such as from zero to zero, or if either input is null.
    """
    change = when(previous != 0, (current - previous) / previous * 100).when(
        previous == 0, signum(current) * math.inf
    )
    return null_if_nan(change)


def round_half_even(value: Column, places: int = 2) -> Column:
    """Round the scaled binary value half to even, like NumPy, so 1.015 gives 1.01. Normalize -0.0 to 0.0.

    Spark's ``round`` and ``bround`` use the decimal string representation and would give 1.02.
    """
    scale = 10**places
    return rint(value * scale) / scale + 0.0


def null_if_nan(value: Column) -> Column:
    """Replace NaN with null."""
    return nanvl(value, lit(None).cast("double"))


def is_finite_positive(value: Column) -> Column:
    """Check whether ``value`` is finite and positive. NaN fails because Spark orders it above infinity."""
    return (value > 0) & (value < math.inf)


def clamp(value: Column, bound: float) -> Column:
    """Clamp ``value`` to ``[-bound, bound]``, preserving nulls."""
    return when(value > bound, bound).when(value < -bound, -bound).otherwise(value)


def sum_or_zero(value: Column | str) -> Column:
    """Return the aggregate sum, or 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def reproducible_sum(value: Column) -> Column:
    """Return an aggregate sum that is independent of row order, so equal groups tie exactly.

    Each value is split into its integer part and 24-bit fractional slices. These sum without rounding
    error for totals below 2**53 and up to 2**29 rows; beyond that, accuracy matches a plain sum.
    """
    approximations = [
        lit(0.0),
        *(rint(value * scale) / scale for scale in (1.0, 2.0**24, 2.0**48)),
        value,
    ]
    partial_sums = [
        F.sum(finer - coarser) for coarser, finer in pairwise(approximations)
    ]
    return nanvl(sum(reversed(partial_sums)), F.sum(value))


def parse_decimal(text: Column) -> Column:
    """Parse ``text`` as a double, returning null if invalid. A plain cast would also accept ``' 1'`` or ``'1d'``."""
    return when(matches(text, _DECIMAL_PATTERN), text.try_cast("double"))


def parse_whole(text: Column) -> Column:
    """Parse ``text`` as an exact 64-bit integer (e.g. ``4``, ``4.0`` or ``4e2``), returning null if invalid."""
    integer_part, fraction, exponent = (
        regexp_extract(text, _DECIMAL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    last_nonzero_pos = length(rtrim(concat(integer_part, fraction), lit("0")))
    digits_before_point = length(integer_part) + coalesce(
        exponent.try_cast("double"), lit(0.0)
    )
    return (
        when(matches(text, "[+-]?[0-9]++"), text.try_cast("bigint"))
        .when(~matches(text, _DECIMAL_PATTERN), None)
        .when(last_nonzero_pos == 0, 0)
        .when(
            last_nonzero_pos <= digits_before_point,
            text.try_cast("decimal(38,0)").try_cast("bigint"),
        )
    )
