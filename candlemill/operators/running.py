"""Ranks, running totals and exact quantiles that scale to groups of any size.

A window function sorts each group in a single task, and skewed groups such as "all euro instruments"
hold most of the data. This module range-partitions the rows into similarly sized partitions, computes
a running total within each, then offsets it by the total of the preceding partitions.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id, when

from candlemill.operators.relational import join_null_safe
from candlemill.runtime import materialize


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add ``running_x`` (inclusive running total) and ``total_x`` (group total) for each ``x`` in ``sum_cols``.

    ``order_cols`` must be unique within a group, and ``sum_cols`` must not contain nulls. Null is a
    valid grouping key. The running total of a constant 1 gives a rank.
    """
    # Range boundaries come from a random sample, so materialize the result before reading it twice.
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "range_no", spark_partition_id()
        )
    )
    range_keys = [*group_cols, "range_no"]
    subtotals_df = partitioned_df.groupBy(*range_keys).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )

    group_window = Window.partitionBy(*group_cols).orderBy("range_no")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = subtotals_df.select(
        *range_keys,
        *(
            coalesce(F.sum(name).over(preceding_window), lit(0)).alias(f"offset_{name}")
            for name in sum_cols
        ),
        *(F.sum(name).over(full_window).alias(f"total_{name}") for name in sum_cols),
    )

    running_window = (
        Window.partitionBy(*range_keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        f"running_{name}": col(f"offset_{name}") + F.sum(name).over(running_window)
        for name in sum_cols
    }
    joined_df = join_null_safe(partitioned_df, offsets_df, range_keys).withColumns(
        totals
    )
    return joined_df.drop("range_no", *(f"offset_{name}" for name in sum_cols))


def exact_quantile(value_col: str, count_col: str, q: Fraction) -> Column:
    """Return an aggregate for the value at 1-based rank ``ceil(n * q)`` within a group.

    Expects a histogram of ``value_col`` with ``with_running_totals`` applied to ``count_col``.
    """
    reaches_rank = (
        col(f"running_{count_col}") * q.denominator
        >= col(f"total_{count_col}") * q.numerator
    )
    return F.min(when(reaches_rank, col(value_col)))
