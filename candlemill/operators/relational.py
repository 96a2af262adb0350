"""Shared helpers for projections, unions, aggregations and joins."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

from candlemill.errors import MissingColumnError
from candlemill.functions.logic import all_of
from candlemill.functions.text import named


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` in order. Each must match an input column name exactly."""
    missing_columns = [name for name in columns if name not in df.columns]
    if missing_columns:
        raise MissingColumnError(
            f"the input lacks {missing_columns}; it has {df.columns}"
        )
    return df.select(*map(named, columns))


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename all columns at once, so that names may be swapped or differ only in case."""
    return df.toDF(*(mapping.get(name, name) for name in df.columns))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def sort_aggregate(df: DataFrame, keys: Sequence[str], *aggs: Column) -> DataFrame:
    """Run ``groupBy(keys).agg(aggs)``, optimized for sort-based aggregates such as min or max of a struct.

    Spark sorts on the keys before and after the shuffle for these aggregates. ISINs repeat and share
    prefixes, which makes them slow to compare; prepending a hash of the key reduces nearly every
    comparison to a single integer. It also forces a separate shuffle for a downstream join on
    ``keys``, which adaptive query execution (AQE) needs in order to split a skewed join.
    """
    return (
        df.groupBy(xxhash64(*keys).alias("key_hash"), *keys).agg(*aggs).drop("key_hash")
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality."""
    aliases = {key: f"right_{key}" for key in keys}
    join_condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    )
    return left.join(rename_columns(right, aliases), join_condition, how).drop(
        *aliases.values()
    )
