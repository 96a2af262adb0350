"""Join group aggregates back to their rows, salting hot keys to handle data skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from candlemill.runtime import materialize, create_local_df

ROWS_PER_SALT = 100_000

# Caps the broadcast size. Any group beyond this limit holds less than 1/10,000 of the rows.
_MAX_SALTED_GROUPS = 10_000


def join_group_aggregates(
    df: DataFrame,
    agg_df: DataFrame,
    keys: Sequence[str],
    size: str,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Inner join ``df`` with ``agg_df``, where ``size`` names the column holding each key's row count.

    The aggregates are materialized first, so Spark knows their size and broadcasts them only if small.
    Otherwise both sides are shuffled, with hot keys salted to spread their rows across tasks.
    """
    keys, agg_df = list(keys), materialize(agg_df)
    hot_keys_df = (
        agg_df.filter(col(size) > rows_per_salt)
        .select(*keys, ceil(col(size) / rows_per_salt).alias("salts"))
        .orderBy(desc("salts"))
        .limit(_MAX_SALTED_GROUPS)
    )
    hot_keys = hot_keys_df.collect()
    if not hot_keys:
        return df.join(agg_df, keys)

    def with_salt_counts(input_df: DataFrame) -> DataFrame:
        salt_counts_df = create_local_df(df.sparkSession, hot_keys, hot_keys_df.schema)
        return input_df.join(broadcast(salt_counts_df), keys, "left").fillna(
            {"salts": 1}
        )

    # Hashing the partition ID spreads even exact duplicates, and is stable across task retries.
    salt = pmod(xxhash64(spark_partition_id(), *df.columns), "salts")
    salted_df = with_salt_counts(df).withColumn("salt", salt).drop("salts")
    replicated_df = with_salt_counts(agg_df).withColumn(
        "salt", explode(sequence(lit(0), col("salts") - 1))
    )
    return salted_df.join(replicated_df, [*keys, "salt"]).drop("salt", "salts")
