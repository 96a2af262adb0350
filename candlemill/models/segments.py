"""Cluster instruments by their hourly trading activity."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    avg,
    broadcast,
    col,
    count_if,
    lit,
    sqrt,
    transform,
    zip_with,
)

from candlemill.functions.dates import hour_of_day
from candlemill.operators.bars import filter_usable_bars
from candlemill.runtime import materialize

_HOURS = range(24)


def build_hourly_profiles(bars: DataFrame, min_bars: int = 50) -> DataFrame:
    """Compute each instrument's bar count, peak hour and ``profile`` (its share of bars in each of the 24 hours)."""
    hourly_counts = array(*(count_if(col("hour") == hour) for hour in _HOURS))
    return (
        filter_usable_bars(bars)
        .withColumn("hour", hour_of_day(col("bar_time")))
        .groupBy("isin")
        .agg(F.count("*").alias("bars"), hourly_counts.alias("counts"))
        .filter(col("bars") >= min_bars)
        .select(
            "isin",
            "bars",
            (array_position("counts", array_max("counts")) - 1)
            .cast("int")
            .alias("peak_hour"),
            transform("counts", lambda count: count / col("bars")).alias("profile"),
        )
    )


def cluster_profiles(
    profiles: DataFrame, num_segments: int = 4, num_runs: int = 3
) -> DataFrame:
    """Replace ``profile`` with a k-means ``segment`` and the distance to that segment's centroid.

    K-means can converge to a poor local optimum, so the best of ``num_runs`` seeded runs is used.
    """
    profiles = materialize(profiles).withColumn("features", array_to_vector("profile"))
    # MLlib needs at least two distinct points to fit.
    if profiles.select("profile").distinct().count() < 2:
        clustered_df = profiles.withColumn("segment", lit(0))
    else:
        k_means = KMeans(k=num_segments, maxIter=100, predictionCol="segment")
        models = [k_means.setSeed(seed).fit(profiles) for seed in range(num_runs)]
        clustered_df = min(
            models, key=lambda model: model.summary.trainingCost
        ).transform(profiles)

    mean_profile = array(*(avg(col("profile")[hour]) for hour in _HOURS))
    # Safe to broadcast: there is one centroid per segment, regardless of the number of instruments.
    centroids = broadcast(
        clustered_df.groupBy("segment").agg(mean_profile.alias("centre"))
    )
    squared_diffs = zip_with(
        "profile", "centre", lambda share, mean: (share - mean) * (share - mean)
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)).alias(
        "centre_distance"
    )
    return clustered_df.join(centroids, "segment").select(
        "isin", "bars", "peak_hour", "segment", distance
    )
