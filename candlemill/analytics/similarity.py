"""Correlation, clustering and similarity search on instruments' daily returns."""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    lit,
    posexplode,
    size,
)

from candlemill.operators.components import with_component
from candlemill.operators.histories import (
    to_matrix_by_date,
    flatten_histories,
    build_return_histories,
    normalize_rows,
)
from candlemill.operators.pairs import BLOCK_SIZE, find_matching_pairs
from candlemill.operators.skew import join_group_aggregates
from candlemill.runtime import materialize

_PAIR_BATCH_SIZE = 1024


def find_correlated_pairs(
    bars: DataFrame,
    min_correlation: float = 0.8,
    min_days: int = 40,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find the exact set of pairs whose plausible returns are highly correlated over their common days.

    Common days differ per pair, so no index can prune candidates and the cost is quadratic in the
    number of instruments. Use ``find_similar_pairs`` for an approximate search that avoids this.
    """
    return _correlate_histories(
        materialize(build_return_histories(bars)), min_correlation, min_days, block_size
    )


def correlation_clusters(
    bars: DataFrame, min_correlation: float = 0.8, min_days: int = 40
) -> DataFrame:
    """Assign each instrument to its connected component in the graph of correlated pairs."""
    histories = materialize(build_return_histories(bars))
    edges = materialize(
        _correlate_histories(histories, min_correlation, min_days, BLOCK_SIZE).select(
            "isin_a", "isin_b"
        )
    )
    members = with_component(histories.select("isin"), "isin", edges, "cluster_id")
    cluster_sizes = members.groupBy("cluster_id").agg(count("*").alias("cluster_size"))
    degrees = (
        edges.select(explode(array("isin_a", "isin_b")).alias("isin"))
        .groupBy("isin")
        .count()
    )
    return (
        join_group_aggregates(
            members, cluster_sizes, ["cluster_id"], size="cluster_size"
        )
        .join(degrees, "isin", "left")
        .select(
            "isin",
            "cluster_id",
            "cluster_size",
            coalesce("count", lit(0)).alias("direct_links"),
        )
    )


@dataclass(frozen=True)
class HyperplaneHashing:
    """Random-hyperplane LSH (Charikar, 2002): ``tables`` hash codes of ``bits`` sign bits each."""

    bits: int
    tables: int
    seed: int = 0

    @classmethod
    def sized_for(
        cls,
        num_instruments: int,
        min_similarity: float,
        bucket_size: int,
        miss_rate: float,
    ) -> "HyperplaneHashing":
        """Choose enough bits for buckets of about ``bucket_size`` and enough tables to meet ``miss_rate``."""
        bits = max(2, math.ceil(math.log2(max(1, num_instruments / bucket_size))))
        collision_prob = (1 - math.acos(min_similarity) / math.pi) ** bits
        return cls(
            bits,
            (
                math.ceil(math.log(miss_rate, 1 - collision_prob))
                if collision_prob < 1
                else 1
            ),
        )

    def codes(self, dates: pa.ListArray, values: pa.ListArray) -> np.ndarray:
        """Return a hash code per series and table. Weights are seeded by date, so all tasks hash consistently."""
        calendar = np.unique(flatten_histories(dates))
        day_numbers = calendar.astype(np.int64).astype(np.uint32)
        planes = [
            np.random.default_rng([self.seed, day]).normal(size=self.tables * self.bits)
            for day in day_numbers
        ]
        signs = (
            np.nan_to_num(to_matrix_by_date(dates, values, calendar)) @ np.array(planes)
            > 0
        )
        return signs.reshape(-1, self.tables, self.bits) @ (1 << np.arange(self.bits))


def find_similar_pairs(
    bars: DataFrame,
    min_similarity: float = 0.8,
    min_days: int = 40,
    bucket_size: int = 2048,
    miss_rate: float = 0.005,
) -> DataFrame:
    """Find nearly all pairs whose plausible returns have high cosine similarity, treating missing days as 0.

    Only instruments that share an LSH bucket are compared. Similarities are exact, with no false positives.
    A pair at the threshold is missed with probability ``miss_rate``, and more similar pairs less often.
    """
    histories = materialize(
        build_return_histories(bars).filter(size("daily_return") >= min_days)
    )
    lsh = HyperplaneHashing.sized_for(
        histories.count(), min_similarity, bucket_size, miss_rate
    )

    @arrow_udf("array<bigint>")
    def compute_hash_codes(dates: pa.Array, values: pa.Array) -> pa.Array:
        return pa.array(list(lsh.codes(dates, values)))

    hashed = materialize(
        histories.withColumn("codes", compute_hash_codes("trade_date", "daily_return"))
    )
    bucketed = hashed.select("*", posexplode("codes").alias("table_no", "code"))
    comparator_factory = partial(_CosineComparator, min_similarity=min_similarity)
    pairs = find_matching_pairs(
        bucketed,
        "daily_return",
        comparator_factory,
        "similarity double",
        ["table_no", "code"],
    )
    return pairs.groupBy("isin_a", "isin_b").agg(
        F.max("similarity").alias("similarity")
    )


def _correlate_histories(
    histories: DataFrame, min_correlation: float, min_days: int, block_size: int
) -> DataFrame:
    returns = col("daily_return")
    eligible = histories.filter(
        (size(returns) >= min_days) & (array_min(returns) < array_max(returns))
    )
    comparator_factory = partial(
        _PearsonComparator, min_correlation=min_correlation, min_days=min_days
    )
    measures_schema = "common_days bigint, correlation double"
    return find_matching_pairs(
        eligible,
        "daily_return",
        comparator_factory,
        measures_schema,
        block_size=block_size,
    )


class _CosineComparator:
    def __init__(self, returns: np.ndarray, min_similarity: float) -> None:
        self._units = normalize_rows(returns)
        self._min_similarity = min_similarity

    def matches(
        self, left_indices: np.ndarray, right_indices: np.ndarray
    ) -> list[np.ndarray]:
        similarity = self._units[left_indices] @ self._units[right_indices].T
        left, right = np.nonzero(similarity >= self._min_similarity)
        return [left_indices[left], right_indices[right], similarity[left, right]]


class _PearsonComparator:
    """Prefilter pairs in single precision with a relaxed threshold, then recompute candidates in full precision."""

    def __init__(
        self, returns: np.ndarray, min_correlation: float, min_days: int
    ) -> None:
        self._returns = returns
        self._present = np.isfinite(returns).astype(np.float32)
        self._scaled = normalize_rows(
            returns - np.nanmean(returns, axis=1, keepdims=True)
        ).astype(np.float32)
        self._min_correlation = min_correlation
        self._min_days = min_days

    def matches(
        self, left_indices: np.ndarray, right_indices: np.ndarray
    ) -> list[np.ndarray]:
        left, right, common_days = self._screen(left_indices, right_indices)
        correlation = np.empty(len(left))
        for start in range(0, len(left), _PAIR_BATCH_SIZE):
            batch = slice(start, start + _PAIR_BATCH_SIZE)
            correlation[batch] = _compute_row_correlations(
                self._returns[left[batch]], self._returns[right[batch]]
            )
        return [
            column[correlation >= self._min_correlation]
            for column in (left, right, common_days, correlation)
        ]

    def _screen(
        self, left_indices: np.ndarray, right_indices: np.ndarray
    ) -> list[np.ndarray]:
        x = self._scaled[left_indices]
        y = self._scaled[right_indices].T
        mask_x = self._present[left_indices]
        mask_y = self._present[right_indices].T
        common_days = mask_x @ mask_y
        sum_x = x @ mask_y
        sum_y = mask_x @ y
        mean_x, mean_y = (
            total / np.maximum(common_days, 1) for total in (sum_x, sum_y)
        )
        comoment = x @ y - sum_x * mean_y
        sum_squares_product = (x**2 @ mask_y - sum_x * mean_x) * (
            mask_x @ y**2 - sum_y * mean_y
        )
        # A sum's rounding error is at most its length times epsilon; its square root can be off by the root of that.
        tolerance = 2 * math.sqrt(x.shape[1] * np.finfo(np.float32).eps)
        min_comoment = (
            self._min_correlation * np.sqrt(np.maximum(sum_squares_product, 0))
            - tolerance
        )
        left, right = np.nonzero(
            (common_days >= self._min_days) & (comoment >= min_comoment)
        )
        return [
            left_indices[left],
            right_indices[right],
            common_days[left, right].astype(np.int64),
        ]


def _compute_row_correlations(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Compute the row-wise Pearson correlation of ``x`` and ``y``; NaN where either row is constant."""
    common_mask = np.isfinite(x) & np.isfinite(y)

    def center_rows(values: np.ndarray) -> np.ndarray:
        # Subtract the row minimum first so that a constant row becomes exactly zero.
        shifted = values - values.min(
            axis=1, where=common_mask, initial=np.inf, keepdims=True
        )
        return np.where(
            common_mask,
            shifted - shifted.mean(axis=1, where=common_mask, keepdims=True),
            0,
        )

    x, y = center_rows(x), center_rows(y)
    norm_product = np.sqrt(np.vecdot(x, x) * np.vecdot(y, y))
    return np.vecdot(x, y) / np.where(norm_product > 0, norm_product, np.nan)
