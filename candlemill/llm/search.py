"""Exact top-k maximum inner product search, pruned by vector norm and direction.

Implements LEMP (Teflioudi, Gemulla and Mykytiuk, 2015). Items are bucketed by norm. Searching the
bucket with the largest norms gives each query a lower bound on its top-k scores, which translates
to a cosine threshold for every other bucket. If the threshold exceeds 1, the bucket is skipped.
If it is high, items are pruned on the query's largest coordinates. If it is low, only norm-based
pruning is worthwhile. The remaining candidates are scored exactly.

Each task holds one tile (an item bucket and a query block), so neither side is broadcast or collected.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from candlemill.errors import ConfigError
from candlemill.llm.frames import Workspace, literal_array

_MAX_SCORE = (1 << 63) - 1
_NO_THRESHOLD = -_MAX_SCORE
# Pruning bounds are relaxed by a margin well above their floating-point error.
_TOLERANCE = 1e-6
_COORDINATE_COSINE, _FOCUS_COORDINATES = 0.85, 4
_QUERY_BATCH_SIZE = 128
_MAX_LENGTH_STEPS = 1024
_TILE_KEY = ("bucket", "block")


def quantize(vector: Column | str, scale: int = 1024) -> Column:
    """Quantize each component to ``floor(scale * x)``, or null if that is null, non-finite or beyond 2^62."""
    scaled = transform(vector, lambda component: component.cast("double") * scale)
    return transform(scaled, lambda value: when(F.abs(value) < 2.0**62, floor(value)))


def find_top_inner_products(
    queries: DataFrame,
    items: DataFrame,
    k: int = 10,
    bucket_size: int = 4096,
    block_size: int = 4096,
) -> DataFrame:
    """Return the top ``k`` items by inner product for each query, or all items if there are fewer.

    Both inputs need ``vec_id`` and an integer ``vector``. The result has ``query_id``, a 1-based
    ``rank``, ``vec_id`` and ``score``. Self-matches by id are excluded, and ties go to the smaller
    id. ``bucket_size`` and ``block_size`` bound task memory and do not affect the result.

    Rows with a null id, vector or component are dropped. Duplicate ids resolve to the smallest
    vector. Shorter vectors are zero-padded, and scores are clamped to the 64-bit range. Other
    columns are ignored. The result is empty if either input is empty.
    """
    if min(k, bucket_size, block_size) < 1:
        raise ConfigError("k, bucket_size and block_size must be at least 1")
    with Workspace(items.sparkSession) as workspace:
        numbered = workspace.numbered(
            _prepare_vectors(items), [desc("length"), "vec_id"]
        )
        items = numbered.withColumn("bucket", floor(col("number") / bucket_size))
        queries = workspace.store(_prepare_vectors(queries))
        num_blocks = queries.count() // block_size + 1
        queries = queries.withColumn(
            "block", pmod(xxhash64("vec_id"), num_blocks).cast("int")
        )

        seed_queries = queries.withColumns(
            {"bucket": lit(0).cast("long"), "floor": lit(_NO_THRESHOLD)}
        )
        all_blocks = explode(sequence(lit(0), lit(num_blocks - 1)))
        seeds = workspace.store(
            _search_tiles(
                seed_queries,
                items.filter(col("bucket") == 0).withColumn("block", all_blocks),
                k,
            )
        )
        threshold = when(count("*") == k, F.min("score")).alias("floor")
        thresholds = seeds.groupBy(col("query_id").alias("vec_id")).agg(threshold)
        bounded_queries = queries.join(thresholds, "vec_id", "left").withColumn(
            "floor", coalesce("floor", lit(_NO_THRESHOLD))
        )

        bucketed_queries = _assign_candidate_buckets(
            workspace.store(bounded_queries), items, bucket_size
        )
        tiles = workspace.store(bucketed_queries.select(*_TILE_KEY).distinct())
        matches = seeds.union(
            _search_tiles(bucketed_queries, items.join(tiles, "bucket"), k)
        )

        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return workspace.keep(
            matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
                col("rank") <= k
            )
        )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    norm = sqrt(
        aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    typed_df = df.select(
        col("vec_id").cast("long"),
        col("vector").cast("array<long>"),
        norm.alias("length"),
    )
    valid_df = typed_df.dropna(subset=["vec_id", "length"])
    return (
        valid_df.groupBy("vec_id")
        .agg(F.min(struct("vector", "length")).alias("least"))
        .select("vec_id", "least.*")
    )


def _assign_candidate_buckets(
    queries: DataFrame, items: DataFrame, bucket_size: int
) -> DataFrame:
    """Replicate each query for every bucket after the first whose norms could meet its score threshold."""
    num_buckets = -(-items.count() // bucket_size)
    step = num_buckets // _MAX_LENGTH_STEPS + 1
    max_norms = (
        items.filter(col("number") % (step * bucket_size) == 0)
        .select("length")
        .toArrow()["length"]
    )
    norm_bounds = literal_array(max_norms.to_numpy() * (1 + _TOLERANCE), "double")
    num_steps = F.size(
        F.filter(norm_bounds, lambda norm: norm * col("length") >= col("floor"))
    ).cast("long")
    end = least(num_steps * step, lit(num_buckets))
    return queries.withColumn(
        "bucket", explode(when(end > 1, sequence(lit(1), end - 1)))
    )


def _search_tiles(queries: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` items per query and tile that meet the query's score threshold."""
    cogrouped = queries.groupBy(*_TILE_KEY).cogroup(items.groupBy(*_TILE_KEY))
    return cogrouped.applyInArrow(
        partial(_search_tile, k), "query_id long, vec_id long, score long"
    )


def _search_tile(k: int, queries: pa.Table, items: pa.Table) -> pa.Table:
    results = [np.zeros((3, 0), np.int64)]
    if queries.num_rows and items.num_rows:
        items = items.sort_by([("length", "descending")])
        query_ids, thresholds, item_ids = (
            c.to_numpy() for c in (queries["vec_id"], queries["floor"], items["vec_id"])
        )
        for query, candidates, scores in _score_candidates(queries, items):
            eligible = np.flatnonzero(
                (scores >= thresholds[query])
                & (item_ids[candidates] != query_ids[query])
            )
            if len(eligible) > k:
                eligible = eligible[
                    scores[eligible] >= np.partition(scores[eligible], -k)[-k]
                ]
            ids = item_ids[candidates][eligible]
            scores = scores[eligible]
            top_k = np.lexsort((ids, -scores))[:k]
            results.append(
                np.stack(
                    [np.full(len(top_k), query_ids[query]), ids[top_k], scores[top_k]]
                )
            )
    return pa.table(
        list(np.concatenate(results, axis=1)), names=["query_id", "vec_id", "score"]
    )


def _score_candidates(
    queries: pa.Table, items: pa.Table
) -> Iterator[tuple[int, slice | np.ndarray, np.ndarray]]:
    """Prune a bucket sorted by descending norm, and yield each query's index, candidates and scores."""
    query_vectors, item_vectors = _to_matrices(queries["vector"], items["vector"])
    query_norms = queries["length"].to_numpy()
    item_norms = items["length"].to_numpy()
    # Nonzero integer vectors have a norm of at least 1, so the clamp only prevents division by zero.
    required_norms = (
        queries["floor"].to_numpy() / np.maximum(query_norms, 1) * (1 - _TOLERANCE)
    )
    min_cosines = required_norms / max(item_norms[0], 1)
    candidate_counts = np.searchsorted(-item_norms, -required_norms, "right")

    norm_queries = np.flatnonzero(min_cosines < _COORDINATE_COSINE)
    norm_queries = norm_queries[np.argsort(candidate_counts[norm_queries])]
    exact_dtype = _select_exact_dtype(query_norms.max() * item_norms[0])
    query_factors = query_vectors.astype(exact_dtype)
    item_factors = item_vectors.astype(exact_dtype)
    for start in range(0, len(norm_queries), _QUERY_BATCH_SIZE):
        batch = norm_queries[start : start + _QUERY_BATCH_SIZE]
        products = _to_int64_scores(
            query_factors[batch] @ item_factors[: candidate_counts[batch[-1]]].T
        )
        for query, scores in zip(batch, products, strict=True):
            yield query, slice(candidate_counts[query]), scores[
                : candidate_counts[query]
            ]

    coordinate_queries = np.flatnonzero(
        (min_cosines >= _COORDINATE_COSINE) & (min_cosines <= 1)
    )
    if len(coordinate_queries):
        item_angles = _compute_axis_angles(item_vectors, item_norms).T.copy()
        query_angles = _compute_axis_angles(query_vectors, query_norms)
        for query in coordinate_queries:
            # Triangle inequality: two vectors' angles to any axis differ by at most the angle between them.
            candidates = np.arange(candidate_counts[query])
            max_angle = np.arccos(min_cosines[query]) + _TOLERANCE
            for axis in np.argsort(-np.abs(query_vectors[query]))[:_FOCUS_COORDINATES]:
                candidates = candidates[
                    np.abs(item_angles[axis, candidates] - query_angles[query, axis])
                    <= max_angle
                ]
            yield query, candidates, _to_int64_scores(
                item_factors[candidates] @ query_factors[query]
            )


def _select_exact_dtype(max_product: float) -> type:
    """Return the fastest dtype that holds every partial sum without rounding or overflow."""
    return (
        np.float64
        if max_product < 2**52
        else np.int64 if max_product < 2**62 else object
    )


def _to_int64_scores(products: np.ndarray) -> np.ndarray:
    return (
        products.clip(-_MAX_SCORE, _MAX_SCORE) if products.dtype == object else products
    ).astype(np.int64)


def _compute_axis_angles(vectors: np.ndarray, norms: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(vectors / np.maximum(norms, 1)[:, None], -1, 1))


def _to_matrices(*columns: pa.ChunkedArray) -> Iterator[np.ndarray]:
    """Convert vector columns to matrices, zero-padded to the same width."""
    list_arrays = [column.combine_chunks() for column in columns]
    sizes = [vectors.value_lengths().to_numpy() for vectors in list_arrays]
    axes = np.arange(max(size.max() for size in sizes))
    for vectors, size in zip(list_arrays, sizes, strict=True):
        matrix = np.zeros((len(size), len(axes)), np.int64)
        matrix[axes < size[:, None]] = vectors.flatten().to_numpy()
        yield matrix
