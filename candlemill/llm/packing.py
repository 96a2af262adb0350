"""Plan and build training batches using length buckets that minimize padding."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    col,
    collect_list,
    concat,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from candlemill.errors import ConfigError
from candlemill.llm.arrays import sizes_to_offsets
from candlemill.llm.frames import Workspace, literal_array

_SEQUENCE_COLUMNS = ("doc_id", "token_start", "n_tokens")


def find_optimal_bucket_bounds(
    lengths: np.ndarray, counts: np.ndarray, buckets: int
) -> list[int]:
    """Return the upper bounds of at most ``buckets`` buckets that minimize padding for a length histogram.

    ``lengths`` must be sorted ascending. Uses dynamic programming: ``cost[b, j]`` is the minimum padded
    size of the ``j`` shortest lengths in ``b`` buckets. Ties are broken by choosing the lowest bounds.
    """
    buckets = min(buckets, len(lengths))
    cumulative_counts = sizes_to_offsets(counts)
    cost = np.full((buckets + 1, len(lengths) + 1), np.iinfo(np.int64).max // 2)
    cost[0, 0] = 0
    last_bucket_start = np.zeros(cost.shape, np.int64)
    for end, length in enumerate(lengths, 1):
        split_costs = cost[:-1, :end] + length * (
            cumulative_counts[end] - cumulative_counts[:end]
        )
        cost[1:, end], last_bucket_start[1:, end] = split_costs.min(
            axis=1
        ), split_costs.argmin(axis=1)

    bounds, end = [], len(lengths)
    for n_buckets in range(buckets, 0, -1):
        bounds.append(int(lengths[end - 1]))
        end = last_bucket_start[n_buckets, end]
    return bounds[::-1]


def plan_batches(
    docs: DataFrame,
    max_length: int = 4096,
    token_budget: int = 65_536,
    buckets: int = 16,
    seed: int = 0,
) -> DataFrame:
    """Assign all tokens in ``docs`` (``doc_id``, ``n_tokens``) to batches of at most ``token_budget`` tokens.

    Documents are split into sequences of up to ``max_length`` tokens, which also limits the size of
    the histogram collected to the driver. Returns one row per sequence with ``doc_id``,
    ``token_start``, ``n_tokens``, ``bucket``, ``padded_length``, ``batch_id`` and ``slot`` (its index
    in the batch). Only the last batch of each bucket may be partial. Sequences are shuffled within
    each bucket using ``seed``.

    A document with a null or non-positive token count yields one row with zero tokens and no batch.
    Null and duplicate ids get no special handling. Other columns are ignored. Empty input returns an
    empty DataFrame.
    """
    _validate_sizes(max_length, token_budget, buckets)
    sequences = _split_into_sequences(docs.select("doc_id", "n_tokens"), max_length)
    with Workspace(docs.sparkSession) as workspace:
        return workspace.keep(
            _assign_batch_slots(workspace, sequences, token_budget, buckets, seed)
        )


def build_padded_batches(
    docs: DataFrame,
    pad_id: int = 0,
    max_length: int = 4096,
    token_budget: int = 65_536,
    buckets: int = 16,
    seed: int = 0,
) -> DataFrame:
    """Build padded batches from ``docs`` (``doc_id``, ``token_ids``), laid out as in ``plan_batches``.

    Returns one row per batch with ``batch_id``, ``bucket``, ``padded_length`` and the arrays
    ``doc_ids``, ``token_starts``, ``lengths`` and ``token_ids``, ordered by slot. ``token_ids`` is a
    matrix of at most ``token_budget`` elements whose rows are right-padded with ``pad_id``.

    Null and empty token arrays are skipped; null tokens keep their position. Null and duplicate ids
    get no special handling. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    _validate_sizes(max_length, token_budget, buckets)
    docs_with_counts = docs.select(
        "doc_id", array_size("token_ids").alias("n_tokens"), "token_ids"
    )
    sequence_tokens = F.slice(
        "token_ids", col("token_start").cast("int") + 1, col("n_tokens")
    )
    sequences = _split_into_sequences(docs_with_counts, max_length).withColumn(
        "token_ids", sequence_tokens
    )

    padded = concat(
        "token_ids", array_repeat(lit(pad_id), col("padded_length") - col("n_tokens"))
    )
    slots = sort_array(
        collect_list(struct("slot", *_SEQUENCE_COLUMNS, padded.alias("token_ids")))
    ).alias("slots")
    array_fields = {
        "doc_ids": "doc_id",
        "token_starts": "token_start",
        "lengths": "n_tokens",
        "token_ids": "token_ids",
    }
    with Workspace(docs.sparkSession) as workspace:
        assigned = _assign_batch_slots(
            workspace,
            sequences.filter(col("n_tokens") > 0),
            token_budget,
            buckets,
            seed,
        )
        batches = assigned.groupBy("batch_id", "bucket", "padded_length").agg(slots)
        batch_arrays = batches.withColumns(
            {name: col("slots")[field] for name, field in array_fields.items()}
        )
        return workspace.keep(batch_arrays.drop("slots"))


def _validate_sizes(max_length: int, token_budget: int, buckets: int) -> None:
    if not 1 <= max_length <= token_budget or buckets < 1:
        raise ConfigError(
            "max_length must lie between 1 and token_budget, and buckets must be at least 1"
        )


def _split_into_sequences(docs: DataFrame, max_length: int) -> DataFrame:
    """Explode each document into one row per sequence, with its ``token_start`` and ``n_tokens``."""
    total_tokens = greatest(col("n_tokens").cast("long"), lit(0))
    starts = explode(
        sequence(lit(0), greatest(total_tokens - 1, lit(0)), lit(max_length))
    )
    length = least(total_tokens - col("token_start"), lit(max_length)).cast("int")
    sequences = docs.withColumn("token_start", starts).withColumn("n_tokens", length)
    return sequences.select(
        *_SEQUENCE_COLUMNS, *sequences.drop(*_SEQUENCE_COLUMNS).columns
    )


def _assign_batch_slots(
    workspace: Workspace,
    sequences: DataFrame,
    token_budget: int,
    buckets: int,
    seed: int,
) -> DataFrame:
    """Add ``bucket``, ``padded_length``, ``batch_id`` and ``slot`` columns, all null for empty sequences."""
    sequences = workspace.store(sequences)
    length = col("n_tokens")
    non_empty = sequences.filter(length > 0)
    histogram = non_empty.groupBy("n_tokens").count().toArrow().sort_by("n_tokens")
    lengths, counts = (
        column.to_numpy().astype(np.int64) for column in histogram.columns
    )
    bounds = np.array(find_optimal_bucket_bounds(lengths, counts, buckets), np.int64)
    batch_sizes = token_budget // bounds
    bucket_counts = np.bincount(np.searchsorted(bounds, lengths), counts).astype(
        np.int64
    )
    batch_offsets = sizes_to_offsets(-(-bucket_counts // batch_sizes))

    bucket_by_length = literal_array(
        np.searchsorted(bounds, np.arange(lengths.max(initial=0) + 1)), "int"
    )
    # The storage location only breaks ties between identical rows, so any number of them can be spread across tasks.
    location_hash = xxhash64("_metadata.file_name", "_metadata.row_index")
    bucketed = non_empty.withColumns(
        {"bucket": bucket_by_length[length], "address": location_hash}
    )
    sort_keys = [
        xxhash64(lit(seed), "doc_id", "token_start"),
        *_SEQUENCE_COLUMNS,
        xxhash64(*sequences.columns),
        "address",
    ]
    numbered = workspace.numbered(bucketed, sort_keys, "bucket")
    bucket = col("bucket")
    row_number = col("number")
    batch_size = literal_array(batch_sizes)[bucket]
    assigned = numbered.select(
        *sequences.columns,
        "bucket",
        literal_array(bounds, "int")[bucket].alias("padded_length"),
        (literal_array(batch_offsets)[bucket] + floor(row_number / batch_size)).alias(
            "batch_id"
        ),
        (row_number % batch_size).cast("int").alias("slot"),
    )
    return assigned.unionByName(sequences.filter(length == 0), allowMissingColumns=True)
