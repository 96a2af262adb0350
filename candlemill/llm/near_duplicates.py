"""Group near-duplicate documents using bottom-k MinHash sketches, without enumerating all pairs in a group.

1. Hash each text's shingles with a single hash function; the k smallest hashes form its sketch.
   Texts with identical shingle sets are deduplicated to one representative.
2. Build an inverted index from hash values to sketches. Two sketches that pass step 4 share enough
   hashes that each can omit its most frequent ones (prefix filtering), which keeps boilerplate out
   of the index.
3. Select the most typical member of each posting list as its leader. Lists with the same leader
   form a candidate group, whose members are compared with the leader first. Members that remain
   unconnected, and are not pruned by an exact upper bound, are then compared with the rest of their
   group in tiles of bounded size. Posting lists and candidate groups are never truncated.
4. For each candidate pair, estimate the similarity from the union of the two sketches. Pairs that
   pass the estimate are verified against the full shingle sets.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    log,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from candlemill.errors import ConfigError
from candlemill.llm.arrays import (
    TokenizedTexts,
    expand_ranges,
    hash_ngrams,
    to_list_array,
    sizes_to_offsets,
    sorted_unique,
    to_utf8_buffers,
)
from candlemill.llm.frames import (
    Workspace,
    make_arrow_udf,
    prefilter_by_keys,
    with_struct_fields,
)
from candlemill.operators.components import with_component
from candlemill.operators.relational import sort_aggregate, select_columns

_SHINGLES_PER_BLOCK = 500_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    ``miss_rate`` is the false negative rate of the sketch filter for a pair exactly at ``threshold``.
    It drops sharply above the threshold, and is zero for sets that fit entirely in their sketches.
    ``block_size`` limits memory usage per tile and does not affect the result.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    sketch_size: int = 128
    miss_rate: float = 1e-6
    block_size: int = 512

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.miss_rate < 1):
            raise ConfigError("threshold and miss_rate must lie between 0 and 1")
        if min(self.shingle_words, self.sketch_size, self.block_size) < 1:
            raise ConfigError(
                "shingle_words, sketch_size and block_size must be at least 1"
            )

    @cached_property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)

    def is_reached(self, numerator, denominator):
        """Check ``numerator / denominator >= threshold`` using integer arithmetic. Accepts columns or arrays."""
        return (
            numerator * self.exact_threshold.denominator
            >= denominator * self.exact_threshold.numerator
        )

    def least_estimate(self) -> float:
        """Return the minimum similarity estimate a pair needs to pass, computed as a binomial quantile."""
        n, p = self.sketch_size, self.exact_threshold
        probabilities = (
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return min(
            sum(cdf <= self.miss_rate for cdf in accumulate(probabilities)) / n,
            self.threshold,
        )


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Link documents whose shingle sets meet the Jaccard threshold and label the connected components.

    A shingle is an ASCII-lowercased word n-gram; a text with fewer than n words is a single shingle.
    For each input row, the result has ``doc_id``, ``n_shingles``, ``component_id`` (the minimum ID in
    its group) and ``kept`` (whether the row has that ID). Other input columns are ignored.

    Null or blank texts have no shingles and never match. Rows with the same ID are treated as one
    document, which can match through any of its texts. Rows with a null ID belong to no group and
    are kept. Empty input produces an empty result.
    """
    texts = docs.select(
        col("doc_id").cast("long"), xxhash64("text").alias("text_hash"), "text"
    )
    sketch_udf = make_arrow_udf(
        lambda batch: _sketches(batch, similarity),
        "n_shingles long, digest binary, sketch array<long>",
    )
    with Workspace(docs.sparkSession) as workspace:
        sketches = workspace.store(
            with_struct_fields(texts, sketch_udf("text")).drop("text")
        )
        valid_sketches = sketches.filter(
            col("doc_id").isNotNull() & (col("n_shingles") > 0)
        )
        representative = min_by(struct("*"), "doc_id").alias("first")
        set_no = monotonically_increasing_id().alias("set_no")
        sets = workspace.store(
            valid_sketches.groupBy("digest")
            .agg(representative)
            .select("first.*", set_no)
        )
        representatives = sets.select("digest", col("doc_id").alias("first"))
        duplicate_edges = valid_sketches.join(representatives, "digest").select(
            "first", "doc_id"
        )

        candidates = workspace.store(
            _build_candidate_groups(workspace, sets, similarity).join(
                sets.drop("digest", "sketch"), "set_no"
            )
        )
        edges = _find_edges_within_groups(
            workspace,
            candidates,
            _materialize_shingle_sets(workspace, texts, candidates, similarity),
            similarity,
        )
        shingle_counts = workspace.keep(sketches.select("doc_id", "n_shingles"))
        groups = with_component(
            shingle_counts, "doc_id", edges.union(duplicate_edges), "component_id"
        )
    return groups.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``find_near_duplicate_groups`` marks as kept, preserving all input columns."""
    duplicate_ids = (
        find_near_duplicate_groups(docs, similarity)
        .filter(~col("kept"))
        .select("doc_id")
    )
    return select_columns(docs.join(duplicate_ids, "doc_id", "left_anti"), docs.columns)


def _build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order."""
    tokens = TokenizedTexts(pc.ascii_lower(texts))
    token_hashes = tokens.hashes()
    shingles = hash_ngrams(token_hashes, shingle_words).view(np.int64)
    return [
        (
            sorted_unique(shingles[start : end - shingle_words + 1])
            if end - start >= shingle_words
            else hash_ngrams(token_hashes[start:end], max(end - start, 1)).view(
                np.int64
            )
        )
        for start, end in pairwise(tokens.offsets.tolist())
    ]


def _pack_shingle_sets(texts: pa.Array, shingle_words: int) -> list[bytes]:
    """Serialize each text's shingle set as a single binary value.

    Spark and Parquet would process an array element by element, using several times as much memory.
    """
    return [hashes.tobytes() for hashes in _build_shingle_sets(texts, shingle_words)]


def _unpack_shingle_sets(sets: pa.Array) -> pa.ListArray:
    data, offsets = to_utf8_buffers(sets)
    hashes = data.view(np.int64)
    return pa.ListArray.from_arrays(offsets // hashes.itemsize, hashes)


def _sketches(texts: pa.Array, similarity: SimilarityConfig) -> pa.StructArray:
    sets = _build_shingle_sets(texts, similarity.shingle_words)
    sketches = to_list_array([hashes[: similarity.sketch_size] for hashes in sets])
    columns = [pa.array(map(len, sets)), pa.array(map(xxh3_128_digest, sets)), sketches]
    return pa.StructArray.from_arrays(columns, ["n_shingles", "digest", "sketch"])


def _build_candidate_groups(
    workspace: Workspace, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``(leader, set_no)`` rows such that any two sets that pass the sketch filter share a leader."""
    postings = sets.select(
        "set_no", F.size("sketch").alias("size"), explode("sketch").alias("value")
    )
    hash_counts = workspace.store(
        postings.groupBy("value").count().filter(col("count") > 1)
    )

    frequency_window = Window.partitionBy("set_no").orderBy(desc("count"), "value")
    unbounded_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = postings.join(hash_counts, "value").withColumns(
        {
            "place": row_number().over(frequency_window),
            "typicality": F.sum(log("count")).over(unbounded_window) / col("size"),
        }
    )
    # Prefix filter: if two sketches share n hashes, the rarest ranks after at least n - 1 others in both.
    filtered = ranked.filter(col("place") >= similarity.least_estimate() * col("size"))
    index_entries = workspace.store(filtered.select("value", "typicality", "set_no"))

    leader = F.max(struct("typicality", "set_no"))["set_no"].alias("leader")
    leaders = sort_aggregate(
        index_entries, ["value"], leader, count("*").alias("members")
    )
    return (
        index_entries.join(leaders.filter(col("members") > 1), "value")
        .select("leader", "set_no")
        .distinct()
    )


def _materialize_shingle_sets(
    workspace: Workspace,
    texts: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    candidate_keys = candidates.select("doc_id", "text_hash", "set_no").distinct()
    shingles_udf = make_arrow_udf(
        lambda batch: _pack_shingle_sets(batch, similarity.shingle_words), "binary"
    )
    candidate_texts = (
        prefilter_by_keys(texts, candidates, "doc_id")
        .join(candidate_keys, ["doc_id", "text_hash"])
        .dropDuplicates(["set_no"])
    )
    # Use a sort-merge join: near-duplicates compress so well that their stored size does not indicate
    # whether they are safe to broadcast.
    return workspace.store(
        candidate_texts.select("set_no", shingles_udf("text").alias("shingles"))
    ).hint("merge")


def _find_edges_within_groups(
    workspace: Workspace,
    candidates: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return enough verified edges to produce the same components as comparing all pairs in each group."""
    is_leader = col("set_no") == col("leader")
    first_pass = candidates.withColumns({"probes": is_leader, "label": col("doc_id")})
    leader_edges = workspace.store(_compare(first_pass, sets, similarity))

    # Documents with the same highest-degree leader do not need to be compared with each other.
    degrees = sort_aggregate(leader_edges, ["probe"], count("*").alias("degree"))
    endpoints = leader_edges.join(degrees, "probe").withColumn(
        "doc_id", explode(array("probe", "partner"))
    )
    labels = endpoints.groupBy("doc_id").agg(
        F.max(struct("degree", "probe"))["probe"].alias("label")
    )
    labelled = workspace.store(
        candidates.join(labels, "doc_id", "left").withColumn(
            "label", coalesce("label", "doc_id")
        )
    )
    leader_labels = labelled.filter(is_leader).select(
        "leader", col("label").alias("centre")
    )
    # Materialize because Spark cannot split a skewed group in a join whose partitioning the next join reuses.
    second_pass = workspace.store(
        labelled.join(leader_labels, "leader").withColumn(
            "probes", col("label") != col("centre")
        )
    )
    return leader_edges.union(
        workspace.store(
            _compare(
                *_prune_candidates(workspace, second_pass, sets, similarity), similarity
            )
        )
    )


def _prune_candidates(
    workspace: Workspace,
    members: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
) -> tuple[DataFrame, DataFrame]:
    """Return the members of unresolved groups that could match a different label, and their shingle sets.

    A member's overlap is bounded by the number of its shingles that also occur under other labels.
    Counting these takes linear time and avoids pairwise comparisons of texts that only share a passage.
    """
    size = col("n_shingles")
    max_overlap = col("count")
    group_stats = sort_aggregate(
        members,
        ["leader"],
        bool_or("probes").alias("is_open"),
        F.min(size).alias("least"),
    )
    members = workspace.store(members.join(group_stats.filter("is_open"), "leader"))
    sets = workspace.store(prefilter_by_keys(sets, members, "set_no")).hint("merge")

    shingle_hash = explode(
        make_arrow_udf(_unpack_shingle_sets, "array<long>")("shingles")
    )
    occurrences = members.join(sets, "set_no").select(
        "leader", "set_no", "label", shingle_hash.alias("value")
    )
    shingle_flags = occurrences.groupBy("leader", "value").agg(
        (F.min("label") < F.max("label")).alias("is_bridge")
    )
    cross_label_shingles = occurrences.join(
        workspace.store(shingle_flags.filter("is_bridge")),
        ["leader", "value"],
        "left_semi",
    )
    overlap_counts = members.join(
        cross_label_shingles.groupBy("leader", "set_no").count(), ["leader", "set_no"]
    )
    min_union = size + greatest(col("least") - max_overlap, lit(0))
    return (
        workspace.store(
            overlap_counts.filter(similarity.is_reached(max_overlap, min_union))
        ),
        sets,
    )


def _compare(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare each member flagged by ``probes`` with all members of its group that have a different ``label``."""
    is_probe, block = col("probes"), col("block")
    block_fraction = greatest(
        lit(1 / similarity.block_size), col("n_shingles") / _SHINGLES_PER_BLOCK
    )
    block_counts = sort_aggregate(
        members,
        ["leader"],
        ceil(F.sum(when(is_probe, block_fraction).otherwise(0).cast("decimal(18, 9)")))
        .cast("int")
        .alias("probing"),
        ceil(F.sum(when(~is_probe, block_fraction).otherwise(0).cast("decimal(18, 9)")))
        .cast("int")
        .alias("waiting"),
    )
    n_probe_blocks = col("probing")
    n_non_probe_blocks = col("waiting")
    salt = xxhash64("set_no")
    blocks = members.join(block_counts.filter(n_probe_blocks > 0), "leader").withColumn(
        "block",
        when(is_probe, pmod(salt, n_probe_blocks)).otherwise(
            n_probe_blocks + pmod(salt, n_non_probe_blocks)
        ),
    )
    other_block = explode(
        sequence(
            lit(0),
            when(is_probe, n_probe_blocks + n_non_probe_blocks).otherwise(
                n_probe_blocks
            )
            - 1,
        )
    )
    replicated = blocks.join(sets, "set_no").withColumn("other", other_block)
    tile_keys = least(block, "other").alias("low"), greatest(block, "other").alias(
        "high"
    )
    tiles = replicated.select(
        "leader", *tile_keys, "block", "doc_id", "label", "shingles"
    )
    min_estimate = similarity.least_estimate()
    return tiles.groupBy("leader", "low", "high").applyInArrow(
        lambda tile: _Tile(tile, similarity, min_estimate).links(),
        "probe long, partner long",
    )


class _Tile:
    """A pair of blocks from a candidate group, with hashes encoded as dense ranks to index a lookup table."""

    def __init__(
        self, rows: pa.Table, similarity: SimilarityConfig, min_estimate: float
    ) -> None:
        self._rows = rows
        self._reaches_threshold = similarity.is_reached
        self._least_estimate = min_estimate
        sets = _unpack_shingle_sets(rows["shingles"].combine_chunks())
        self._sizes = sets.value_lengths().to_numpy().astype(np.int64)
        self._offsets = sizes_to_offsets(self._sizes)
        unique_hashes, self._values = np.unique(
            sets.flatten().to_numpy(), return_inverse=True
        )
        self._in_probe = np.zeros(len(unique_hashes) + 1, bool)

        positions = np.arange(similarity.sketch_size)
        sketch_values = self._values.take(
            self._offsets[:-1, None] + positions, mode="clip"
        )
        self._sketches = np.where(
            positions < self._sizes[:, None], sketch_values, len(unique_hashes)
        )
        self._known_through = np.where(
            self._sizes > len(positions), self._sketches[:, -1], len(unique_hashes) - 1
        )

    def links(self) -> pa.Table:
        """Return a spanning forest of the verified pairs between the two blocks."""
        doc_ids, blocks, low, high = (
            self._rows[name].to_numpy() for name in ("doc_id", "block", "low", "high")
        )
        labels = self._rows["label"].to_numpy().copy()
        candidates = np.flatnonzero(blocks == high)
        probe_ids, partner_ids = [], []
        for probe in np.flatnonzero(blocks == low):
            is_new_pair = (candidates > probe) | (blocks[candidates] != blocks[probe])
            matches = self._similar(
                probe, candidates[is_new_pair & (labels[candidates] != labels[probe])]
            )
            if len(matches):
                matched_labels, first_indices = np.unique(
                    labels[matches], return_index=True
                )
                labels[np.isin(labels, matched_labels)] = labels[probe]
                probe_ids += [doc_ids[probe]] * len(first_indices)
                partner_ids += doc_ids[matches[first_indices]].tolist()
        return pa.table(
            {
                "probe": pa.array(probe_ids, pa.int64()),
                "partner": pa.array(partner_ids, pa.int64()),
            }
        )

    def _similar(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        probe_size = self._sizes[probe]
        candidate_sizes = self._sizes[candidates]
        candidates = candidates[
            self._reaches_threshold(
                np.minimum(probe_size, candidate_sizes),
                np.maximum(probe_size, candidate_sizes),
            )
        ]
        if not len(candidates):
            return candidates
        probe_values = self._values[self._offsets[probe] : self._offsets[probe + 1]]
        self._in_probe[probe_values] = True
        candidates = candidates[self._estimate_passes(probe, candidates)]
        hits = self._in_probe[
            self._values[
                expand_ranges(self._offsets[candidates], self._offsets[candidates + 1])
            ]
        ]
        self._in_probe[probe_values] = False
        overlap = np.add.reduceat(
            hits, sizes_to_offsets(self._sizes[candidates])[:-1], dtype=np.int64
        )
        return candidates[
            self._reaches_threshold(
                overlap, probe_size + self._sizes[candidates] - overlap
            )
        ]

    def _estimate_passes(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return a mask of the candidates whose estimated Jaccard similarity meets the minimum estimate.

        Up to the largest hash for which both sketches are complete, they form a sample of the sets' union.
        """
        sketches = self._sketches[candidates]
        upper_bound = np.minimum(
            self._known_through[probe], self._known_through[candidates]
        )
        in_sample = sketches <= upper_bound[:, None]
        overlap = np.count_nonzero(in_sample & self._in_probe[sketches], axis=1)
        union = (
            np.count_nonzero(in_sample, axis=1)
            + np.searchsorted(self._sketches[probe], upper_bound, "right")
            - overlap
        )
        return overlap >= self._least_estimate * union
