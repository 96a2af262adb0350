"""Build a generalized suffix array with the difference-cover algorithm (DC3), using Spark sorts and joins.

The algorithm is from Kärkkäinen, Sanders and Burkhardt, "Linear Work Suffix Array Construction"
(2006). Input strings are given as ``(text_no, position, symbol)`` rows. A suffix ends at the first
gap in positions, so one text may contain several strings.

Every sort is range-partitioned on a key ending in ``(text_no, position)``, so equal suffixes
spread across tasks without skew. Window partitions never span more than one text.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    coalesce,
    col,
    explode,
    floor,
    inline,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    when,
    zip_with,
)

from candlemill.llm.frames import Workspace

_POSITION_KEY = ("text_no", "position")
_TRIPLE_COLUMNS = ["symbol", "second", "third"]
_END_SENTINEL = -(1 << 63)
_SUFFIXES_PER_BLOCK = 512


def rank_suffixes(
    workspace: Workspace, symbols: DataFrame, depth: int, stride: int = 1
) -> DataFrame:
    """Assign each suffix a ``rank`` that orders it by at least its first ``depth`` symbols.

    Suffixes that share that prefix are ordered arbitrarily and may tie. This limits the recursion to
    about log3(depth) levels, regardless of repeat length. ``stride`` is the distance between
    consecutive symbols of a string at the current level.
    """
    next_symbols = (
        _coalesce_to_sentinel(_lookahead("symbol", offset, stride)).alias(
            _TRIPLE_COLUMNS[offset]
        )
        for offset in (1, 2)
    )
    triples = workspace.store(symbols.select(*_POSITION_KEY, "symbol", *next_symbols))
    sample = triples.filter(_residue(stride) != 0)
    triple_counts = sample.groupBy(*_TRIPLE_COLUMNS).count().orderBy(*_TRIPLE_COLUMNS)
    triple_ids = workspace.store(
        triple_counts.withColumn("name", monotonically_increasing_id())
    )
    encoded_sample = sample.join(triple_ids, _TRIPLE_COLUMNS).select(
        *_POSITION_KEY, "name"
    )

    if (
        depth <= 3
        or triple_ids.filter(
            (col("count") > 1) & (col("third") != _END_SENTINEL)
        ).isEmpty()
    ):
        sample_ranks = encoded_sample.withColumnRenamed("name", "rank")
    else:
        sample_ranks = rank_suffixes(
            workspace,
            encoded_sample.withColumnRenamed("name", "symbol"),
            -(-depth // 3),
            stride * 3,
        )
    return _merge(
        workspace, _align_by_position(triples.drop("third"), sample_ranks), stride
    )


def match_adjacent_suffixes(
    workspace: Workspace, symbols: DataFrame, depth: int
) -> DataFrame:
    """Compare each suffix with its predecessor and successor in the suffix array.

    Returns one row per suffix and neighbour with the same first symbol. ``common`` is their longest
    common prefix (LCP) length, capped at ``depth``; ``same_before`` is true if the preceding symbols match.
    """
    suffixes = _align_by_position(
        symbols, rank_suffixes(workspace, symbols, depth)
    ).select(
        *_POSITION_KEY,
        "rank",
        _lookahead("symbol", -1, 1).alias("before"),
        array(*(_lookahead("symbol", offset, 1) for offset in range(depth))).alias(
            "prefix"
        ),
    )
    row_number = col("number")
    # Blocks overlap by one suffix so that pairs across a block boundary are compared.
    blocks = sequence(
        floor(row_number / _SUFFIXES_PER_BLOCK),
        floor((row_number + 1) / _SUFFIXES_PER_BLOCK),
    )
    block_suffixes = workspace.numbered(suffixes, ["rank", *_POSITION_KEY]).select(
        "number",
        explode(blocks).alias("block"),
        struct(*_POSITION_KEY, "before", "prefix").alias("this"),
    )
    pairs = block_suffixes.select(
        "this",
        lag("this").over(Window.partitionBy("block").orderBy("number")).alias("last"),
    )

    match_flags = zip_with(
        "this.prefix",
        "last.prefix",
        lambda curr, prev: coalesce(curr == prev, lit(False)),
    )
    matched_pairs = pairs.filter(col("this.prefix")[0] == col("last.prefix")[0]).select(
        array(
            *(
                struct(f"{side}.text_no", f"{side}.position")
                for side in ("this", "last")
            )
        ).alias("sides"),
        (array_position(array_append(match_flags, False), False) - 1)
        .cast("int")
        .alias("common"),
        coalesce(col("this.before") == col("last.before"), lit(False)).alias(
            "same_before"
        ),
    )
    return matched_pairs.select(inline("sides"), "common", "same_before")


def _merge(workspace: Workspace, suffixes: DataFrame, stride: int) -> DataFrame:
    """Rank all suffixes, given the ranks of those at residues 1 and 2.

    Any two residues both land on sampled positions within two steps, so each residue pair has a
    short sort key. A suffix's global rank is the sum of its ranks in its two pairs, minus its rank
    within its own residue, which the sum double-counts. A single sort computes all six orderings.
    """
    with_ranks = suffixes.withColumns(
        {
            f"rank_{offset}": _coalesce_to_sentinel(_lookahead("rank", offset, stride))
            for offset in (1, 2)
        }
    )
    rank_key = ("rank", "rank", "rank")
    one_step_key = ("symbol", "rank_1", "rank_1")
    two_step_key = ("symbol", "second", "rank_2")
    pair_orders = [((0, 1), one_step_key), ((0, 2), two_step_key), ((1, 2), rank_key)]
    single_orders = [((0,), one_step_key), ((1,), rank_key), ((2,), rank_key)]

    def build_keys(residue: int) -> Column:
        return array(
            *(
                struct(
                    lit(order).alias("order"),
                    *(col(name).alias(f"key_{n}") for n, name in enumerate(key)),
                )
                for order, (residues, key) in enumerate(pair_orders + single_orders)
                if residue in residues
            )
        )

    sort_keys = (
        when(_residue(stride) == 0, build_keys(0))
        .when(_residue(stride) == 1, build_keys(1))
        .otherwise(build_keys(2))
    )
    ranked = workspace.numbered(
        with_ranks.select(*_POSITION_KEY, inline(sort_keys)),
        ["key_0", "key_1", "key_2", *_POSITION_KEY],
        "order",
    )
    signed_rank = when(col("order") < len(pair_orders), col("number")).otherwise(
        -col("number")
    )
    return ranked.groupBy(*_POSITION_KEY).agg(F.sum(signed_rank).alias("rank"))


def _align_by_position(left: DataFrame, right: DataFrame) -> DataFrame:
    """Combine both inputs on the position key, in a single shuffle that the per-text windows reuse."""
    combined = left.unionByName(right, allowMissingColumns=True)
    agg_exprs = (
        F.max(name).alias(name)
        for name in combined.columns
        if name not in _POSITION_KEY
    )
    return combined.repartition("text_no").groupBy(*_POSITION_KEY).agg(*agg_exprs)


def _lookahead(column: str, offset: int, stride: int) -> Column:
    """Return the value of ``column`` at ``offset`` symbols ahead, or null if that is outside the string."""
    position = col("position")
    window = Window.partitionBy("text_no").orderBy(position % stride, position)
    is_contiguous = lead(position, offset).over(window) == position + offset * stride
    return when(is_contiguous, lead(column, offset).over(window))


def _coalesce_to_sentinel(value: Column) -> Column:
    return coalesce(value, lit(_END_SENTINEL))


def _residue(stride: int) -> Column:
    return floor(col("position") / stride) % 3
