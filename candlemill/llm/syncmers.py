"""Fingerprint texts by their closed syncmers, using only built-in Spark functions.

A k-mer (here, k bytes of UTF-8) is a closed syncmer if its first or last s-mer has the minimum
hash (Edgar, "Syncmers are more sensitive than minimizers", 2021). Selection depends only on the
k-mer, so a passage has the same anchors regardless of its position or surrounding edits. Any
k - s consecutive k-mers include a syncmer, so texts that share 2k - s - 1 bytes share an anchor.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_min,
    array_union,
    coalesce,
    col,
    concat,
    conv,
    count,
    crc32,
    flatten,
    inline,
    lag,
    least,
    length,
    lit,
    row_number,
    sequence,
    shiftright,
    size,
    split,
    split_part,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from candlemill.errors import ConfigError

KMER_BYTES, SMER_BYTES = 40, 7


def with_fingerprints(
    docs: DataFrame,
    text_col: str = "text",
    prefix: str = "",
    k: int = KMER_BYTES,
    s: int = SMER_BYTES,
) -> DataFrame:
    """Add ``{prefix}anchors`` and ``{prefix}fingerprint`` columns computed from ``text_col``.

    Equal texts get equal fingerprints, and null is treated as empty. Existing columns with these
    names are overwritten. All rows and other columns are preserved, and no shuffle is needed.
    """
    with_anchors = docs.withColumn(f"{prefix}anchors", anchors(text_col, k, s))
    return with_anchors.withColumn(
        f"{prefix}fingerprint", fingerprint(f"{prefix}anchors")
    )


def anchors(text: Column | str, k: int = KMER_BYTES, s: int = SMER_BYTES) -> Column:
    """Return all closed syncmers of ``text`` in order, as structs of byte ``position`` and 32-bit ``hash``.

    A text too short to contain one gets a single anchor covering the whole text. Null is treated as
    empty. If several s-mers tie for the minimum hash, only one needs to be first or last.
    """
    if not 1 <= s <= k - 2:
        raise ConfigError("s must lie between 1 and k - 2")

    def make_anchor(position: Column, content: Column) -> Column:
        return struct(position.alias("position"), crc32(content).alias("hash"))

    def extract_anchors(data: Column) -> Column:
        positions = when(length(data) >= k, _closed_syncmer_positions(data, k, s))
        syncmers = transform(
            positions, lambda pos: make_anchor(pos, substring(data, pos + 1, k))
        )
        return _let(
            syncmers,
            lambda arr: when(size(arr) > 0, arr).otherwise(
                array(make_anchor(lit(0), data))
            ),
        )

    return _let(coalesce(text, lit("")).cast("binary"), extract_anchors)


def fingerprint(anchors_col: Column | str) -> Column:
    """Serialize anchors for storage as space-separated hexadecimal ``position:hash`` pairs."""
    return array_join(
        transform(
            anchors_col,
            lambda anchor: concat(F.hex(anchor.position), lit(":"), F.hex(anchor.hash)),
        ),
        " ",
    )


def parse_fingerprint(text: Column | str) -> Column:
    """Parse a string produced by ``fingerprint`` back into anchors."""

    def parse_field(token: Column, part_num: int) -> Column:
        return conv(split_part(token, lit(":"), lit(part_num)), 16, 10)

    return transform(
        split(text, " "),
        lambda token: struct(
            parse_field(token, 1).cast("int").alias("position"),
            parse_field(token, 2).cast("long").alias("hash"),
        ),
    )


def dice_similarity(left: Column, right: Column) -> Column:
    """Compute the Dice coefficient (0 to 1) of two texts' distinct anchor hashes.

    This estimates the fraction of text they share, regardless of position.
    """
    union_size = size(array_union(left["hash"], right["hash"]))
    return _let(
        size(array_intersect(left["hash"], right["hash"])),
        lambda overlap: 2 * overlap / (union_size + overlap),
    )


def find_shared_passages(
    pairs: DataFrame, k: int = KMER_BYTES, s: int = SMER_BYTES, min_anchors: int = 2
) -> DataFrame:
    """Find the passages shared by each pair of texts, using only their anchors.

    ``pairs`` needs ``pair_id`` and the anchor arrays ``left`` and ``right``, built with the same ``k``
    and ``s``. A passage is a contiguous chain of matching anchors at a constant offset, returned as
    ``left_start``, ``right_start``, ``n_bytes`` and ``n_anchors``. Repeated anchors are joined on
    their occurrence number, so periodic texts do not cause a join explosion.

    A pair with a null side has no passages. Duplicate rows count once, and null is a valid
    ``pair_id``. Other columns are ignored.
    """

    def explode_anchors(side: str) -> DataFrame:
        occurrence = row_number().over(
            Window.partitionBy("pair", "hash").orderBy("position")
        )
        exploded = pairs.select(
            struct("pair_id").alias("pair"), inline(side)
        ).distinct()
        return exploded.select(
            "pair", "hash", occurrence.alias("turn"), col("position").alias(side)
        )

    left = col("left")
    matches = explode_anchors("left").join(
        explode_anchors("right"), ["pair", "hash", "turn"]
    )
    diagonal_window = Window.partitionBy("pair", "shift").orderBy("left")
    gap_flag = when(left - lag("left").over(diagonal_window) > k - s, 1).otherwise(0)
    flagged = matches.withColumn("shift", col("right") - left).withColumn(
        "breaks", gap_flag
    )
    chains = flagged.withColumn("chain", F.sum("breaks").over(diagonal_window)).groupBy(
        "pair", "shift", "chain"
    )
    passages = chains.agg(
        F.min("left").alias("left_start"),
        F.min("right").alias("right_start"),
        (F.max("left") - F.min("left") + k).alias("n_bytes"),
        count("*").alias("n_anchors"),
    )
    return passages.filter(col("n_anchors") >= min_anchors).select(
        "pair.pair_id", *passages.columns[3:]
    )


def _closed_syncmer_positions(data: Column, k: int, s: int) -> Column:
    """Return the offsets of the closed syncmers in ``data``, which must have at least ``k`` bytes.

    Spark evaluates lambdas without codegen, so s-mers are processed in blocks of up to eight. One
    comparison against the blocks fully inside a k-mer rejects about 90% of k-mers. Only the rest
    are checked against the few s-mers that those blocks may not cover.
    """
    span = k - s
    block_bits = min(span // 2, 8).bit_length() - 1
    block_size = 1 << block_bits
    num_inner_blocks = (span >> block_bits) - 1
    uncovered_offsets = [
        *range(1, block_size),
        *range(num_inner_blocks * block_size + 1, span),
    ]

    def hash_block(start: Column) -> Column:
        return array(
            *(
                F.hash(substring(data, start + offset, s))
                for offset in range(block_size)
            )
        )

    def filter_closed(hashes: Column, inner_minima: Column) -> Column:
        def is_closed(pos: Column) -> Column:
            edge_min = least(hashes[pos], hashes[pos + span])
            uncovered_min = least(
                *(hashes[pos + offset] for offset in [0, *uncovered_offsets, span])
            )
            return (edge_min <= inner_minima[shiftright(pos, block_bits)]) & (
                edge_min == uncovered_min
            )

        return F.filter(sequence(lit(0), length(data) - k), is_closed)

    def find_positions(blocks: Column) -> Column:
        block_minima = transform(
            F.slice(blocks, 2, size(blocks)), lambda block: array_min(block)
        )
        window_minima = _sliding_min(block_minima, num_inner_blocks)
        return _let(
            flatten(blocks),
            lambda hashes: _let(
                window_minima, lambda inner_minima: filter_closed(hashes, inner_minima)
            ),
        )

    return _let(
        transform(sequence(lit(1), length(data), lit(block_size)), hash_block),
        find_positions,
    )


def _sliding_min(values: Column, width: int) -> Column:
    """Compute the minimum of the ``width`` values starting at each index, by repeatedly doubling the window."""
    current_width = 1
    while current_width < width:
        shift = min(current_width, width - current_width)
        values = _min_with_shifted(values, shift)
        current_width += shift
    return values


def _min_with_shifted(values: Column, shift: int) -> Column:
    def combine(arr: Column) -> Column:
        return zip_with(
            arr,
            F.slice(arr, shift + 1, size(arr)),
            lambda value, shifted: least(value, shifted),
        )

    return _let(values, combine)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it per element."""
    return transform(array(value), body)[0]
