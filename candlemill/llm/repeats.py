"""Exact substring deduplication: remove every long repeated byte string using a suffix array.

One suffix per byte would shuffle a hundred times the corpus size. Instead, texts are first split
into phrases at content-defined boundaries, as in prefix-free parsing, and the suffix array is built
over phrases. Identical windows contain identical runs of complete phrases, which are adjacent in
that array. Comparing adjacent suffixes therefore divides all windows into three cases:

* Windows inside a common prefix are duplicates.
* Windows with a complete phrase beyond both neighbours' common prefixes are unique.
* Windows that only partially overlap a mismatching phrase are compared as bytes, which gives exact
  duplicate boundaries. The same applies to windows with no complete phrase, as in periodic text.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    crc32,
    explode,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
    zip_with,
)
from xxhash import xxh3_64_intdigest

from candlemill.errors import ConfigError
from candlemill.llm.arrays import (
    HASH_MULTIPLIER,
    sliding_uint64,
    sliding_min,
    to_utf8_buffers,
)
from candlemill.llm.frames import (
    Workspace,
    make_arrow_udf,
    prefilter_by_keys,
    with_lookup_fields,
)
from candlemill.llm.spans import SPANS_TYPE, merged, get_span_bounds, remove_spans
from candlemill.llm.suffix_array import match_adjacent_suffixes
from candlemill.operators.relational import union_by_name

_PARSED_SCHEMA = f"n_windows int, starts array<int>, ends array<int>, names array<long>, bare {SPANS_TYPE}"
_RESULT_SCHEMA = (
    f"n_bytes long, n_removed long, removed_spans {SPANS_TYPE}, kept_bytes binary"
)

# The trigger search holds several hashes per byte in memory, so long texts are processed in chunks.
_CHUNK_BYTES = 1 << 16


def remove_repeated_substrings(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Remove from ``text`` every substring of ``min_bytes`` bytes that also occurs elsewhere in the corpus.

    All occurrences are removed, including overlapping ones within a text; matches never span texts.
    Adds ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal spans) and ``kept_bytes``, which is
    binary because a span may end inside a multi-byte character. Existing columns with these names
    are overwritten; other columns pass through.

    Null text is treated as empty. Ids are not used, so they may be null or duplicated; a duplicate
    row counts as another occurrence of its text. Empty input returns an empty DataFrame. Strings are
    compared by hash only: 64 bits for each phrase of a run, or 96 bits for a single window.
    """
    if min_bytes < 1:
        raise ConfigError("min_bytes must be at least 1")
    parser = _PhraseParser(min_bytes)
    text_key = substring(unhex(sha2("text", 256)), 1, 16)
    texts = docs.select(text_key.alias("text_key"), col("text").cast("binary")).filter(
        length("text") >= min_bytes
    )

    with Workspace(docs.sparkSession) as workspace:
        parse_results = texts.select(
            "text_key",
            make_arrow_udf(parser.parse, _PARSED_SCHEMA)("text").alias("parse"),
        )
        distinct_texts = parse_results.groupBy("text_key").agg(
            count("*").alias("copies"), F.first("parse").alias("parse")
        )
        text_no = monotonically_increasing_id().alias("text_no")
        parsed = workspace.store(
            distinct_texts.select(text_no, "text_key", "copies", "parse.*")
        )
        matches = match_adjacent_suffixes(
            workspace, _find_repeated_phrases(workspace, parsed), parser.depth
        )
        candidates = workspace.store(
            _find_candidate_windows(parsed, matches, min_bytes)
        )
        unverified = candidates.filter(size("doubts") > 0)
        unique_windows = _find_unique_windows(
            prefilter_by_keys(texts, unverified, "text_key").join(
                unverified, "text_key"
            ),
            min_bytes,
        )
        lookup = workspace.keep(
            candidates.drop("doubts").join(unique_windows, "text_no", "left")
        )

    dedup_udf = make_arrow_udf(
        partial(_remove_repeated_spans, min_bytes), _RESULT_SCHEMA
    )
    return with_lookup_fields(
        docs,
        lookup,
        "text_key",
        text_key,
        lambda entry: dedup_udf("text", entry.windows, entry.single),
    )


@dataclass(frozen=True)
class _PhraseParser:
    """Splits texts at triggers: substrings whose middle 8-byte n-gram hashes lower than all their others.

    A phrase extends from the start of one trigger to the end of the next, so a phrase contained in a
    window is parsed the same way wherever that window occurs.
    """

    window: int

    @property
    def radius(self) -> int:
        return max(self.window // 10, 1)

    @property
    def trigger_bytes(self) -> int:
        return 2 * self.radius + 8

    @property
    def depth(self) -> int:
        """Number of phrases guaranteed to span a window, since triggers are more than ``radius`` bytes apart."""
        return max(-(-(self.window - self.trigger_bytes) // (self.radius + 1)), 1)

    def parse(self, texts: pa.Array) -> list[tuple]:
        data, bounds = to_utf8_buffers(texts)
        triggers = np.concatenate(
            [
                offset + self._triggers(data[offset:])
                for offset in range(0, len(data) + 1, _CHUNK_BYTES)
            ]
        )
        start_indices = np.searchsorted(triggers, bounds[:-1])
        end_indices = np.searchsorted(
            triggers, bounds[1:] - self.trigger_bytes, "right"
        )
        return [
            self._phrases(
                data[start:end].tobytes(),
                (triggers[start_index:end_index] - start).tolist(),
            )
            for (start, end), start_index, end_index in zip(
                pairwise(bounds), start_indices, end_indices, strict=True
            )
        ]

    def _triggers(self, data: np.ndarray) -> np.ndarray:
        """Return the trigger start offsets in the first chunk of ``data``. Triggers may extend past the chunk."""
        hashes = (
            sliding_uint64(data[: _CHUNK_BYTES + self.trigger_bytes]) * HASH_MULTIPLIER
            >> 32
        ).astype(np.uint32)
        rolling_min = sliding_min(hashes, self.radius)
        step = self.radius + 1
        neighbour_min = np.minimum(rolling_min[:-step], rolling_min[step:])[
            :_CHUNK_BYTES
        ]
        return np.flatnonzero(
            hashes[self.radius : self.radius + len(neighbour_min)] < neighbour_min
        )

    def _phrases(self, text: bytes, triggers: list[int]) -> tuple:
        """Split ``text`` into phrases at ``triggers``.

        The first and last phrases extend one byte beyond the text so that no window fully contains them.
        """
        starts = [-1, *triggers]
        ends = [*(offset + self.trigger_bytes for offset in triggers), len(text) + 1]
        phrase_hashes = [
            xxh3_64_intdigest(text[start:end]) - (1 << 63)
            for start, end in zip([0, *triggers], ends)
        ]
        n_windows = len(text) - self.window + 1
        # A "bare" window contains no complete phrase: it starts after one trigger and ends before the next phrase does.
        next_ends = [*ends[1:-1], len(text) + 1]
        bare_spans = [
            (start + 1, end - self.window)
            for start, end in zip(starts, next_ends)
            if start + 1 < end - self.window
        ]
        disjoint_spans = [
            (max(start, prev_end), end)
            for (_, prev_end), (start, end) in pairwise([(0, 0), *bare_spans])
        ]
        return n_windows, starts, ends, phrase_hashes, disjoint_spans


def _find_repeated_phrases(workspace: Workspace, parsed: DataFrame) -> DataFrame:
    """Return the phrases to suffix-sort. Unique phrases always end a common prefix, so they are dropped."""
    phrases = parsed.select("text_no", posexplode("names").alias("position", "symbol"))
    repeated_symbols = workspace.store(
        phrases.groupBy("symbol").count().filter(col("count") > 1).select("symbol")
    )
    return workspace.store(phrases.join(repeated_symbols, "symbol", "left_semi"))


def _find_candidate_windows(
    parsed: DataFrame, matches: DataFrame, window: int
) -> DataFrame:
    """Return each distinct text's candidate window starts (``windows``) and the subset to verify (``doubts``).

    Each suffix covers the windows whose first complete phrase starts that suffix. When suffixes share
    a run of phrases in different contexts, each context is adjacent to a different one in the suffix
    array. Any match of an unverified window therefore has a copy in ``doubts``, even if that copy is
    already a confirmed duplicate.
    """
    position = col("position")
    starts = col("starts")
    ends = col("ends")
    mismatch_position = position + col("common")
    start = greatest(starts[position - 1] + 1, ends[position] - window)
    # Force a sort-merge join: near-duplicates compress so well that on-disk size cannot show if a broadcast would fit.
    match_ranges = (
        matches.filter(position > 0)
        .join(parsed.hint("merge"), "text_no")
        .select(
            "text_key",
            "text_no",
            start.alias("start"),
            least(
                starts[position] + 1, "n_windows", get(ends, mismatch_position) - window
            ).alias("end"),
            greatest(
                start,
                when(col("same_before"), ends[mismatch_position - 1] - window + 1),
            ).alias("proven"),
        )
    )
    needs_verification = col("proven") < col("end")
    suffix_spans = (
        match_ranges.filter(col("start") < col("end"))
        .groupBy("text_no", "text_key", "start")
        .agg(
            F.max("end").alias("end"),
            F.min(when(needs_verification, col("proven"))).alias("doubt_start"),
            F.max(when(needs_verification, col("end"))).alias("doubt_end"),
            F.max("proven").alias("proven"),
        )
    )
    bare_spans = parsed.select("text_key", "text_no", inline("bare")).withColumns(
        {"doubt_start": col("start"), "doubt_end": col("end"), "proven": col("start")}
    )
    # Identical texts appear only once in the suffix array, so mark all their windows as duplicates here.
    duplicate_text_spans = parsed.filter(col("copies") > 1).select(
        "text_key", "text_no", lit(0).alias("start"), col("n_windows").alias("end")
    )
    unverified_span = when(
        col("doubt_start").isNotNull(), struct("doubt_start", "doubt_end", "proven")
    )
    return (
        union_by_name([suffix_spans, bare_spans, duplicate_text_spans])
        .groupBy("text_no", "text_key")
        .agg(
            collect_list(struct("start", "end")).alias("windows"),
            collect_list(unverified_span).alias("doubts"),
        )
    )


def _find_unique_windows(suspects: DataFrame, window: int) -> DataFrame:
    """Find the unverified windows that occur only once and return their start offsets as spans per text."""
    span_start = col("doubt_start")
    span_end = col("doubt_end")
    start = col("start")
    segments = suspects.select("text_no", "text", inline("doubts")).withColumn(
        "text", substring("text", span_start + 1, span_end - span_start + window - 1)
    )
    window_bytes = substring("text", start - span_start + 1, window)
    windows = segments.withColumn("start", explode(sequence(span_start, span_end - 1)))
    window_counts = windows.groupBy(xxhash64(window_bytes), crc32(window_bytes)).agg(
        F.sum(when(start < col("proven"), 2).otherwise(1)).alias("occurrences"),
        F.min("text_no").alias("text_no"),
        F.min("start").alias("start"),
    )
    unique_windows = window_counts.filter(col("occurrences") == 1)
    starts_by_text = unique_windows.groupBy("text_no").agg(
        sort_array(collect_list("start")).alias("starts")
    )
    return starts_by_text.select(
        "text_no", _positions_to_spans(col("starts")).alias("single")
    )


def _positions_to_spans(positions: Column) -> Column:
    """Collapse an ascending array of distinct positions into maximal contiguous spans."""
    run_starts = F.filter(
        positions, lambda pos, index: ~get(positions, index - 1).eqNullSafe(pos - 1)
    )
    run_ends = F.filter(
        positions, lambda pos, index: ~get(positions, index + 1).eqNullSafe(pos + 1)
    )
    return zip_with(
        run_starts,
        run_ends,
        lambda first, last: struct(first.alias("start"), (last + 1).alias("end")),
    )


def _remove_repeated_spans(
    window: int, texts: pa.Array, suspects: pa.Array, singles: pa.Array
) -> list[tuple]:
    results = []
    for text, candidate_spans, unique_spans in zip(
        texts.cast(pa.binary()).fill_null(b"").to_pylist(), suspects, singles
    ):
        spans = (
            _find_repeated_spans(window, candidate_spans, unique_spans)
            if candidate_spans.is_valid
            else []
        )
        kept_bytes = remove_spans(text, spans)
        results.append((len(text), len(text) - len(kept_bytes), spans, kept_bytes))
    return results


def _find_repeated_spans(
    window: int, candidate_spans: pa.ListScalar, unique_spans: pa.ListScalar
) -> list[tuple[int, int]]:
    """Return the maximal spans covered by windows that start in ``candidate_spans`` but not in ``unique_spans``."""
    (starts, ends), (unique_starts, unique_ends) = merged(
        *get_span_bounds(candidate_spans)
    ), get_span_bounds(unique_spans)
    # Each unique span lies inside a candidate span and splits it in two.
    starts = np.sort(np.append(starts, unique_ends))
    ends = np.sort(np.append(ends, unique_starts))
    non_empty = starts < ends
    starts, ends = merged(starts[non_empty], ends[non_empty] + window - 1)
    return list(zip(starts.tolist(), ends.tolist(), strict=True))
