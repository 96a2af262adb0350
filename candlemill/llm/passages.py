"""Remove passages that already appear in an earlier document, using a count-min sketch as a prefilter.

The first pass adds every sliding window of words to a count-min sketch. A window's key is the minimum
hash of its n-grams, where n is half the window size. Identical windows have the same key, so the
estimate is never below the number of documents containing the window. Adjacent windows usually share
a key and are added as one entry, which makes the sketch an order of magnitude smaller.

The second pass groups only the candidate duplicate windows by a 128-bit digest of their words and
finds the first document containing each. This is a plain aggregation, so even a passage that occurs
in a third of the corpus is reduced map-side before the shuffle.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, collect_set, struct
from xxhash import xxh3_128_digest

from candlemill.errors import ConfigError
from candlemill.llm.arrays import (
    TokenizedTexts,
    expand_ranges,
    hash_ngrams,
    mix64,
    sizes_to_offsets,
    run_start_mask,
    sliding_min,
)
from candlemill.llm.count_min import filter_candidate_duplicates
from candlemill.llm.frames import (
    Workspace,
    make_arrow_udf,
    apply_table_kernel,
    with_lookup_fields,
)
from candlemill.llm.spans import (
    SPANS_TYPE,
    windows_to_spans,
    spans_to_positions,
    remove_spans,
)

_RESULT_SCHEMA = (
    f"n_words long, n_removed long, removed_spans {SPANS_TYPE}, kept_text string"
)


def remove_seen_passages(
    docs: DataFrame, window: int = 50, keys_per_block: int = 16
) -> DataFrame:
    """Remove every run of ``window`` words that also appears in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. Adds ``n_words``,
    ``n_removed``, ``removed_spans`` (maximal spans, in word offsets) and ``kept_text``, which preserves
    the whitespace of the remaining words. Existing columns with these names are overwritten; other
    columns pass through. ``keys_per_block`` trades sketch size against false positives that need an
    exact check; it never affects the result.

    Null text has zero words and stays null. Rows with the same id, including duplicate rows, are not
    deduplicated against each other. Rows with a null id keep all their words and cause no removals
    from other rows. Empty input returns an empty DataFrame.
    """
    if window < 1:
        raise ConfigError("window must be at least 1")
    texts = docs.filter(col("doc_id").isNotNull()).select(
        "text", col("doc_id").cast("long")
    )

    with Workspace(docs.sparkSession) as workspace:
        key_runs = apply_table_kernel(
            texts,
            partial(_find_sketch_key_runs, window),
            "doc_id long, key long, start int, end int",
        )
        candidate_runs = filter_candidate_duplicates(
            workspace, workspace.store(key_runs), "key", keys_per_block
        )
        spans = collect_set(struct("start", "end")).alias("windows")
        candidates = workspace.store(candidate_runs.groupBy("doc_id").agg(spans))

        candidate_texts = texts.join(candidates, "doc_id").select(
            "text", "doc_id", "windows"
        )
        digests = apply_table_kernel(
            candidate_texts,
            partial(_hash_candidate_windows, window),
            "doc_id long, high long, low long",
        )
        first_seen = digests.groupBy("high", "low").agg(F.min("doc_id").alias("doc_id"))
        first_seen_by_doc = first_seen.groupBy("doc_id").agg(
            collect_list("low").alias("owned")
        )
        lookup = workspace.keep(candidates.join(first_seen_by_doc, "doc_id", "left"))

    dedup_udf = make_arrow_udf(partial(_remove_duplicate_spans, window), _RESULT_SCHEMA)
    return with_lookup_fields(
        docs,
        lookup,
        "doc_id",
        col("doc_id"),
        lambda entry: dedup_udf("text", entry.windows, entry.owned),
    )


def _find_sketch_key_runs(
    window: int, texts: pa.Array, doc_ids: pa.Array
) -> tuple[np.ndarray, ...]:
    """Return the maximal runs of consecutive windows that share a sketch key."""
    words = TokenizedTexts(texts)
    ngram_size = (window + 1) // 2
    starts = expand_ranges(words.offsets[:-1], words.offsets[1:] - window + 1)
    keys = sliding_min(
        hash_ngrams(words.hashes(), ngram_size), window - ngram_size + 1
    )[starts]
    rows = np.repeat(np.arange(len(texts)), np.diff(words.offsets))[starts]
    run_indices = np.flatnonzero(run_start_mask(keys) | run_start_mask(rows))
    run_starts = starts[run_indices] - words.offsets[rows[run_indices]]
    run_ends = run_starts + np.diff(run_indices, append=len(keys))
    return (
        doc_ids.to_numpy()[rows[run_indices]],
        mix64(keys[run_indices]).view(np.int64),
        run_starts,
        run_ends,
    )


def _hash_text_windows(
    words: TokenizedTexts, row: int, suspects: pa.ListScalar, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets of one text's candidate windows and their digests as a two-column array."""
    row_slice = slice(words.offsets[row], words.offsets[row + 1])
    byte_offsets = sizes_to_offsets(words.ends[row_slice] - words.starts[row_slice] + 1)
    starts = spans_to_positions(suspects)
    starts = starts[starts + window < len(byte_offsets)]
    normalized = (
        b" ".join(
            words.data[words.bounds[row] : words.bounds[row + 1]].tobytes().split()
        )
        + b" "
    )
    byte_ranges = zip(
        byte_offsets[starts].tolist(),
        byte_offsets[starts + window].tolist(),
        strict=True,
    )
    digests = b"".join(
        [xxh3_128_digest(normalized[start:end]) for start, end in byte_ranges]
    )
    return starts, np.frombuffer(digests, "<i8").reshape(-1, 2)


def _hash_candidate_windows(
    window: int, texts: pa.Array, doc_ids: pa.Array, suspects: pa.Array
) -> tuple[np.ndarray, ...]:
    words = TokenizedTexts(texts)
    digests = [
        _hash_text_windows(words, row, spans, window)[1]
        for row, spans in enumerate(suspects)
    ]
    return (
        np.repeat(doc_ids.to_numpy(), list(map(len, digests))),
        *np.concatenate(digests).T,
    )


def _remove_duplicate_spans(
    window: int, texts: pa.Array, suspects: pa.Array, owned: pa.Array
) -> list[tuple]:
    words, results = TokenizedTexts(texts), []
    for row, text in enumerate(texts.cast(pa.binary()).to_pylist()):
        row_slice, spans = slice(words.offsets[row], words.offsets[row + 1]), []
        if text and suspects[row].is_valid:
            starts, digests = _hash_text_windows(words, row, suspects[row], window)
            if owned[row].is_valid:
                starts = starts[~np.isin(digests[:, 1], owned[row].values.to_numpy())]
            spans = windows_to_spans(starts, window)
            byte_offsets = np.append(
                words.starts[row_slice] - words.bounds[row], len(text)
            )
            text = remove_spans(
                text, [(byte_offsets[start], byte_offsets[end]) for start, end in spans]
            )
        results.append(
            (
                row_slice.stop - row_slice.start,
                sum(end - start for start, end in spans),
                spans,
                text,
            )
        )
    return results
