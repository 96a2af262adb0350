"""Tests for the suffix array and byte-level substring deduplication, checked against brute force."""

import random
import tracemalloc
from collections import Counter
from itertools import groupby, pairwise

import pyarrow as pa
import pytest

from candlemill.errors import ConfigError
from candlemill.llm import repeats
from candlemill.llm.frames import Workspace
from candlemill.llm.repeats import remove_repeated_substrings
from candlemill.llm.suffix_array import rank_suffixes
from candlemill.runtime import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    collect_by_id,
    documents,
    replace_words,
    generate_text,
    with_conflicting_columns,
)


def assert_matches_brute_force(result_df, width):
    rows = result_df.collect()
    encoded_texts = [(row.text or "").encode() for row in rows]
    window_counts = Counter(
        data[pos : pos + width]
        for data in encoded_texts
        for pos in range(len(data) - width + 1)
    )
    for row, data in zip(rows, encoded_texts, strict=True):
        removal_mask = [False] * len(data)
        for pos in range(len(data) - width + 1):
            if window_counts[data[pos : pos + width]] > 1:
                removal_mask[pos : pos + width] = [True] * width
        runs = [
            list(run)
            for removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if removed
        ]
        assert [tuple(span) for span in row.removed_spans] == [
            (run[0], run[-1] + 1) for run in runs
        ]
        assert (row.n_bytes, row.n_removed) == (len(data), sum(removal_mask))
        assert row.kept_bytes == bytes(
            byte for byte, removed in zip(data, removal_mask) if not removed
        )
    return rows


def measure_peak_memory(func, *args):
    tracemalloc.start()
    try:
        return func(*args), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("depth", [3, 8, 60])
def test_ranks_order_suffixes_to_the_given_depth(spark, depth):
    rng = random.Random(depth)
    texts = [rng.choices([-5, 0, 7], k=rng.randint(1, 40)) for _ in range(12)] + [
        [7] * 45,
        [0, 7] * 20,
        [0, 7] * 20,
    ]
    rows = [
        (text_no, pos, symbol)
        for text_no, text in enumerate(texts)
        for pos, symbol in enumerate(text)
    ]
    symbols_df = create_local_df(spark, rows, "text_no long, position int, symbol long")
    with Workspace(spark) as workspace:
        ranks = rank_suffixes(workspace, symbols_df, depth).collect()
    sorted_suffixes = sorted(
        (texts[row.text_no][row.position :][:depth], row.rank) for row in ranks
    )
    assert len(sorted_suffixes) == len(rows)
    assert all(
        rank < next_rank
        for (prefix, rank), (next_prefix, next_rank) in pairwise(sorted_suffixes)
        if prefix != next_prefix
    )


def test_minimum_repeat_length_is_inclusive(spark):
    passage = generate_text(0, 400)
    texts = [
        f"{delimiter}{substring}{delimiter}"
        for substring in (passage[:399], passage[900:1300])
        for delimiter in "<>"
    ]
    assert [
        row.n_removed
        for row in collect_by_id(remove_repeated_substrings(documents(spark, texts)))
    ] == [0, 0, 400, 400]


def test_matches_brute_force_on_duplicates_shared_passages_and_edge_cases(
    spark, cluster_like
):
    rng = random.Random(1)
    original = generate_text(1, 900)
    passage = generate_text(2, 130, "cc")
    excerpts = [passage[rng.randint(0, 200) : -rng.randint(1, 200)] for _ in range(40)]
    texts = [
        *EDGE_CASE_TEXTS,
        *[original] * 3,
        *(replace_words(original, seed, 1 + seed % 12) for seed in range(25)),
        *(
            generate_text(seed, 80) + excerpt + generate_text(-seed, 9)
            for seed, excerpt in enumerate(excerpts, 10)
        ),
        generate_text(60, 90) * 2,
        generate_text(61, 30) * 9,
        "b" * 400,
        "c" * 401,
        generate_text(62, 60_000) + original[1000:1500],
    ]
    assert len(
        assert_matches_brute_force(
            remove_repeated_substrings(documents(spark, texts)), 400
        )
    ) == len(texts)


@pytest.mark.parametrize("width", [1, 11, 24, 60])
def test_matches_brute_force_on_random_fragments(spark, width):
    rng = random.Random(width)
    source_text = (
        "".join(rng.choices("ab c", k=width * 12))
        + "xy" * width
        + "".join(rng.choices("abcdé", k=width * 8))
    )

    def sample_fragment() -> str:
        start = rng.randrange(len(source_text))
        return source_text[start : start + rng.randint(0, 2 * width)] + "".join(
            rng.choices("abz", k=rng.randint(0, 3))
        )

    texts = [
        "".join(sample_fragment() for _ in range(rng.randint(0, 5))) for _ in range(90)
    ]
    assert_matches_brute_force(
        remove_repeated_substrings(documents(spark, texts), width), width
    )


def test_span_removal_limits_peak_memory_on_long_text():
    text = generate_text(1, 600_000).encode()
    spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    candidate_spans = pa.array([[(900, len(text) - 399), (5, 3000)]], spans_type)
    result, peak_bytes = measure_peak_memory(
        repeats._remove_repeated_spans,
        400,
        pa.array([text]),
        candidate_spans,
        pa.nulls(1, spans_type),
    )
    assert result == [(len(text), len(text) - 5, [(5, len(text))], text[:5])]
    assert peak_bytes < 3 * len(text)


def test_phrase_parser_limits_peak_memory_on_long_text():
    text = generate_text(1, 600_000)
    parser = repeats._PhraseParser(400)
    (parsed,), peak_bytes = measure_peak_memory(parser.parse, pa.array([text]))
    assert parsed == parser.parse(pa.array([generate_text(2, 777), text]))[1]
    assert peak_bytes < 5 * len(text)


def test_unique_windows_are_merged_into_spans(spark):
    text = generate_text(1, 900).encode()
    rows = [(1, text, [(0, 3000, 10)]), (2, text[1000:1500], [(0, 101, 0)])]
    spans_type = "array<struct<doubt_start: int, doubt_end: int, proven: int>>"
    candidates_df = create_local_df(
        spark, rows, f"text_no long, text binary, doubts {spans_type}"
    )
    assert repeats._find_unique_windows(candidates_df, 400).collect() == [
        (1, [(10, 1000), (1101, 3000)])
    ]


def test_ids_and_extra_columns_do_not_affect_results(spark):
    texts = [
        generate_text(1, 99),
        generate_text(1, 99),
        generate_text(2, 99),
        generate_text(3, 99),
        generate_text(3, 99) + " end",
    ]
    result_df = remove_repeated_substrings(
        with_conflicting_columns(
            documents(spark, texts, [1, 1, 1, None, None]), "N_BYTES"
        )
    )
    assert_columns_preserved(result_df)
    assert (
        sorted(row.n_removed > 0 for row in assert_matches_brute_force(result_df, 400))
        == [False] + [True] * 4
    )


def test_handles_empty_input_and_rejects_zero_min_length(spark):
    assert remove_repeated_substrings(documents(spark, [])).count() == 0
    with pytest.raises(ConfigError):
        remove_repeated_substrings(documents(spark, []), 0)
