"""Tests for the count-min sketch prefilter and passage deduplication, checked against brute force."""

import random

import pytest
from pyspark.sql.functions import lit, xxhash64

from candlemill.llm.count_min import filter_candidate_duplicates
from candlemill.llm.frames import Workspace
from candlemill.llm.passages import remove_seen_passages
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
    rows, first_doc_ids = collect_by_id(result_df), {}
    for row in rows:
        words = (row.text or "").encode().split()
        removal_mask = [False] * len(words)
        for pos in range(len(words) - width + 1):
            if (
                row.doc_id is not None
                and first_doc_ids.setdefault(
                    b" ".join(words[pos : pos + width]), row.doc_id
                )
                < row.doc_id
            ):
                removal_mask[pos : pos + width] = [True] * width
        assert (row.n_words, row.n_removed) == (len(words), sum(removal_mask))
        assert (row.kept_text or "").encode().split() == [
            word for word, removed in zip(words, removal_mask) if not removed
        ]
        assert row.n_removed or row.kept_text == row.text
    return rows


def test_sketch_keeps_all_duplicate_keys_with_few_false_positives(spark):
    ids_df = spark.range(60_000, numPartitions=5).union(spark.range(0, 60_000, 20))
    keyed_df = ids_df.union(spark.range(9000).select(lit(7))).withColumn(
        "key", xxhash64("id")
    )
    with Workspace(spark) as workspace:
        candidate_ids = {
            row.id
            for row in filter_candidate_duplicates(workspace, keyed_df, "key").collect()
        }
    duplicate_ids = {7, *range(0, 60_000, 20)}
    assert duplicate_ids <= candidate_ids
    assert len(candidate_ids - duplicate_ids) < 0.02 * 60_000


@pytest.mark.parametrize("keys_per_block", [16, 1_000_000])
def test_sketch_saturation_does_not_affect_results(spark, cluster_like, keys_per_block):
    original = generate_text(1, 700)
    passage = generate_text(2, 70, "cc")
    texts = [
        *EDGE_CASE_TEXTS * 2,
        f"{passage} between {passage}",
        original,
        original.replace(" ", "\n\x0b "),
        original.upper(),
        *(replace_words(original, seed, seed) for seed in range(15)),
        *(
            f"{generate_text(seed, seed)} {passage} {generate_text(-seed, 20, 'bb')}"
            for seed in range(20, 60)
        ),
        f"{generate_text(3, 200_000)} {passage}",
    ]
    result_df = remove_seen_passages(
        documents(spark, texts), keys_per_block=keys_per_block
    )
    assert len(assert_matches_brute_force(result_df, 50)) == len(texts)


@pytest.mark.parametrize("width", [1, 2, 9])
def test_matches_brute_force_on_small_vocabulary(spark, width):
    rng = random.Random(width)
    texts = [
        " ".join(rng.choices(["a", "b", "w" * 40], k=rng.randint(0, 60)))
        for _ in range(80)
    ]
    assert_matches_brute_force(
        remove_seen_passages(documents(spark, texts), width), width
    )


def test_removal_requires_fifty_words_and_preserves_whitespace(spark):
    words = [f"w{i}" for i in range(50)]
    texts = [
        " ".join(words),
        " ".join(["x", *words[:49], "y"]),
        "Title\n\n" + "\t".join(words) + "\nThe  end.\n",
    ]
    rows = collect_by_id(remove_seen_passages(documents(spark, texts)))
    assert [row.n_removed for row in rows] == [0, 0, 50]
    assert rows[2].kept_text == "Title\n\nThe  end.\n"
    assert [tuple(span) for span in rows[2].removed_spans] == [(1, 51)]


def test_handles_null_and_duplicate_ids_and_extra_columns(spark):
    text_a = generate_text(1, 60)
    text_b = generate_text(2, 90)
    docs_df = documents(
        spark, [text_a, text_a, text_b, text_a, text_b, text_b], [5, 5, 5, 6, -1, None]
    )
    result_df = remove_seen_passages(
        with_conflicting_columns(docs_df, "n_words", "owned")
    )
    assert_columns_preserved(result_df)
    assert (
        sum(row.n_removed for row in assert_matches_brute_force(result_df, 50)) == 150
    )


def test_handles_empty_input(spark):
    assert remove_seen_passages(documents(spark, [])).count() == 0
