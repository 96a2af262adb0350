"""Tests for near-duplicate grouping, checked against brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from candlemill.errors import ConfigError
from candlemill.llm import near_duplicates
from candlemill.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    collect_by_id,
    documents,
    replace_words,
    generate_text,
    with_conflicting_columns,
)


def brute_force_groups(texts, shingle_size=5, threshold=Fraction(3, 4)):
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingles = [
        {
            tuple(words[pos : pos + shingle_size])
            for pos in range(max(len(words) - shingle_size + 1, 1))
        }
        - {()}
        for words in tokenized
    ]
    labels = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        overlap = len(shingles[i] & shingles[j])
        if overlap and overlap >= threshold * (
            len(shingles[i]) + len(shingles[j]) - overlap
        ):
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (doc_id, len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def collect_duplicate_groups(spark, texts, **options):
    return [
        tuple(row)
        for row in collect_by_id(
            find_near_duplicate_groups(
                documents(spark, texts), SimilarityConfig(**options)
            )
        )
    ]


@pytest.mark.parametrize("block_size", [512, 7])
def test_matches_brute_force_on_clusters_chains_and_boilerplate(
    spark, cluster_like, block_size
):
    original = generate_text(1, 400)
    boilerplate = generate_text(2, 150, "bb")
    chain = [generate_text(3, 300)]
    for seed in range(14):
        chain.append(replace_words(chain[-1], seed, 7))
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[
            "ONE",
            "Ärger im Büro",
            "ärger im büro",
            original.upper(),
            original.replace(" ", "\r\n"),
        ],
        *(replace_words(original, seed, 1 + seed % 16) for seed in range(90)),
        *(
            f"{boilerplate} {generate_text(seed, seed % 70 + 12)}"
            for seed in range(100, 190)
        ),
        *chain,
        generate_text(4, 150_000),
        replace_words(generate_text(4, 150_000), 0, 3000),
    ]
    random.Random(0).shuffle(texts)
    assert collect_duplicate_groups(
        spark, texts, block_size=block_size
    ) == brute_force_groups(texts)


def test_shared_boilerplate_does_not_trigger_pairwise_comparison(spark, monkeypatch):
    original_compare = near_duplicates._compare
    probe_counts = []

    def compare_spy(members_df, *args):
        probe_counts.append(members_df.filter("probes").count())
        return original_compare(members_df, *args)

    monkeypatch.setattr(near_duplicates, "_compare", compare_spy)
    texts = [
        f"{generate_text(0, 100, 'bb')} own{seed} {generate_text(seed, 5 + seed % 50)}"
        for seed in range(300)
    ]
    assert collect_duplicate_groups(spark, texts) == brute_force_groups(texts)
    assert sum(probe_counts) < 20


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        " ".join(f"{prefix}{i}" for i in range(n_shingles + 4))
        for prefix, n_shingles in zip("aabb", (400, 300, 400, 299))
    ]
    assert [row[2] for row in collect_duplicate_groups(spark, texts)] == [0, 0, 2, 3]


def test_custom_shingle_size_and_threshold(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choices("abcdef", k=rng.randint(0, 16))) for _ in range(250)]
    assert collect_duplicate_groups(
        spark, texts, shingle_words=2, threshold=0.5, block_size=9
    ) == brute_force_groups(texts, 2, Fraction(1, 2))


def test_handles_null_and_duplicate_ids_and_extra_columns(spark):
    text_a = generate_text(1, 60)
    text_b = generate_text(2, 60)
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [text_a, text_a, text_b, text_b, text_b, text_a],
            [1, 1, 1, 2, 2, None],
        ),
        "kept",
    )
    assert [
        row.component_id for row in collect_by_id(find_near_duplicate_groups(docs_df))
    ] == [1, 1, 1, 1, 1, None]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert_columns_preserved(deduplicated_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [row.doc_id for row in collect_by_id(deduplicated_df)] == [1, 1, 1, None]


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert collect_duplicate_groups(spark, []) == []
    with pytest.raises(ConfigError):
        SimilarityConfig(threshold=0)
