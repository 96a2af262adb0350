"""Test closed syncmer extraction against its definition, and syncmer-based text matching."""

import zlib

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from candlemill.llm.syncmers import (
    anchors,
    dice_similarity,
    parse_fingerprint,
    find_shared_passages,
    with_fingerprints,
)
from candlemill.runtime import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)


def make_anchor_pairs(spark, rows):
    pairs_df = create_local_df(spark, rows, "pair_id int, left string, right string")
    return pairs_df.select(
        "pair_id", anchors("left").alias("left"), anchors("right").alias("right")
    )


@pytest.mark.parametrize(("k", "s"), [(40, 7), (36, 5), (20, 4), (9, 3), (3, 1)])
def test_anchors_match_closed_syncmer_definition(spark, k, s):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 300),
        generate_text(2, 200, "cc"),
        *(generate_text(3, 20)[:length] for length in range(1, 60)),
    ]
    encoded = [(text or "").encode() for text in texts]
    smers = {
        (data[offset : offset + s],) for data in encoded for offset in range(len(data))
    }
    hashed_df = create_local_df(spark, smers, "smer binary").select(
        "smer", F.hash("smer")
    )
    hash_by_smer = {bytes(smer): value for smer, value in hashed_df.collect()}

    def is_closed_syncmer(kmer):
        hashes = [
            hash_by_smer[kmer[offset : offset + s]] for offset in range(k - s + 1)
        ]
        return min(hashes) in (hashes[0], hashes[-1])

    result_df = with_fingerprints(
        with_conflicting_columns(documents(spark, texts), "hash", "Fingerprint"),
        k=k,
        s=s,
    )
    assert_columns_preserved(result_df)
    rows = collect_by_id(result_df.withColumn("back", parse_fingerprint("fingerprint")))
    for data, row in zip(encoded, rows, strict=True):
        kmers = (data[offset : offset + k] for offset in range(len(data) - k + 1))
        closed_syncmers = [
            (offset, zlib.crc32(kmer))
            for offset, kmer in enumerate(kmers)
            if is_closed_syncmer(kmer)
        ]
        assert [tuple(anchor) for anchor in row.anchors] == (
            closed_syncmers or [(0, zlib.crc32(data))]
        )
        assert row.back == row.anchors


def test_dice_similarity_reflects_text_overlap(spark):
    first, second, third = (generate_text(seed, 400) for seed in range(3))
    rows = [
        (0, first, first),
        (1, first + second, third + first),
        (2, first, second),
        (3, None, ""),
        (4, "a", "b"),
    ]
    scores = (
        make_anchor_pairs(spark, rows)
        .select("pair_id", dice_similarity(col("left"), col("right")))
        .collect()
    )
    assert [score for _, score in sorted(scores)] == [
        1,
        pytest.approx(0.5, abs=0.07),
        0,
        1,
        0,
    ]


def test_finds_shared_passage_at_different_offsets(spark):
    passage = generate_text(1, 100)
    prefix = generate_text(2, 100_000, "bb")
    rows = [
        (None, prefix + passage, "Note: " + passage + generate_text(3, 50, "cc"))
    ] * 2
    rows += [(2, "a" * 5000, "a" * 4000), (3, None, "x")]
    matches = {
        row.pair_id: row
        for row in find_shared_passages(
            with_conflicting_columns(make_anchor_pairs(spark, rows), "hash")
        ).collect()
    }
    assert set(matches) == {None, 2}
    assert matches[None].left_start - len(prefix) == matches[None].right_start - len(
        "Note: "
    )
    assert len(passage) - 2 * 33 < matches[None].n_bytes <= len(passage)
    assert matches[2].n_bytes == 4000


def test_uses_no_python_udfs_and_handles_empty_input(spark, capsys):
    result_df = with_fingerprints(documents(spark, ["a"]))
    result_df.withColumn(
        "same", dice_similarity(col("anchors"), col("anchors"))
    ).explain()
    assert "Python" not in capsys.readouterr().out
    assert find_shared_passages(make_anchor_pairs(spark, [])).count() == 0
