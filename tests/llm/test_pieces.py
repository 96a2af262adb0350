"""Tests for BPE-dropout: round trips, and comparisons with a reference implementation and SentencePiece."""

import os
import random

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64
from sentencepiece import SentencePieceProcessor

from candlemill.errors import ConfigError
from candlemill.llm.arrays import HASH_MULTIPLIER, mix64
from candlemill.llm.pieces import PieceTokenizer
from candlemill.runtime import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

RNG = random.Random(0)
TEXTS = [
    *(text and text[:200] for text in EDGE_CASE_TEXTS),
    "  Two leading, three   inner and a trailing space ",
    "Internationalization isn't <s>special</s>: <0x41> <unk>\n\tdef f(x):\r\n"
    + " " * 90
    + "return 1e-5",
    "thereinterpretation" * 7,
    *(generate_text(seed, 25, lang) for seed, lang in enumerate(["aa", "bb", "cc"])),
    *("".join(RNG.choices("eert ahn.=-é🙂", k=length)) for length in range(1, 80)),
    *("".join(RNG.choices("eart", k=length)) for length in range(1, 70)),
]


@pytest.fixture(scope="module")
def model():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )


@pytest.fixture(scope="module")
def tokenizer(spark):
    return PieceTokenizer(spark)


def piece_to_ids(model, piece):
    piece_id = model.piece_to_id(piece)
    return (
        [piece_id]
        if piece_id
        else [model.piece_to_id(f"<0x{byte:02X}>") for byte in piece.encode()]
    )


def reference_bpe_encode(model, text, key, dropout):
    """Encode ``text`` by repeatedly applying its highest-scoring merge, skipping merges rejected by dropout."""
    pieces = list(enumerate(f" {text}".replace(" ", "▁")))
    dropped_merges = set()
    while True:
        merges = [
            (pos, model.piece_to_id(left + right))
            for (pos, left), (_, right) in zip(pieces, pieces[1:])
        ]
        candidates = [
            (-model.get_score(merge[1]), i)
            for i, merge in enumerate(merges)
            if merge[1] and merge not in dropped_merges
        ]
        if not candidates:
            return [
                piece_id
                for _, piece in pieces
                for piece_id in piece_to_ids(model, piece)
            ]
        _, best_idx = min(candidates)
        pos, merged_id = merges[best_idx]
        merge_hash = mix64(
            np.array(
                [((key + pos) * int(HASH_MULTIPLIER) + merged_id) % 2**64], np.uint64
            )
        )[0]
        if int(merge_hash) >> 32 < int(dropout * 2**32):
            dropped_merges.add((pos, merged_id))
        else:
            pieces[best_idx : best_idx + 2] = [
                (pos, pieces[best_idx][1] + pieces[best_idx + 1][1])
            ]


def test_ids_and_counts_match_sentencepiece_without_dropout(spark, tokenizer, model):
    texts = [*TEXTS, *EDGE_CASE_TEXTS]
    encoded_df = documents(spark, texts).select(
        "doc_id", tokenizer.encode("text", "doc_id", 0), tokenizer.count("text")
    )
    expected = [None if text is None else model.encode(text) for text in texts]
    assert [row[1:] for row in collect_by_id(encoded_df)] == [
        (ids, len(ids or [])) for ids in expected
    ]


@pytest.mark.parametrize("dropout", [0.1, 0.5, 1.0])
def test_dropout_matches_reference_implementation(spark, tokenizer, model, dropout):
    encoded_df = documents(spark, filter(None, TEXTS)).select(
        "text",
        xxhash64(lit(3), "doc_id"),
        tokenizer.encode("text", "doc_id", dropout, seed=3),
    )
    for text, key, ids in encoded_df.collect():
        assert ids == reference_bpe_encode(model, text, key, dropout)
        assert model.decode(ids) == text


def test_encode_decode_round_trip_is_lossless(spark, tokenizer):
    texts = [
        *TEXTS,
        *EDGE_CASE_TEXTS,
        "▁marks▁ ▁",
        "\ufeff\ufffd\U0010ffff",
        generate_text(1, 300_000),
    ]
    docs_df = with_conflicting_columns(documents(spark, texts))
    decoded_df = docs_df.withColumn(
        "back", tokenizer.decode(tokenizer.encode("text", "doc_id", 0.3))
    )
    assert [row.back for row in collect_by_id(decoded_df)] == texts
    assert_columns_preserved(decoded_df)


def test_segmentations_vary_with_seed_and_key_only(spark, tokenizer):
    docs_df = documents(spark, [generate_text(1, 200)] * 5, [1, 1, 2, None, None])

    def encode_docs(df, seed):
        return [
            tuple(row[1])
            for row in collect_by_id(
                df.select("doc_id", tokenizer.encode("text", "doc_id", seed=seed))
            )
        ]

    assert encode_docs(docs_df, 0) == encode_docs(docs_df.coalesce(1), 0)
    assert len({*encode_docs(docs_df, 0), *encode_docs(docs_df, 1)}) == 6


def test_decode_tolerates_special_and_invalid_ids(spark, tokenizer, model):
    word_ids = model.encode("word")
    partial_utf8_id = model.piece_to_id("<0xC3>")
    ids = [[1, *word_ids, None, -4, 10**9, 2], [partial_utf8_id], [], None]
    ids_df = create_local_df(spark, enumerate(ids), "doc_id int, ids array<int>")
    assert [
        row[1]
        for row in collect_by_id(ids_df.select("doc_id", tokenizer.decode("ids")))
    ] == ["word", "\ufffd", "", None]


@pytest.mark.parametrize("texts", [[], [None], [""]])
def test_handles_null_and_empty_input(spark, tokenizer, texts):
    round_trip_col = tokenizer.decode(tokenizer.encode("text", "doc_id"))
    result_df = documents(spark, texts).select(round_trip_col, tokenizer.count("text"))
    assert [tuple(row) for row in result_df.collect()] == [(text, 0) for text in texts]


def test_rejects_out_of_range_dropout(tokenizer):
    with pytest.raises(ConfigError):
        tokenizer.encode("text", "doc_id", 1.5)
