"""Tests for the built-in corpus queries on edge cases and the shared dataset, using reference SQL or holdout accuracy."""

import hashlib
import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, bool_and, col, expr, when

from candlemill.llm import queries, sql
from candlemill.runtime import create_local_df
from candlemill.sources.tables import read_table
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_words,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_TEXTS * 2,
            generate_text(1, 200),
            replace_words(generate_text(1, 200), 1, 1).replace(" ", " \n"),
        ],
    )
    vectors = [
        (0, [1.0, 0.5]),
        (1, [-0.3, 0.1]),
        (2, [-0.3, 0.1]),
        (3, [None, 1.0]),
        (4, [math.inf, 1.0]),
        (100, None),
    ]
    tables = {
        "documents": docs_df.withColumn("lang", when(col("doc_id") > 3, "aa")),
        "labels": create_local_df(spark, [(0, 0), (3, None)], "doc_id long, toxic int"),
        "embeddings": create_local_df(
            spark, [*vectors, (5, [1e9, 0.0])], "vec_id long, embedding array<float>"
        ),
    }
    for name, df in tables.items():
        pq.write_table(
            with_conflicting_columns(df, "held_out", "score").toArrow(),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


@pytest.mark.parametrize("data_set", ["odd_corpus", "sample_market"])
@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.seen_passages, sql.SEEN_PASSAGES),
        (queries.nearest_vectors, sql.NEAREST_VECTORS),
        (queries.near_duplicates, sql.NEAR_DUPLICATES),
    ],
    ids=["passages", "vectors", "near copies"],
)
def test_queries_match_reference_sql(spark, request, data_set, query, statement):
    data_dir = request.getfixturevalue(data_set)
    assert_same_rows(query(spark, data_dir), run_sql(statement, data_dir))


def test_null_text_produces_row_with_default_values(spark, odd_corpus):
    def get_first_row(query):
        return collect_by_id(query(spark, odd_corpus))[0]

    assert get_first_row(queries.repeated_bytes) == (
        0,
        0,
        0,
        0,
        hashlib.sha256().hexdigest(),
    )
    assert get_first_row(queries.languages) == (0, False, "und", 0.0, True)
    assert get_first_row(queries.toxicity_scores) == (
        0,
        False,
        pytest.approx(0.018, abs=0.001),
        0,
        0,
    )
    assert get_first_row(queries.dropout_pieces) == (0, None, None, True)
    assert get_first_row(queries.length_batches) == (0, 0, 0, None, None, None, None)


def test_substring_dedup_threshold_counts_bytes_not_words(spark, tmp_path):
    # Two synthetic 60-word passages, 299 and 479 bytes long.
    short, long = (
        " ".join(f"{prefix}{i:02}" for i in range(60)) for prefix in ("ka", "kashi")
    )
    texts = [
        f"<{short}<",
        f">{short}>",
        f"<{long}<",
        f">{long}>",
        generate_text(1, 200),
    ]
    pq.write_table(documents(spark, texts).toArrow(), tmp_path / "documents.parquet")
    rows = collect_by_id(queries.repeated_bytes(spark, str(tmp_path)))
    assert [row.n_bytes for row in rows] == [len(text) for text in texts]
    assert [(row.n_removed, row.n_spans) for row in rows] == [
        (0, 0),
        (0, 0),
        (479, 1),
        (479, 1),
        (0, 0),
    ]
    expected_texts = [*texts[:2], "<<", ">>", texts[4]]
    assert [row.kept_sha256 for row in rows] == [
        hashlib.sha256(text.encode()).hexdigest() for text in expected_texts
    ]


def get_holdout_fraction(spark, data_dir, query, table_name, condition):
    holdout_df = (
        query(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, table_name), "doc_id")
    )
    return holdout_df.agg(avg(expr(condition).cast("double"))).first()[0]


def test_language_holdout_accuracy(spark, sample_market):
    assert (
        get_holdout_fraction(
            spark, sample_market, queries.languages, "documents", "lang_pred = lang"
        )
        >= 0.98
    )


def test_toxicity_holdout_accuracy(spark, sample_market):
    assert (
        get_holdout_fraction(
            spark, sample_market, queries.toxicity_scores, "labels", "predicted = toxic"
        )
        >= 0.95
    )


def test_all_documents_round_trip_with_dropout(spark, sample_market):
    assert (
        queries.dropout_pieces(spark, sample_market)
        .agg(bool_and("round_trip"))
        .first()[0]
    )
