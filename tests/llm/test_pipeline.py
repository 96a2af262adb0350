"""Tests for the corpus pipeline on handcrafted cases. All texts, including the toxic one, are synthetic."""

import pytest
from pyspark.sql.functions import col, length, lit

import corpus_pipeline
from candlemill.runtime import create_local_df
from tests.llm.corpus import (
    assert_columns_preserved,
    collect_by_id,
    replace_words,
    generate_text,
    with_conflicting_columns,
)

PASSAGE = generate_text(500, 60)
CLEAN_DOCS = [
    (doc_id, generate_text(doc_id, 200, lang), lang)
    for doc_id, lang in enumerate(["aa", "bb"] * 15)
]
EDGE_CASE_DOCS = [
    (100, None, "aa"),
    (101, "", None),
    (102, "12 34", "bb"),
    (110, generate_text(110, 80) + ". You stupid idiot.", "aa"),
    (120, CLEAN_DOCS[0][1], "aa"),
    (121, replace_words(CLEAN_DOCS[1][1], 0, 2), "bb"),
    (130, f"{generate_text(130, 90)} one {PASSAGE}", "aa"),
    (131, f"{PASSAGE} two {generate_text(131, 100_000)}", None),
    (None, generate_text(140, 70), "aa"),
    CLEAN_DOCS[5],
]


def write_tables(spark, data_dir, rows):
    docs_df = create_local_df(spark, rows, "doc_id long, text string, lang string")
    docs_df = docs_df.withColumns(
        {"source": lit(None).cast("string"), "n_chars": length("text").cast("long")}
    )
    docs_df = with_conflicting_columns(
        docs_df,
        "score",
        "predicted",
        "rejected",
        "kept",
        "row",
        "n_removed",
        "n_tokens",
    )
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    labels_df = docs_df.select(
        "doc_id", (col("doc_id") == 110).cast("int").alias("toxic")
    )
    labels_df.write.parquet(str(data_dir / "labels.parquet"))
    return spark.read.parquet(str(data_dir / "documents.parquet"))


def test_each_stage_drops_expected_documents(spark, tmp_path):
    docs_df = write_tables(spark, tmp_path, CLEAN_DOCS + EDGE_CASE_DOCS)
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        result_df = spark.read.parquet(str(tmp_path / name))
        assert result_df.dtypes == docs_df.dtypes
        assert_columns_preserved(result_df)
        dropped_ids[name] = [
            row.doc_id
            for row in collect_by_id(
                docs_df.select("doc_id").exceptAll(result_df.select("doc_id"))
            )
        ]
        docs_df = result_df
    assert dropped_ids == {
        "language_id": [100, 101, 102],
        "toxicity": [110],
        "near_dedup": [120, 121],
        "substring_dedup": [],
    }

    expected = {doc_id: text for doc_id, text, _ in CLEAN_DOCS + EDGE_CASE_DOCS} | {
        131: f"two {generate_text(131, 100_000)}"
    }
    rows = docs_df.collect()
    assert all(
        row.text == expected[row.doc_id] and row.n_chars == len(row.text)
        for row in rows
    )
    batched_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {row.doc_id for row in batched_rows if row.batch_id is not None} == {
        row.doc_id for row in rows
    }


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[1:]])
def test_downstream_stages_keep_null_and_empty_texts(spark, tmp_path, stage):
    docs_df = write_tables(
        spark,
        tmp_path,
        [(1, None, None), (2, None, None), (3, "", "aa"), (4, "", "aa")],
    )
    assert [
        row.doc_id for row in collect_by_id(stage(spark, docs_df, str(tmp_path)))
    ] == [1, 2, 3, 4]


def test_missing_language_labels_warn_and_keep_texts_with_letters(spark, tmp_path):
    docs_df = write_tables(
        spark,
        tmp_path,
        [
            (1, generate_text(1, 50), None),
            (2, "漢字", None),
            (3, "12", None),
            (4, None, None),
        ],
    )
    with pytest.warns(UserWarning, match="no language"):
        result_df = corpus_pipeline.keep_identified(spark, docs_df, str(tmp_path))
    assert result_df.dtypes == docs_df.dtypes
    assert [row.doc_id for row in collect_by_id(result_df)] == [1, 2]


def test_handles_empty_corpus(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    with pytest.warns(UserWarning, match="no language"):
        assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
