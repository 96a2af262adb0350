"""Tests for language identification, evaluated on held-out texts."""

import pytest
from pyspark.sql.functions import col, lit

from candlemill.errors import ConfigError
from candlemill.llm.language import LanguageModel
from candlemill.runtime import create_local_df
from tests.llm.corpus import (
    SYLLABLES,
    assert_columns_preserved,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

LANGUAGES = list(SYLLABLES)


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (lang, generate_text(seed, 100, lang))
        for seed, lang in enumerate(LANGUAGES * 30)
    ]
    rows += [(None, "words"), ("aa", None), ("aa", ""), ("dd", "123")]
    return create_local_df(spark, rows, "lang string, text string")


@pytest.fixture(scope="module")
def model(examples):
    return LanguageModel.fit(with_conflicting_columns(examples, "draw", "word"))


def test_identifies_unseen_texts_of_any_length_and_case(spark, model):
    langs = LANGUAGES * 40
    texts = [generate_text(1000 + i, 8 + i, lang) for i, lang in enumerate(langs)]
    texts[:3] = (
        texts[0].upper().replace(" ", "!! "),
        texts[1].replace(" ", " | 42 | "),
        generate_text(1, 200_000, "cc"),
    )
    rows = collect_by_id(model.identify(documents(spark, texts)))
    assert [row.lang_pred for row in rows] == langs
    assert all(0 < row.score <= 1 and not row.rejected for row in rows)


def test_prediction_uses_full_text(spark, model):
    text = f"{generate_text(1, 100, 'aa')} {generate_text(2, 1500, 'bb')}"
    assert model.identify(documents(spark, [text])).first().lang_pred == "bb"


def test_rejects_texts_without_letters_and_low_margin_predictions(spark, model):
    texts = [None, "", "12 … 🙂", "ελληνικά γράμματα"]
    docs_df = with_conflicting_columns(
        documents(spark, texts * 2, [0, 1, 2, None] * 2), "Score"
    )
    predictions_df = model.identify(docs_df)
    assert_columns_preserved(predictions_df)
    predictions = [
        (row.lang_pred, row.score, row.rejected)
        for row in collect_by_id(predictions_df)
    ]
    assert predictions == [("und", 0.0, True)] * 6 + [("aa", 0.0, True)] * 2


def test_fit_limits_model_size_and_ignores_row_order_and_duplicates(examples):
    small_model = LanguageModel.fit(examples, docs_per_language=5, dictionary_bytes=500)
    assert list(small_model.dictionaries) == LANGUAGES
    assert all(
        450 < len(dictionary) <= 500 for dictionary in small_model.dictionaries.values()
    )
    assert (
        LanguageModel.fit(examples.union(examples).repartition(7), 5, 500)
        == small_model
    )


def test_fit_with_zero_one_and_too_many_languages(spark, examples):
    docs_df = documents(spark, ["some words"])
    assert LanguageModel.fit(examples.limit(0)).identify(docs_df).first()[2:] == (
        "und",
        0.0,
        True,
    )
    monolingual_model = LanguageModel.fit(examples.filter(col("lang") == "bb"))
    assert monolingual_model.identify(docs_df).first()[2:] == ("bb", 1.0, False)
    assert monolingual_model.identify(docs_df.limit(0)).count() == 0
    tiny_model = LanguageModel.fit(
        create_local_df(spark, [("aa", "a"), ("bb", "b")], "lang string, text string")
    )
    assert tiny_model.identify(docs_df).first().rejected
    with pytest.raises(ConfigError):
        LanguageModel.fit(
            spark.range(300).select(
                col("id").cast("string").alias("lang"), lit("a").alias("text")
            )
        )
