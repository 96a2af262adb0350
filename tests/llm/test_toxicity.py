"""Test the abuse grammar and its fitted weights. All abusive sentences and words are synthetic test data."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from candlemill.llm.abuse_grammar import HIT, build_abuse_grammar
from candlemill.llm.toxicity import ToxicityModel
from candlemill.runtime import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    assert_columns_preserved,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, toxic int"

EXPECTED_LABELS = {
    "You are an idiot.": 1,
    "YOU’RE A MORON!": 1,
    "What a pathetic, worthless clown": 1,
    "Take out the trash.": 0,
    "Thank you. Take out the trash.": 0,
    "You are not an idiot.": 0,
    "No, you idiot.": 1,
    "You are not clever but stupid.": 1,
    "She said you are an idiot.": 0,
    'He wrote: "you pathetic loser"': 0,
    "I said you are an idiot.": 1,
    "She said hello. You are an idiot.": 1,
    "I will kill you.": 1,
    "You can kill the stalled process.": 0,
    "I would never hurt you.": 0,
    "The suspect threatened to shoot them.": 0,
    "Your idiotypic antibodies are skilled.": 0,
}


def test_predictions_depend_on_clause_context(spark):
    rows = collect_by_id(ToxicityModel().score(documents(spark, EXPECTED_LABELS)))
    assert {row.text: row.predicted for row in rows} == EXPECTED_LABELS
    multi_clause_row = next(
        row for row in rows if row.text.startswith("She said hello")
    )
    assert [
        multi_clause_row.text[clause.start : clause.end]
        for clause in multi_clause_row.clauses
    ] == [" You are an idiot"]


def test_hit_weights_equal_sum_over_all_paths():
    grammar = build_abuse_grammar()
    rng = random.Random(0)
    for _ in range(300):
        symbols = rng.choices(
            [symbol for symbol in grammar.alphabet if symbol != HIT],
            k=rng.randint(0, 12),
        )
        paths = [(start, 1.0, ()) for start in grammar.starts]
        for symbol in symbols:
            paths = [
                (arc.target, weight * arc.weight, (*outputs, arc.output))
                for state, weight, outputs in paths
                for arc in grammar.arcs[state][symbol]
            ]
        expected = Counter()
        for state, weight, outputs in paths:
            if grammar.finals[state]:
                expected[outputs.index(HIT)] += weight * grammar.finals[state]
        assert grammar.weights_of(HIT, symbols) == pytest.approx(expected)


def test_fit_learns_insults_in_unknown_language(spark):
    rng, texts = random.Random(0), []
    for doc_id in range(600):
        words = generate_text(doc_id, rng.randint(20, 200)).split()
        for _ in range(rng.randint(2, 5) if doc_id % 7 == 0 else 0):
            words.insert(
                rng.randrange(len(words)),
                rng.choice(["zorg", "vlek"]) + rng.choice(SYLLABLES["aa"]) + ".",
            )
        texts.append(" ".join(words) + (" trash trash" if doc_id % 5 == 0 else ""))
    docs_df = documents(spark, texts)
    labels_df = create_local_df(
        spark, [(doc_id, int(doc_id % 7 == 0)) for doc_id in range(400)], LABEL_SCHEMA
    )
    model = ToxicityModel.fit(docs_df, labels_df, max_examples=350)
    assert {"zorg+", "vlek+"} <= set(model.weights)
    holdout_rows = model.score(docs_df.filter(col("doc_id") >= 400)).collect()
    assert sum(
        row.predicted == (row.doc_id % 7 == 0) for row in holdout_rows
    ) >= 0.99 * len(holdout_rows)
    assert (
        ToxicityModel.fit(
            docs_df.union(docs_df).repartition(5),
            labels_df.union(labels_df),
            max_examples=350,
        )
        == model
    )


def test_handles_edge_case_texts_labels_and_conflicting_columns(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 200_000) + ". You idiot",
        "idiot " * 20_000,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*texts, "fine"], [*range(len(texts)), None]), "score", "toxic"
    )
    labels_df = create_local_df(
        spark,
        [(None, 1), (0, 1), (1, 0), (2, 0), (3, None), (8, 0), (8, 1), (9, 1), (99, 1)],
        LABEL_SCHEMA,
    )
    scored_df = ToxicityModel.fit(
        docs_df, with_conflicting_columns(labels_df, "text")
    ).score(docs_df)
    assert_columns_preserved(scored_df)
    rows = collect_by_id(scored_df)
    assert [row.predicted for row in rows] == [0] * len(EDGE_CASE_TEXTS) + [1, 1, 0]
    assert all(0 <= row.score <= 1 for row in rows)


def test_fit_on_empty_input_returns_default_model(spark):
    empty_df = documents(spark, [])
    model = ToxicityModel.fit(empty_df, create_local_df(spark, [], LABEL_SCHEMA))
    assert model == ToxicityModel()
    assert model.score(empty_df).count() == 0
