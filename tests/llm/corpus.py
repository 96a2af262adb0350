"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from candlemill.runtime import create_local_df

SYLLABLES = {
    "aa": "ka ki ku na ni nu ma mi mu ta ti tu sa shi".split(),
    "bb": "bor del gro ven dre old berg zer pro fel".split(),
    "cc": "ля жи ще до вы про ст ой че ба".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "ÄÖ 漢字 🙂\x00x y\x1fz",
    "a" * 3000,
    "ha " * 900,
    "x" * 70 + " y",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "value key start end count block label text_no text_key set_no number first windows _held a.b".split()


def generate_text(seed: int, n_words: int, lang: str = "aa") -> str:
    """Generate ``n_words`` random words in a synthetic language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def replace_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in ``text`` with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"edit{seed}x{pos}"
    return " ".join(words)


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Create a multi-partition DataFrame with ``doc_id`` and ``text`` columns."""
    rows = list(enumerate(texts) if ids is None else zip(ids, texts, strict=True))
    return create_local_df(spark, rows, "doc_id long, text string").repartition(3)


def with_conflicting_columns(df: DataFrame, *output_cols: str) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns and with ``output_cols``."""
    return df.select(
        "*",
        *(lit("extra").alias(name) for name in [*CONFLICTING_COLUMNS, *output_cols]),
    )


def assert_columns_preserved(df: DataFrame) -> None:
    """Assert that the ``CONFLICTING_COLUMNS`` are unchanged and that all column names are unique."""
    table = df.toArrow()
    assert len({name.lower() for name in table.column_names}) == table.num_columns
    assert {
        value for name in CONFLICTING_COLUMNS for value in table[name].to_pylist()
    } == {"extra"}


def collect_by_id(df: DataFrame) -> list:
    """Collect rows sorted by ``doc_id``, with nulls last."""
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))
