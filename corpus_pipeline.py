"""Training data pipeline: language ID, toxicity filtering, near-duplicate removal, substring dedup and packing.

Each stage consumes the previous stage's output. All but the last preserve their input columns,
including any extra ones, and every stage accepts an empty DataFrame.
"""

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from candlemill.llm.frames import Workspace
from candlemill.llm.language import LanguageModel
from candlemill.llm.near_duplicates import drop_near_duplicates
from candlemill.llm.packing import plan_batches
from candlemill.llm.passages import remove_seen_passages
from candlemill.llm.pieces import PieceTokenizer
from candlemill.llm.queries import held_out
from candlemill.llm.toxicity import ToxicityModel
from candlemill.sources.tables import read_table


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be identified, including null texts and texts with no letters.

    The model is trained on rows with a ``lang`` label; unlabeled rows are still classified.
    Duplicate rows are kept or dropped together. If no language can be learned, there are no score
    margins to filter on, so this warns and keeps every text that contains a letter.
    """
    model = LanguageModel.fit(docs.filter(~held_out()))
    if not model.dictionaries:
        warnings.warn(
            "no language could be learned, so only texts without a letter are dropped",
            stacklevel=2,
        )
        return docs.filter(col("text").rlike(r"\p{L}"))
    return model.identify(_wrap_rows(docs)).filter(~col("rejected")).select("row.*")


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the ``labels`` table. Null and empty texts are kept."""
    model = ToxicityModel.fit(
        docs, read_table(spark, sf_dir, "labels").filter(~held_out())
    )
    return model.score(_wrap_rows(docs)).filter(col("predicted") == 0).select("row.*")


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the rows with the lowest ID in each near-duplicate cluster. Rows with no ID or no words are kept."""
    return drop_near_duplicates(docs)


def cut_seen_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that appear in a document with a lower ID, and recompute ``n_chars`` for changed rows.

    No rows are dropped, even if all their text is removed. Null texts remain null.
    """
    cleaned = remove_seen_passages(_wrap_rows(docs))
    row = col("row").withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", length("kept_text").cast(docs.schema["n_chars"].dataType)
        )
    return cleaned.select(
        when(col("n_removed") > 0, row).otherwise(col("row")).alias("row")
    ).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each token sequence to a batch. A null or empty text produces one row with no batch."""
    return plan_batches(
        docs.select("doc_id", PieceTokenizer(spark).count("text").alias("n_tokens"))
    )


STAGES = [
    ("language_id", keep_identified),
    ("toxicity", keep_civil),
    ("near_dedup", keep_first_copies),
    ("substring_dedup", cut_seen_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing intermediate results as Parquet to the shared directory."""
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with Workspace(spark) as workspace:
        for _, stage in cleaning_stages:
            docs = workspace.store(stage(spark, docs, sf_dir))
        return workspace.keep(final_stage(spark, docs, sf_dir))


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest all columns in a ``row`` struct so operator outputs cannot overwrite them."""
    return docs.select("doc_id", "text", struct("*").alias("row"))
