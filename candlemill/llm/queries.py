"""Queries that apply the corpus operators to the ``documents``, ``labels`` and ``embeddings`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from candlemill.llm.language import LanguageModel
from candlemill.llm.near_duplicates import find_near_duplicate_groups
from candlemill.llm.packing import plan_batches
from candlemill.llm.passages import remove_seen_passages
from candlemill.llm.pieces import PieceTokenizer
from candlemill.llm.repeats import remove_repeated_substrings
from candlemill.llm.search import quantize, find_top_inner_products
from candlemill.llm.toxicity import ToxicityModel
from candlemill.sources.tables import read_table


def held_out() -> Column:
    """Return a predicate for the 25% of ``doc_id`` values held out from training for model evaluation."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 400-byte substrings and return per-document removal statistics."""
    return remove_repeated_substrings(
        _read_documents(spark, data_dir), min_bytes=400
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def seen_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 50-word passages, keeping each in its first document, and return per-document statistics."""
    kept_text = coalesce("kept_text", lit(""))
    normalized_text = trim(
        regexp_replace(
            kept_text, r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " "
        )
    )
    deduplicated = remove_seen_passages(_read_documents(spark, data_dir), window=50)
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def dropout_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with 10% BPE-dropout and flag whether the ids decode to the original text."""
    tokenizer = PieceTokenizer(spark)
    encoded = _read_documents(spark, data_dir).withColumn(
        "piece_ids", tokenizer.encode("text", "doc_id", dropout=0.1)
    )
    round_trip = (
        tokenizer.decode("piece_ids").eqNullSafe(col("text")).alias("round_trip")
    )
    return encoded.select(
        "doc_id", array_size("piece_ids").alias("n_pieces"), "piece_ids", round_trip
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours by inner product for every 100th embedding, excluding self-matches."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding").alias("vector")
    )
    return find_top_inner_products(
        vectors.filter(col("vec_id") % 100 == 0), vectors, k=10
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a grammar whose weights are fitted on the training labels."""
    docs = _read_documents(spark, data_dir)
    model = ToxicityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~held_out())
    )
    return model.score(docs, threshold=0.3).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        "predicted",
        size("clauses").alias("n_clauses"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is kept as the group's representative."""
    return find_near_duplicate_groups(_read_documents(spark, data_dir))


def length_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every token sequence in the corpus to a batch and slot."""
    docs = _read_documents(spark, data_dir)
    return plan_batches(
        docs.select("doc_id", PieceTokenizer(spark).count("text").alias("n_tokens"))
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language using dictionaries built from the training split."""
    docs = _read_documents(spark, data_dir)
    predictions = LanguageModel.fit(docs.filter(~held_out())).identify(docs)
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")
