"""Compression-based language identification: pick the language whose dictionary compresses a text best.

Each language is modelled by a zstandard raw-content dictionary of its most frequent words. Using
word lists instead of running text avoids bias towards a language whose sample happens to contain a
widely duplicated passage. Case, digits and punctuation carry little signal and are removed first.
"""

import string
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import pyarrow as pa
import regex
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_distinct,
    array_join,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract_all,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from candlemill.errors import ConfigError
from candlemill.llm.frames import make_arrow_udf, with_struct_fields
from candlemill.runtime import create_local_df

UNDETERMINED = "und"

_MAX_LANGUAGES = 256
_MAX_WORD_LENGTH = 32
_LEVEL, _SHORTEST_MATCH = 6, 4
# Compress in independent blocks, or a long text would match against itself instead of the dictionary.
_BLOCK_BYTES = 1024
# Without compressible padding, very short texts would be stored raw, at the same size for every language.
_PADDING = bytes(64)

_LETTER_PATTERN = regex.compile(r"\p{L}")
_LETTER_TRANSLATION_TABLE = bytes(
    code if code > 0x7F or chr(code) in string.ascii_letters else 0x20
    for code in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """Language identification model with one raw-content dictionary per language."""

    dictionaries: Mapping[str, bytes]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        docs_per_language: int = 1000,
        dictionary_bytes: int = 1 << 17,
    ) -> Self:
        """Fit on the ``text`` and ``lang`` columns, using up to ``docs_per_language`` distinct texts per language.

        Sampling is by text hash, so row order and duplicate rows do not affect the result.
        Rows with a null in either column are ignored, as are languages with no words. At most
        256 languages are accepted, which caps the model size at 256 times ``dictionary_bytes``.
        """
        hashed_df = (
            examples.select("lang", "text")
            .dropna()
            .withColumn("draw", xxhash64("text"))
        )
        text_counts = hashed_df.groupBy("lang").agg(
            approx_count_distinct("draw").alias("texts")
        )
        count_rows = text_counts.take(_MAX_LANGUAGES + 1)
        if len(count_rows) > _MAX_LANGUAGES:
            raise ConfigError(f"lang has more than {_MAX_LANGUAGES} values")
        # Downsample first, so the window processes about docs_per_language rows even for the largest language.
        counted_df = hashed_df.join(
            broadcast(
                create_local_df(examples.sparkSession, count_rows, text_counts.schema)
            ),
            "lang",
        )
        downsampled_df = counted_df.filter(
            pmod("draw", "texts") < docs_per_language
        ).dropDuplicates(["lang", "draw"])
        sample_rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
        sample_df = downsampled_df.withColumn("place", sample_rank).filter(
            col("place") <= docs_per_language
        )

        words = regexp_extract_all(
            lower("text"), lit(rf"[\p{{L}}\p{{M}}]{{1,{_MAX_WORD_LENGTH}}}"), 0
        )
        word_counts = (
            sample_df.select("lang", explode(array_distinct(words)).alias("word"))
            .groupBy("lang", "word")
            .count()
        )
        frequency_window = Window.partitionBy("lang").orderBy(
            desc("count"), xxhash64("word"), "word"
        )
        ranked_df = word_counts.withColumn(
            "filled", F.sum(octet_length("word") + 1).over(frequency_window)
        )
        # Put the most frequent words last, where back-references to them are cheapest to encode.
        sorted_words = sort_array(collect_list(struct("filled", "word")), asc=False)[
            "word"
        ]
        word_lists = (
            ranked_df.filter(col("filled") < dictionary_bytes)
            .groupBy("lang")
            .agg(array_join(sorted_words, " "))
        )
        return cls(
            {
                lang: f" {words} ".encode()
                for lang, words in sorted(word_lists.collect())
            }
        )

    def identify(self, docs: DataFrame, min_margin: float = 0.02) -> DataFrame:
        """Classify each full ``text`` and add ``lang_pred``, ``score`` and ``rejected``, without a shuffle.

        ``score`` is the margin: the fraction of bytes the best dictionary saves over the runner-up,
        or 1 if there is only one language. Ties go to the first language by name. A text is
        ``rejected`` if its margin is below ``min_margin``. If the text is null or has no letters,
        or the model has no languages, it is labelled ``und`` with score 0 and rejected.

        The new columns replace any of the same name. All rows and other columns are preserved.
        """
        dictionaries = docs.sparkSession.sparkContext.broadcast(dict(self.dictionaries))
        classify_udf = make_arrow_udf(
            _LanguageClassifier(dictionaries, min_margin),
            "lang_pred string, score double, rejected boolean",
        )
        return with_struct_fields(docs, classify_udf("text"))


class _LanguageClassifier:
    """Arrow UDF kernel that predicts each text's language. Compressors are built once per task."""

    def __init__(self, dictionaries: Broadcast, min_margin: float) -> None:
        self._dictionaries = dictionaries
        self._min_margin = min_margin

    def __call__(self, texts: pa.Array) -> list[tuple[str, float, bool]]:
        return [self._verdict(text) for text in texts.to_pylist()]

    def _verdict(self, text: str | None) -> tuple[str, float, bool]:
        if not (text and self._compressors and _LETTER_PATTERN.search(text)):
            return UNDETERMINED, 0.0, True
        normalized = b" %b " % b" ".join(
            text.lower().encode().translate(_LETTER_TRANSLATION_TABLE).split()
        )
        blocks = [
            normalized[offset : offset + _BLOCK_BYTES] + _PADDING
            for offset in range(0, len(normalized), _BLOCK_BYTES)
        ]
        sizes = (
            (sum(map(len, map(compressor.compress, blocks))), lang)
            for lang, compressor in self._compressors.items()
        )
        (best_size, lang), *others = sorted(sizes)
        margin = 1 - best_size / others[0][0] if others else 1.0
        return lang, margin, margin < self._min_margin

    @cached_property
    def _compressors(self) -> dict[str, zstandard.ZstdCompressor]:
        raw_dictionaries = self._dictionaries.value
        compressors = {}
        params = zstandard.ZstdCompressionParameters.from_level(
            _LEVEL,
            source_size=2 * max([_BLOCK_BYTES, *map(len, raw_dictionaries.values())]),
            min_match=_SHORTEST_MATCH,
            format=zstandard.FORMAT_ZSTD1_MAGICLESS,
            write_content_size=False,
        )
        for lang, content in raw_dictionaries.items():
            dictionary = zstandard.ZstdCompressionDict(
                content, zstandard.DICT_TYPE_RAWCONTENT
            )
            dictionary.precompute_compress(compression_params=params)
            compressors[lang] = zstandard.ZstdCompressor(
                dict_data=dictionary, compression_params=params
            )
        return compressors
