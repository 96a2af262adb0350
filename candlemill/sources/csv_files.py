"""Read CSV files as string columns resolved by header name.

Spark's CSV source maps columns by position across all files, so a file with reordered columns
silently swaps values. It also cannot return a row's raw line. ``CsvFiles`` instead reads the files
as lines in a single pass and parses each line with ``from_csv`` using its file's layout. The plan
has one parser per distinct header and does not depend on the number or size of the files.
"""

import logging
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    arrays_zip,
    col,
    explode,
    expr,
    from_csv,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    split,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from candlemill.functions.text import null_if_missing, quote_identifier
from candlemill.runtime import (
    flat_map,
    create_local_df,
    create_scratch_folder,
    compute_split_bytes,
    store_in,
)
from candlemill.sources.text_files import (
    COMPRESSED_SUFFIXES,
    TextFile,
    normalize_charset,
)
from candlemill.storage import escape_glob

log = logging.getLogger(__name__)

# Standard CSV: quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_FILE = "object_key string, path string, size_bytes bigint, charset string, separator string"

# Count fields by matching any quoted segments followed by everything up to the next separator.
_TOO_MANY_FIELDS = r"""regexp_count(
    line_text || separator, r'(?s)(?:"[^"]*+")*+.*?\Q' || separator || r'\E') > width"""

# Lines with more fields than this bypass the parser, which would otherwise fail the task.
_MAX_FIELDS = 20_480


@dataclass(frozen=True)
class Dialect:
    """How a file's bytes become fields. An unknown charset raises ``CharsetError``."""

    charset: str = "utf-8"
    separator: str = ","

    def __post_init__(self) -> None:
        normalize_charset(self.charset)


@dataclass(frozen=True)
class Layout:
    """A header line and its separator. Files with the same layout share a parser."""

    header: str
    separator: str = ","

    @property
    def names(self) -> list[str]:
        """The column names in file order."""
        return [name.strip('"') for name in self.header.split(self.separator)]


STANDARD_DIALECT = Dialect()


def read_csv(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType | None = None,
    dialect: Dialect = STANDARD_DIALECT,
    **options: str,
) -> DataFrame:
    """Read files or directories with the same header. Columns are strings unless ``schema`` is given.

    Fields may contain line breaks. The read fails if a file's column names or order differ.
    Use ``CsvFiles`` for mixed headers or charsets that Spark does not support.
    """
    reader = spark.read.options(**CSV_OPTIONS, **options)
    return reader.csv(
        [escape_glob(path) for path in paths],
        schema=schema,
        sep=dialect.separator,
        encoding=dialect.charset,
        header=True,
        enforceSchema=False,
        multiLine=True,
    )


class CsvFiles:
    """A CSV reader that parses each of ``files`` using its own header. Files added later are ignored.

    ``files`` is the output of ``list_files``. Its optional ``charset`` and ``separator`` columns
    override ``dialect``. Undecodable bytes fail the read if ``strict`` is set and are otherwise
    replaced with U+FFFD.

    Executors read each file's header, and only the distinct layouts are collected. The listing is
    materialized in shared storage; use a ``with`` block to delete it once no result depends on it.
    """

    def __init__(
        self,
        files: DataFrame,
        dialect: Dialect = STANDARD_DIALECT,
        strict: bool = False,
    ) -> None:
        def read_header(
            key: str, path: str, size: int, charset: str, separator: str
        ) -> list[tuple]:
            return [
                (
                    key,
                    path,
                    size,
                    charset,
                    separator,
                    *TextFile(path, size, charset, strict).header(),
                )
            ]

        dialect_cols = (
            col(name) if name in files.columns else lit(value)
            for name, value in vars(dialect).items()
        )
        non_empty_df = files.filter(col("size_bytes") > 0).select(
            "object_key", "path", "size_bytes", *dialect_cols
        )
        # Without a shuffle after the listing, each task would start a second Python worker that stays alive.
        shuffled_df = non_empty_df.repartition(
            files.sparkSession.sparkContext.defaultParallelism, "object_key"
        )
        headers_df = flat_map(
            shuffled_df, read_header, f"{_FILE}, header string, header_end bigint"
        ).filter("header <> ''")
        self._strict = strict
        self._scratch = create_scratch_folder(files.sparkSession)
        self._files = store_in(self._scratch, headers_df)
        stats = sorted(
            self._files.groupBy("header", "separator")
            .agg(F.count("*"), F.sum("size_bytes"))
            .collect()
        )
        self._file_counts = {
            Layout(header, separator): count for header, separator, count, _ in stats
        }
        self._total_bytes = sum(size for *_, size in stats)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._scratch.discard()

    @property
    def names(self) -> set[str]:
        """The union of column names across all headers."""
        return {name for layout in self._file_counts for name in layout.names}

    def records(self, columns: Sequence[str]) -> DataFrame:
        """Parse ``columns`` as strings from every non-blank line after the header.

        Missing columns and missing trailing fields are null. Each row also has ``object_key``, ``line_text``
        and ``too_many_fields``. A header repeated later in the file is treated as data.
        """
        layouts = list(self._file_counts)
        for layout, file_count in self._file_counts.items():
            if missing_columns := [
                name for name in columns if name not in layout.names
            ]:
                log.warning(
                    "%d files have a header without %s", file_count, missing_columns
                )
        return (
            self._lines(layouts)
            .withColumn(
                "overflows",
                expr(
                    f"octet_length(line_text) >= {_MAX_FIELDS} AND {_TOO_MANY_FIELDS}"
                ),
            )
            .withColumns(
                {
                    f"row_{i}": _parse_fields(layout, i)
                    for i, layout in enumerate(layouts)
                }
            )
            # inline is a generator, so it also stops predicate pushdown from duplicating the parser in each filter.
            .select(
                "object_key",
                "line_text",
                inline(array(_map_fields_to_columns(layouts, columns))),
            )
        )

    def text_columns(self, columns: Sequence[str]) -> DataFrame:
        """Return ``object_key`` and ``columns``, dropping lines with too many fields. Missing values are null."""
        string_columns = (null_if_missing(name).alias(name) for name in columns)
        return (
            self.records(columns)
            .filter(~col("too_many_fields"))
            .select("object_key", *string_columns)
        )

    def _lines(self, layouts: Sequence[Layout]) -> DataFrame:
        """Read the files as similarly sized splits distributed across tasks. Lines are never shuffled."""
        spark = self._files.sparkSession
        strict = self._strict
        split_bytes = compute_split_bytes(spark, self._total_bytes)
        num_partitions = max(-(-self._total_bytes // split_bytes), 1)
        layout_rows = [
            (layout.header, layout.separator, i, len(layout.names))
            for i, layout in enumerate(layouts)
        ]
        layouts_df = create_local_df(
            spark,
            layout_rows,
            "header string, separator string, layout_no int, width int",
        )

        size = col("size_bytes")
        first_offset = col("header_end") + split_bytes
        is_compressed = col("path").rlike(
            f"({'|'.join(map(re.escape, COMPRESSED_SUFFIXES))})$"
        )
        offsets = when(
            ~is_compressed & (first_offset < size),
            sequence(first_offset, size - 1, lit(split_bytes)),
        )
        offsets = offsets.otherwise(array().cast("array<bigint>"))
        bounds = arrays_zip(
            array_prepend(offsets, 0).alias("start"),
            array_append(offsets, size).alias("end"),
        )
        bounds_df = self._files.join(layouts_df, ["header", "separator"]).select(
            "*", posexplode(bounds).alias("no", "bounds")
        )
        partition_id = pmod(
            xxhash64("object_key") % num_partitions + col("no"), num_partitions
        ).cast("int")
        splits_df = bounds_df.repartitionById(num_partitions, partition_id).select(
            "path",
            "size_bytes",
            "charset",
            "bounds.*",
            "object_key",
            "layout_no",
            "separator",
            "width",
        )

        def read_split(
            path: str, size_bytes: int, charset: str, start: int, end: int, *metadata
        ) -> Iterator[tuple]:
            return (
                (chunk, *metadata)
                for chunk in TextFile(path, size_bytes, charset, strict).body(
                    start, end
                )
            )

        schema = "chunk string, object_key string, layout_no int, separator string, width int"
        chunks_df = flat_map(splits_df, read_split, schema, batch_rows=16)
        lines_df = chunks_df.select(
            *chunks_df.columns[1:], explode(split("chunk", "\n")).alias("line_text")
        )
        return lines_df.filter("ltrim(line_text) <> ''")


def _parse_fields(layout: Layout, layout_no: int) -> Column:
    """Parse this layout's lines into positional fields. ``ragged`` captures lines with the wrong field count."""
    schema = ", ".join(
        [*(f"field_{i} string" for i in range(len(layout.names))), "ragged string"]
    )
    options = {
        "sep": layout.separator,
        "columnNameOfCorruptRecord": "ragged",
        "maxColumns": _MAX_FIELDS,
    }
    should_parse = expr(f"layout_no = {layout_no} AND NOT overflows")
    return when(should_parse, from_csv("line_text", schema, CSV_OPTIONS | options))


def _map_fields_to_columns(layouts: Sequence[Layout], columns: Sequence[str]) -> Column:
    """Build a struct of ``columns`` and ``too_many_fields`` from the parser matching each line's layout."""

    def build_coalesce_sql(fields: Iterable[str]) -> str:
        return f"coalesce({', '.join([*fields, 'string(NULL)'])})"

    def get_field_refs(name: str) -> Iterator[str]:
        for layout_no, layout in enumerate(layouts):
            if name in layout.names:
                yield f"row_{layout_no}.field_{layout.names.index(name)}"

    values = [
        expr(f"{build_coalesce_sql(get_field_refs(name))} AS {quote_identifier(name)}")
        for name in columns
    ]
    # The parser flags both too few and too many fields, so recount the flagged lines to tell them apart.
    corrupt_record = build_coalesce_sql(
        f"row_{layout_no}.ragged" for layout_no in range(len(layouts))
    )
    return struct(
        *values,
        expr(
            f"overflows OR ({corrupt_record} IS NOT NULL AND {_TOO_MANY_FIELDS}) AS too_many_fields"
        ),
    )
