"""Distributed file listing by key prefix, with object store semantics.

Prefixes are literal, match at any depth and need not end at a slash. Subdirectories that match no
prefix are never traversed. Spark's file sources skip empty files and names starting with ``_`` or
a dot, so tasks access the filesystem through PyArrow instead.
"""

import posixpath
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, date
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, startswith

from candlemill.functions.dates import parse_date_prefix
from candlemill.runtime import flat_map, create_local_df
from candlemill.storage import Folder

_FILES_SCHEMA = (
    "object_key string, path string, size_bytes bigint, last_modified timestamp_ntz"
)

# Map Hadoop URI schemes to their PyArrow equivalents.
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}


def list_files(
    spark: SparkSession, path: str, prefixes: Iterable[str] = ("",)
) -> DataFrame:
    """List the distinct files under ``path`` whose keys start with any of ``prefixes``, without opening them.

    The columns are ``object_key``, the full ``path``, ``size_bytes`` and ``last_modified`` in UTC.
    The first stage finds the top-level matches, and the second lists them recursively in parallel.
    """
    folder = Folder(spark, path)
    if not folder.exists():
        return create_local_df(spark, [], _FILES_SCHEMA)
    root = folder.resolved()
    prefixes_by_parent = defaultdict(list)
    for prefix in _drop_redundant_prefixes(prefixes):
        prefixes_by_parent[posixpath.dirname(prefix)].append(prefix)

    def list_matches(parent: str, key_prefixes: list[str]) -> Iterator[tuple]:
        return (
            entry
            for entry in _list_entries(root, parent, recursive=False)
            if entry[0].startswith(tuple(key_prefixes))
        )

    def expand_entry(key: str, *metadata) -> Iterable[tuple]:
        return (
            [(key, *metadata)]
            if metadata[-1]
            else _list_entries(root, key, recursive=True)
        )

    parents_df = create_local_df(
        spark, prefixes_by_parent.items(), "parent string, starts array<string>"
    )
    matches_df = flat_map(parents_df, list_matches, f"{_FILES_SCHEMA}, is_file boolean")
    shuffled_df = matches_df.repartition(
        spark.sparkContext.defaultParallelism, "object_key"
    )
    return (
        flat_map(shuffled_df, expand_entry, f"{_FILES_SCHEMA}, is_file boolean")
        .filter("is_file")
        .drop("is_file")
    )


def list_files_for_days(
    spark: SparkSession, path: str, days: Iterable[date] | None = None
) -> DataFrame:
    """List files whose keys start with a ``yyyy-MM-dd`` date in ``days``, or any valid date by default."""
    prefixes = "0123456789" if days is None else [day.isoformat() for day in days]
    return list_files(spark, path, prefixes).filter(
        parse_date_prefix(col("object_key")).isNotNull()
    )


def build_manifest(
    spark: SparkSession, path: str, prefixes: Sequence[str]
) -> DataFrame:
    """Return one row per ``prefix`` and matching file, with ``object_key`` and ``size_bytes``."""
    prefix_col = explode(lit(sorted(set(prefixes))).cast("array<string>")).alias(
        "prefix"
    )
    files_df = list_files(spark, path, prefixes).select(
        prefix_col, "object_key", "size_bytes"
    )
    return files_df.filter(startswith("object_key", "prefix"))


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop path to a PyArrow filesystem and path. Safe to call on executors."""
    scheme, _, remainder = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + remainder.lstrip("/")
    authority, _, uri_path = remainder.removeprefix("//").partition("/")
    return fs.FileSystem.from_uri(
        f"{_SCHEME_ALIASES.get(scheme, scheme)}://{authority}/{quote(uri_path)}"
    )


def _drop_redundant_prefixes(prefixes: Iterable[str]) -> list[str]:
    """Deduplicate the prefixes and drop those covered by a shorter one."""
    minimal_prefixes: list[str] = []
    for prefix in sorted(prefixes):
        if ".." in prefix.split("/")[:-1]:
            raise ValueError(f"the prefix {prefix} leaves its folder")
        if not (minimal_prefixes and prefix.startswith(minimal_prefixes[-1])):
            minimal_prefixes.append(prefix)
    return minimal_prefixes


def _list_entries(root: str, key: str, recursive: bool) -> Iterator[tuple]:
    """Yield the files and directories under ``key``, or nothing if it is not a directory."""
    filesystem, root_path = resolve_filesystem(root)
    root_prefix = posixpath.join(root_path, "")
    if filesystem.get_file_info(root_prefix + key).type != fs.FileType.Directory:
        return
    for entry in filesystem.get_file_info(
        fs.FileSelector(root_prefix + key, recursive=recursive)
    ):
        if not _is_checksum(filesystem, entry.base_name):
            object_key = entry.path.removeprefix(root_prefix)
            last_modified = entry.mtime and entry.mtime.astimezone(UTC).replace(
                tzinfo=None
            )
            yield object_key, posixpath.join(
                root, object_key
            ), entry.size, last_modified, entry.is_file


def _is_checksum(filesystem: fs.FileSystem, name: str) -> bool:
    """Return whether ``name`` is a checksum sidecar file that Hadoop writes on the local filesystem."""
    return (
        isinstance(filesystem, fs.LocalFileSystem)
        and name.startswith(".")
        and name.endswith(".crc")
    )
