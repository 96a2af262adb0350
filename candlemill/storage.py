"""Path and marker-file utilities for any file system that Spark supports.

This module never handles table data. It uses the Hadoop FileSystem API so that calls share the
URI schemes and credentials of Spark's own readers and writers.
"""

import posixpath
import re
import uuid
from collections.abc import Mapping
from contextlib import closing
from functools import cache, partial
from typing import Self

from pyspark.sql import SparkSession

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def join_path(folder: str, *parts: str) -> str:
    """Join ``folder`` and ``parts`` into a slash-separated path."""
    return "/".join([folder.rstrip("/"), *parts])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark's readers treat paths as glob patterns."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A folder whose contents are addressed by relative keys. It does not need to exist."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._java_class = cache(partial(getattr, spark._jvm))
        self._path_class = self._java_class("org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(path)
        self._fs = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.root: str = self._fs.makeQualified(hadoop_path).toString()

    def path(self, key: str = "") -> str:
        """Return the full path of ``key``, which must not escape the folder."""
        if ".." in key.split("/"):
            raise ValueError(f"the key {key} leaves {self.root}")
        return join_path(self.root, key) if key else self.root

    def key_of(self, path: str) -> str:
        """Return the relative key for a full path inside this folder."""
        if not path.startswith(self.root):
            raise ValueError(f"{path} is not inside {self.root}")
        return path.removeprefix(self.root).lstrip("/")

    def uri(self, key: str = "") -> str:
        """Return the percent-encoded URI of ``key``, as Spark reports it in ``_metadata.file_path``."""
        return self._locate(key).toUri().toString()

    def resolved(self, key: str = "") -> str:
        """Resolve an existing ``key`` through any Hadoop mount tables to its full underlying path."""
        return self._fs.resolvePath(self._locate(key)).toString()

    def exists(self, key: str = "") -> bool:
        """Return whether ``key`` exists as a file or folder."""
        return self._fs.exists(self._locate(key))

    def is_file(self, key: str = "") -> bool:
        """Return whether ``key`` is a file."""
        return self._fs.isFile(self._locate(key))

    def find(self, pattern: str = "*") -> list[str]:
        """Return the sorted keys of the files and folders matching the glob ``pattern``."""
        return [self._key_of_status(status) for status in self._glob(pattern)]

    def first_line(self, key: str) -> str | None:
        """Return the first non-blank line of a UTF-8 file, or ``None`` if there is none."""
        with closing(self._fs.open(self._locate(key))) as stream:
            stream_reader = self._java_class("java.io.InputStreamReader")(
                stream, "utf-8"
            )
            reader = self._java_class("java.io.BufferedReader")(stream_reader)
            lines = (
                line.removeprefix(_BYTE_ORDER_MARK)
                for line in iter(reader.readLine, None)
            )
            return next((line for line in lines if line.strip(" ")), None)

    def make(self, key: str = "") -> None:
        """Create the folder ``key`` if it does not exist."""
        self._fs.mkdirs(self._locate(key))

    def create(self, key: str, text: str) -> None:
        """Create a small file atomically, so readers never see a partial write."""
        if self.exists(key):
            raise FileExistsError(self.path(key))
        temp_key = f"_draft-{uuid.uuid4().hex}"
        with closing(self._fs.create(self._locate(temp_key), False)) as stream:
            stream.write(text.encode())
        self.move_in({self.path(temp_key): key})

    def move_in(self, keys_by_path: Mapping[str, str]) -> None:
        """Move files or folders on the same file system to keys that do not exist yet."""
        for path, key in keys_by_path.items():
            self.make(posixpath.dirname(key))
            if not self._fs.rename(self._path_class(path), self._locate(key)):
                raise OSError(f"cannot move {path} to {self.path(key)}")

    def _locate(self, key: str):
        return self._path_class(self.path(key))

    def _key_of_status(self, status) -> str:
        return self.key_of(status.getPath().toString())

    def _glob(self, pattern: str):
        full_pattern = join_path(escape_glob(self.root), pattern)
        return self._fs.globStatus(self._path_class(full_pattern)) or []


class ManagedFolder(Folder):
    """A new folder with a randomly generated name. Only managed folders are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        super().__init__(spark, join_path(parent, f"{label}{uuid.uuid4().hex}"))

    def discard(self, key: str = "") -> None:
        """Recursively delete the folder, or ``key`` within it."""
        self._fs.delete(self._locate(key), True)
        self._fs.cancelDeleteOnExit(self._locate(key))


class ScratchFolder(ManagedFolder):
    """A temporary folder, deleted when its ``with`` block exits or otherwise at application shutdown."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, parent, "scratch-")
        self.make()
        self._fs.deleteOnExit(self._locate(""))

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.discard()
