"""Read decoded lines from a file, or a byte range of it, inside a Spark task.

Unlike Spark's text source, this supports any file name and any charset that Python can decode.
Line endings may be LF, CR or CRLF. Compression is detected from the file extension.
"""

import codecs
import io
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa

from candlemill.errors import CharsetError
from candlemill.sources.listing import resolve_filesystem

# Compressed files are not splittable, so they must be read from the start.
COMPRESSED_SUFFIXES = (".gz", ".bz2", ".zst", ".lz4")

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_SEARCH_BYTES = 1 << 16
_MAX_BYTES_PER_CHAR = 4

# Keep chunks small: a worker holds several copies of each batch (decoded, UTF-8 and Arrow buffers).
_CHUNK_CHARS = 1 << 15


def normalize_charset(name: str) -> str:
    """Return Python's canonical name for a charset. Raise ``CharsetError`` if it is unknown."""
    try:
        "".encode(name)
        return codecs.lookup(name).name
    except LookupError as error:
        raise CharsetError(f"unknown charset {name!r}") from error


@dataclass(frozen=True)
class TextFile:
    """A text file as of listing time. Bytes invalid in ``charset`` raise if ``strict``, else become U+FFFD."""

    path: str
    size_bytes: int
    charset: str
    strict: bool

    def header(self) -> tuple[str, int]:
        """Return the first non-blank line (empty if none) and an upper bound on its end offset."""
        with self._opened(0, self.size_bytes) as reader:
            return _read_header(reader)

    def body(self, start: int, end: int) -> Iterator[str]:
        """Yield multi-line chunks of the data lines that start within the given byte range.

        A nonzero ``start`` must be past the header.
        """
        with self._opened(start, end) as reader:
            if start == 0:
                _read_header(reader)
            while chunk := reader.read(_CHUNK_CHARS):
                yield chunk + reader.readline()

    @contextmanager
    def _opened(self, start: int, end: int) -> Iterator[io.TextIOWrapper]:
        (fs, fs_path), charset = resolve_filesystem(self.path), normalize_charset(
            self.charset
        )
        if charset in ("utf-16", "utf-32"):
            with fs.open_input_stream(fs_path) as stream:
                charset += (
                    "-be"
                    if stream.read(4).startswith(
                        _BYTE_ORDER_MARK.encode(f"{charset}-be")
                    )
                    else "-le"
                )
        is_compressed = fs_path.endswith(COMPRESSED_SUFFIXES)
        with (fs.open_input_stream if is_compressed else fs.open_input_file)(
            fs_path
        ) as file:
            stream = (
                file if is_compressed else self._whole_lines(file, start, end, charset)
            )
            try:
                yield io.TextIOWrapper(
                    stream, charset, "strict" if self.strict else "replace"
                )
            except UnicodeDecodeError as error:
                raise CharsetError(
                    f"{self.path} is not valid {self.charset}: {error.reason}"
                ) from error

    def _whole_lines(
        self, file: pa.NativeFile, start: int, end: int, charset: str
    ) -> pa.NativeFile:
        line_feed = "\n".encode(charset.removesuffix("-sig"))
        aligned_start, aligned_end = (
            self._next_line(file, offset, line_feed) for offset in (start, end)
        )
        return file.get_stream(aligned_start, aligned_end - aligned_start)

    def _next_line(self, file: pa.NativeFile, offset: int, line_feed: bytes) -> int:
        """Return the first line boundary at or after ``offset``: file start, EOF or just past a line feed."""
        if not 0 < offset < self.size_bytes:
            return min(offset, self.size_bytes)
        code_unit_size = len(line_feed)
        for block_start in range(
            (offset - 1) // code_unit_size * code_unit_size,
            self.size_bytes,
            _SEARCH_BYTES,
        ):
            block = file.read_at(_SEARCH_BYTES, block_start)
            match_pos = -1
            while (match_pos := block.find(line_feed, match_pos + 1)) >= 0:
                if match_pos % code_unit_size == 0:
                    return min(
                        block_start + match_pos + code_unit_size, self.size_bytes
                    )
        return self.size_bytes


def _read_header(reader: io.TextIOWrapper) -> tuple[str, int]:
    char_count = 0
    while line := reader.readline():
        char_count += len(line) + len("\r")
        header = line.removeprefix(_BYTE_ORDER_MARK).removesuffix("\n")
        if header.strip(" "):
            return header, char_count * _MAX_BYTES_PER_CHAR
    return "", 0
