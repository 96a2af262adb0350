"""Bytes, words and hashes of a few texts at a time, as NumPy arrays inside a task."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Kernels keep several arrays per input byte, so they see no more than this at once.
_SLICE_SIZE = 1 << 20

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Cut texts or lists into runs of about a million bytes or items. No value is ever split."""
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    filled = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64) // _SLICE_SIZE
    cuts = [0, *(np.flatnonzero(np.diff(filled)) + 1).tolist(), len(values)]
    return (slice(first, end) for first, end in pairwise(cuts) if first < end)


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and the offsets at which each starts and the last ends. Null is empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """``data`` cut at ``offsets``: the inverse of ``utf8``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where runs of these sizes start when laid end to end, and where the last ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_list_array(lists: Sequence[np.ndarray]) -> pa.ListArray:
    """One or more NumPy arrays as a column of lists."""
    return pa.ListArray.from_arrays(
        sizes_to_offsets([len(items) for items in lists]), np.concatenate(lists)
    )


def expand_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All integers of the half-open ranges, range after range."""
    sizes = np.maximum(ends - starts, 0)
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it. The first does."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    ordered = np.sort(values)
    return ordered[run_start_mask(ordered)]


def mix64(values: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit values that spreads every bit: the finalizer of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """At each offset, the next eight bytes as one integer. Past the end they are zero."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` consecutive hashes."""
    grams = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for step in range(width):
        grams *= HASH_MULTIPLIER
        grams += hashes[step : step + len(grams)]
    return mix64(grams)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each run of ``width`` consecutive values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


class TokenizedTexts:
    """The words of some texts: maximal runs without ASCII white space.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` has the words from ``offsets[t]`` up to
    ``offsets[t + 1]``, and its bytes start at ``bounds[t]``.
    """

    def __init__(self, texts: pa.Array) -> None:
        kept_apart = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", " "
        )
        self.data, self.bounds = to_utf8_buffers(kept_apart)
        is_space = (self.data == 0x20) | ((self.data >= 0x09) & (self.data <= 0x0D))
        edges = np.flatnonzero(np.diff(is_space, prepend=True))
        self.starts = edges[::2].copy()
        self.ends = edges[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.bounds)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        chunks = sliding_uint64(self.data)
        lengths = self.ends - self.starts
        hashes = lengths.astype(np.uint64) * HASH_MULTIPLIER
        unfinished = np.arange(len(lengths))
        for done in range(0, _LONG_WORD_BYTES, 8):
            left = lengths[unfinished] - done
            chunk = (
                chunks[self.starts[unfinished] + done]
                & _LOW_BYTE_MASKS[np.minimum(left, 8)]
            )
            hashes[unfinished] = mix64(hashes[unfinished] ^ chunk)
            unfinished = unfinished[left > 8]
        for word in unfinished:
            hashes[word] = xxh3_64_intdigest(
                self.data[self.starts[word] : self.ends[word]]
            )
        return hashes
