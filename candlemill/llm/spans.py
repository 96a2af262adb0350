"""Utilities for spans: half-open byte or word ranges within a text."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from candlemill.llm.arrays import expand_ranges, sorted_unique

SPANS_TYPE = "array<struct<start: int, end: int>>"


def get_span_bounds(spans: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of ``spans``. A null list is treated as empty."""
    if not spans.is_valid:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts, ends = spans.values.flatten()
    return starts.to_numpy(), ends.to_numpy()


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans, given in any order, and return the sorted starts and ends."""
    if not len(starts):
        return starts, ends
    starts, ends = np.sort(starts), np.sort(ends)
    has_gap = starts[1:] > ends[:-1]
    return starts[np.append(True, has_gap)], ends[np.append(has_gap, True)]


def spans_to_positions(spans: pa.ListScalar) -> np.ndarray:
    """Return the sorted, distinct positions covered by ``spans``. A null list is treated as empty."""
    if not spans.is_valid:
        return np.zeros(0, np.int64)
    return sorted_unique(
        expand_ranges(*(bounds.to_numpy() for bounds in spans.values.flatten()))
    )


def windows_to_spans(starts: np.ndarray, width: int) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent windows of size ``width`` into spans. ``starts`` must be sorted."""
    if not len(starts):
        return []
    has_gap = np.diff(starts) > width
    first_starts = starts[np.append(True, has_gap)]
    last_starts = starts[np.append(has_gap, True)]
    return list(zip(first_starts.tolist(), (last_starts + width).tolist(), strict=True))


def remove_spans(data: bytes, spans: Iterable[tuple[int, int]]) -> bytes:
    """Return ``data`` with ``spans`` removed. The spans must be sorted."""
    boundaries = [0, *(offset for span in spans for offset in span), len(data)]
    return b"".join(
        data[start:end]
        for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
    )
