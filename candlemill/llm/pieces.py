"""SentencePiece BPE encoding with seeded BPE-dropout, and lossless decoding.

The encoder processes a priority queue of candidate merges, ordered by rank and then position. With
dropout (Provilkov et al., "BPE-Dropout", 2020), a dequeued candidate may be skipped. The decision is
based on a hash of the seed, row key, position and merged piece, so results are deterministic across
partitionings and task retries, while each seed produces a different segmentation.

No merge can span two characters that are never adjacent in a piece. Texts are split at these
boundaries into short segments, whose queues are processed together with vectorized NumPy operations.
"""

import heapq
import os
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, xxhash64

from candlemill.errors import ConfigError
from candlemill.llm.arrays import (
    HASH_MULTIPLIER,
    to_binary_array,
    expand_ranges,
    mix64,
    sizes_to_offsets,
    sorted_unique,
    to_utf8_buffers,
)
from candlemill.llm.frames import make_arrow_udf

_DEFAULT_MODEL = "piece_bpe_32k.model"
_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_NORMALIZATION_PROBE = " \N{LATIN SMALL LIGATURE FI}  x\t"

# Segment length buckets. Each bucket shares one matrix of merge queues; longer segments use one heap each.
_WIDTHS = (1, 4, 8, 12, 16, 24, 64)
_COLUMN_BITS = 6
_NO_MERGE = 1 << 24


class PieceTokenizer:
    """Tokenizer column functions for one model. They require no shuffle and assume no column names.

    The model must be a BPE model with byte fallback, a leading space and no normalization.
    ``model_path`` is read once on the driver and defaults to ``piece_bpe_32k.model`` in the
    ``TOKENIZER_DIR`` directory. The broadcast data depends only on the model.
    """

    def __init__(self, spark: SparkSession, model_path: str | None = None) -> None:
        if not (model_path or os.environ.get("TOKENIZER_DIR")):
            raise ConfigError("pass model_path or set TOKENIZER_DIR")
        path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], _DEFAULT_MODEL)
        self._vocabulary: Broadcast = spark.sparkContext.broadcast(
            vars(_Vocabulary.load(path))
        )

    def encode(
        self, text: Column | str, key: Column | str, dropout: float = 0.1, seed: int = 0
    ) -> Column:
        """Encode ``text`` as piece ids without truncation, skipping merges with probability ``dropout``.

        The same text and ``key`` (including a null key) produce the same ids. Null text returns null,
        and empty text returns an empty array. Without dropout the ids match SentencePiece's, except
        that a literal U+2581 uses byte fallback because it would otherwise decode to a space.
        """
        if not 0 <= dropout <= 1:
            raise ConfigError("dropout must lie between 0 and 1")
        broadcast_vocab = self._vocabulary

        def encode_batch(texts: pa.Array, keys: pa.Array) -> pa.Array:
            ids, offsets = _BpeMerger(
                _Vocabulary(**broadcast_vocab.value),
                _add_leading_space(texts),
                keys.to_numpy(),
                dropout,
            ).run()
            return pa.ListArray.from_arrays(offsets, ids, mask=texts.is_null())

        return make_arrow_udf(encode_batch, "array<int>")(
            text, xxhash64(lit(seed), key)
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode ``ids`` to text. A null array returns null; null, control and unknown ids are skipped.

        Invalid UTF-8 bytes, such as those from a truncated sequence, are replaced with U+FFFD.
        """
        broadcast_vocab = self._vocabulary
        return make_arrow_udf(
            lambda id_lists: _decode(_Vocabulary(**broadcast_vocab.value), id_lists),
            "string",
        )(ids)

    def count(self, text: Column | str) -> Column:
        """Count tokens without dropout, encoding each distinct word once. Null text returns 0."""
        broadcast_vocab = self._vocabulary
        return make_arrow_udf(
            lambda texts: _count_tokens(_Vocabulary(**broadcast_vocab.value), texts),
            "long",
        )(text)


@dataclass(frozen=True)
class _Vocabulary:
    """Lookup tables by piece id. The id after the last valid one is a sentinel meaning "no piece"."""

    spellings: pa.Array
    ranks: np.ndarray
    char_ids: np.ndarray
    byte_ids: np.ndarray
    adjacent_chars: pd.Index
    merge_pairs: pd.Index
    merge_results: np.ndarray

    @classmethod
    def load(cls, path: str) -> Self:
        # Import lazily so that executors, which only receive the lookup tables, do not load sentencepiece.
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        vocab_size = model.get_piece_size()
        byte_ids = [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        first_piece = model.encode("x", out_type=str)[0]
        is_lossless = (
            all(map(model.is_byte, byte_ids))
            and model.decode(model.encode(_NORMALIZATION_PROBE)) == _NORMALIZATION_PROBE
        )
        if not (is_lossless and first_piece.startswith(_SPACE_MARKER)):
            raise ConfigError(
                f"{path} needs byte fallback, a leading space and no normalization"
            )

        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = (
            piece_id
            for piece_id in range(vocab_size)
            if not any(check(piece_id) for check in special_checks)
        )
        ids = {
            model.id_to_piece(piece_id).replace(_SPACE_MARKER, " "): piece_id
            for piece_id in normal_ids
        }
        piece_bytes = {piece_id: piece.encode() for piece, piece_id in ids.items()}
        piece_bytes |= {
            piece_id: bytes([value]) for value, piece_id in enumerate(byte_ids)
        }
        codepoint_to_id = {
            ord(piece): piece_id for piece, piece_id in ids.items() if len(piece) == 1
        }
        char_ids = np.full(max(codepoint_to_id) + 2, vocab_size, np.int32)
        char_ids[list(codepoint_to_id)] = list(codepoint_to_id.values())

        def pack_pair(left: str, right: str) -> int:
            return ids[left] * (vocab_size + 1) + ids[right]

        splits = (
            (piece[:index], piece[index:])
            for piece in ids
            for index in range(1, len(piece))
        )
        merges = {
            (left, right): ids[left + right]
            for left, right in splits
            if left in ids and right in ids
        }
        ranks = np.unique(
            [-model.get_score(piece_id) for piece_id in range(vocab_size)],
            return_inverse=True,
        )[1]
        return cls(
            spellings=pa.array(
                [piece_bytes.get(piece_id, b"") for piece_id in range(vocab_size + 1)],
                pa.large_binary(),
            ),
            ranks=np.append(ranks, _NO_MERGE).astype(np.int32),
            char_ids=char_ids,
            byte_ids=np.array(byte_ids, np.int32),
            adjacent_chars=pd.Index(
                sorted({pack_pair(left[-1], right[0]) for left, right in merges})
            ),
            merge_pairs=pd.Index([pack_pair(left, right) for left, right in merges]),
            merge_results=np.array([*merges.values(), vocab_size], np.int32),
        )

    @property
    def none(self) -> int:
        return len(self.ranks) - 1

    def may_join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether any merge joins a piece ending in character ``left`` to one starting with ``right``."""
        return (
            self.adjacent_chars.get_indexer(left * np.int64(len(self.ranks)) + right)
            >= 0
        )

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged piece id for each pair, or ``none`` if the pair cannot be merged."""
        return self.merge_results[
            self.merge_pairs.get_indexer(left * np.int64(len(self.ranks)) + right)
        ]

    def merged_one(self, left: int, right: int) -> int:
        pair_key = int(left) * len(self.ranks) + int(right)
        return (
            self.merge_results[self.merge_pairs.get_loc(pair_key)]
            if pair_key in self.merge_pairs
            else self.none
        )


class _BpeMerger:
    """Applies BPE merges to a batch of texts, using a linked list of pieces indexed by start position."""

    def __init__(
        self, vocabulary: _Vocabulary, texts: pa.Array, keys: np.ndarray, dropout: float
    ) -> None:
        self._vocabulary = vocabulary
        self._skip_below = int(dropout * (1 << 32))
        sizes = pc.utf8_length(texts).to_numpy()
        self._offsets = sizes_to_offsets(sizes)
        self._chars = np.frombuffer(
            str(to_utf8_buffers(texts)[0].data, "utf-8").encode("utf-32-le"), "<u4"
        )
        self._pieces = vocabulary.char_ids.take(self._chars, mode="clip")
        positions = np.arange(len(self._chars) + 1)
        self._next = positions + 1
        self._previous = positions - 1
        self._opens_segment = np.ones(len(positions), bool)
        self._opens_segment[1:-1] = ~vocabulary.may_join(
            self._pieces[:-1], self._pieces[1:]
        )
        self._opens_segment[self._offsets] = True
        self._candidates = np.full(len(positions), vocabulary.none, np.int32)
        pair_starts = np.flatnonzero(~self._opens_segment[1:])
        self._candidates[pair_starts] = vocabulary.merged(
            self._pieces[pair_starts], self._pieces[pair_starts + 1]
        )
        self._draws = (
            np.repeat(keys - self._offsets[:-1], sizes) + positions[:-1]
        ).view(np.uint64) * HASH_MULTIPLIER

    def run(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened piece ids of all texts and the offsets delimiting each text's ids."""
        bounds = np.flatnonzero(self._opens_segment)
        starts, lengths = bounds[:-1], np.diff(bounds)
        for prev_width, width in pairwise(_WIDTHS):
            bucket_segments = np.flatnonzero(
                (lengths > prev_width) & (lengths <= width)
            )
            self._merge_together(
                starts[bucket_segments], lengths[bucket_segments], width
            )
        for segment in np.flatnonzero(lengths > _WIDTHS[-1]):
            self._merge_alone(starts[segment], lengths[segment])
        return self._ids()

    def _skipped(self, positions: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        return (
            mix64(self._draws[positions] + pieces.astype(np.uint64)) >> 32
            < self._skip_below
        )

    def _merge_together(
        self, starts: np.ndarray, lengths: np.ndarray, width: int
    ) -> None:
        """Apply vectorized merges to a bucket of segments.

        Column ``s`` of ``queues`` holds the candidates of segment ``s``, bit-packed as (rank, offset).
        """
        ranks = self._vocabulary.ranks << _COLUMN_BITS
        empty_slot = _NO_MERGE << _COLUMN_BITS
        offsets = np.arange(width - 1, dtype=np.int32)[:, None]
        queues = (
            ranks[self._candidates[starts + np.minimum(offsets, lengths - 1)]] | offsets
        )
        while len(
            segments := np.flatnonzero((best := queues.min(axis=0)) < empty_slot)
        ):
            offset = best[segments] & (1 << _COLUMN_BITS) - 1
            queues[offset, segments] = empty_slot
            positions = starts[segments] + offset
            accepted = np.flatnonzero(
                ~self._skipped(positions, self._candidates[positions])
            )
            segments = segments[accepted]
            positions = positions[accepted]
            queues[
                np.minimum(self._next[positions] - starts[segments], width - 2),
                segments,
            ] = empty_slot
            self._merge(positions)

            right_pos = np.concatenate([positions, self._next[positions]])
            within_segment = np.flatnonzero(~self._opens_segment[right_pos])
            right_pos = right_pos[within_segment]
            segments = segments.take(within_segment, mode="wrap")
            left_pos = self._previous[right_pos]
            self._candidates[left_pos] = merged_ids = self._vocabulary.merged(
                self._pieces[left_pos], self._pieces[right_pos]
            )
            offset = left_pos - starts[segments]
            queues[offset, segments] = ranks[merged_ids] | offset

    def _merge_alone(self, start: int, length: int) -> None:
        ranks = self._vocabulary.ranks
        sentinel_id = self._vocabulary.none
        positions = start + np.flatnonzero(
            self._candidates[start : start + length] != sentinel_id
        )
        pieces = self._candidates[positions]
        heap = sorted(
            zip(
                ranks[pieces].tolist(), positions.tolist(), pieces.tolist(), strict=True
            )
        )
        while heap:
            _, position, piece = heapq.heappop(heap)
            if (
                self._candidates[position] != piece
                or self._pieces[position] == sentinel_id
            ):
                continue
            if (
                self._skip_below
                and self._skipped(np.array([position]), np.array([piece]))[0]
            ):
                continue
            self._merge(position)
            for right in (position, self._next[position]):
                if not self._opens_segment[right]:
                    left = self._previous[right]
                    merged_id = self._vocabulary.merged_one(
                        self._pieces[left], self._pieces[right]
                    )
                    self._candidates[left] = merged_id
                    if merged_id != sentinel_id:
                        heapq.heappush(
                            heap, (int(ranks[merged_id]), int(left), int(merged_id))
                        )

    def _merge(self, positions: np.ndarray | int) -> None:
        """Merge the pieces at ``positions`` with their right neighbours."""
        right_pos = self._next[positions]
        self._pieces[positions], self._pieces[right_pos] = (
            self._candidates[positions],
            self._vocabulary.none,
        )
        self._next[positions] = next_pos = self._next[right_pos]
        self._previous[next_pos], self._next[right_pos] = positions, -1

    def _ids(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the final piece ids and text offsets, using byte fallback for out-of-vocabulary characters."""
        positions = np.flatnonzero(self._next[:-1] >= 0)
        pieces = self._pieces[positions]
        sizes = np.ones(len(positions), np.int64)
        oov_indices = np.flatnonzero(pieces == self._vocabulary.none)
        oov_chars = self._chars[positions[oov_indices]]
        sizes[oov_indices] = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], oov_chars, "right"
        )
        ids = np.repeat(pieces, sizes)
        offsets = sizes_to_offsets(sizes)
        oov_bytes = np.frombuffer(
            oov_chars.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[expand_ranges(offsets[oov_indices], offsets[oov_indices + 1])] = (
            self._vocabulary.byte_ids[oov_bytes]
        )
        return ids, offsets[np.searchsorted(positions, self._offsets)]


def _add_leading_space(texts: pa.Array) -> pa.Array:
    """Prepend the leading space that the model expects. Null and empty texts become empty strings."""
    texts = texts.cast(pa.string()).fill_null("")
    return pc.if_else(
        pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
    )


def _decode(vocabulary: _Vocabulary, id_lists: pa.ListArray) -> list[str | None]:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    lookup_ids = np.where((ids >= 0) & (ids < vocabulary.none), ids, vocabulary.none)
    data, offsets = to_utf8_buffers(vocabulary.spellings.take(lookup_ids))
    texts = to_binary_array(
        data,
        offsets[sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())],
    )
    return [
        text.removeprefix(b" ").decode(errors="replace") if is_valid else None
        for text, is_valid in zip(
            texts.to_pylist(), id_lists.is_valid().to_pylist(), strict=True
        )
    ]


def _count_tokens(vocabulary: _Vocabulary, texts: pa.Array) -> pa.Array:
    data, bounds = to_utf8_buffers(_add_leading_space(texts))
    ends_word = np.zeros(256, bool)
    ends_word[:0x80] = ~vocabulary.may_join(
        vocabulary.char_ids[:0x80], vocabulary.char_ids[0x20]
    )
    before_spaces = np.flatnonzero(data[1:] == 0x20)
    word_bounds = sorted_unique(
        np.concatenate([bounds, before_spaces[ends_word[data[before_spaces]]] + 1])
    )
    words = to_binary_array(data, word_bounds).dictionary_encode()
    distinct_words = words.dictionary.cast(pa.string())
    token_counts = np.diff(
        _BpeMerger(
            vocabulary, distinct_words, np.zeros(len(distinct_words), np.int64), 0
        ).run()[1]
    )
    return pa.array(
        np.diff(
            sizes_to_offsets(token_counts[words.indices.to_numpy()])[
                np.searchsorted(word_bounds, bounds)
            ]
        )
    )
