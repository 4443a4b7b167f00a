"""Vectorised word splitting and hashing on flat NumPy arrays, avoiding per-word Python overhead."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_64_intdigest

WHITE_SPACE = " \t\n\v\f\r"

_IS_WORD_BYTE = bytes(chr(byte) not in WHITE_SPACE for byte in range(256))
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)

# Maximum span length in bytes for vectorised hashing. Longer spans are rare and are hashed individually.
_SHORT_SPAN = 32

# The constants of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class WordSpans:
    """Word spans delimited by ASCII whitespace in `data`, which concatenates the texts with a newline before each.

    Text i starts at byte `text_starts[i]` and contains the words from `offsets[i]` up to `offsets[i + 1]`.
    """

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    text_starts: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(texts: Sequence[bytes], lower: bool = False) -> WordSpans:
        """Split UTF-8 texts into words. `lower` lowercases ASCII letters only."""
        data = b"\n".join([b"", *texts, b""])
        in_word = np.frombuffer(data.translate(_IS_WORD_BYTE), bool)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = boundaries[::2] + 1
        lengths = boundaries[1::2] - boundaries[::2]
        text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        return WordSpans(
            data.lower() if lower else data,
            starts,
            lengths,
            text_starts,
            starts.searchsorted(text_starts),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.lengths)


def hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span of `data`, deterministic across processes."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    hashes = mix64(
        lengths.astype(np.uint64) * GOLDEN_RATIO_64
        ^ uint64_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_SPAN, 8):
        remaining_bytes = lengths[pending] - offset
        chunks = uint64_view[starts[pending] + offset] & _LOW_BYTE_MASKS.take(
            remaining_bytes, mode="clip"
        )
        hashes[pending] = mix64(hashes[pending] ^ chunks)
        pending = pending[remaining_bytes > 8]
    spans = zip(starts[pending].tolist(), lengths[pending].tolist(), strict=True)
    hashes[pending] = np.fromiter(
        (xxh3_64_intdigest(data[start : start + size]) for start, size in spans),
        np.uint64,
    )
    return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    mixed = values ^ values >> 30
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(prefix_hashes: np.ndarray, item_hashes: np.ndarray) -> np.ndarray:
    """Compute each sequence's hash from the hashes of its prefix and its last item."""
    return mix64(prefix_hashes * GOLDEN_RATIO_64 + item_hashes)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each consecutive segment of `values`. Empty segments sum to 0."""
    is_non_empty = lengths > 0
    non_empty_sums = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][is_non_empty]
    )
    sums = np.zeros(len(lengths), non_empty_sums.dtype)
    sums[is_non_empty] = non_empty_sums
    return sums
