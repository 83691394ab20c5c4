"""Vectorized splitting and hashing of words and lines, operating on UTF-8 bytes."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from serieslake.llm.batches import lengths_to_bounds, concat_ranges


def byte_class(chars: str, negated: bool = False) -> bytes:
    """Build a translation table mapping bytes in an ASCII character class to 1 and others to 0."""
    return bytes((chr(byte) in chars) != negated for byte in range(256))


NOT_SPACE = byte_class(string.whitespace, negated=True)
NOT_SPACE_OR_PUNCTUATION = byte_class(
    string.whitespace + string.punctuation, negated=True
)
PREFIX_BYTES = 8

# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
# Maximum span length for vectorized hashing in 8-byte chunks. Longer spans are hashed individually.
_SHORT_SPAN = 32
# A row that occurs more than this many times in one batch is salted to avoid skew.
_DUPLICATE_SKEW_THRESHOLD = 8


@dataclass(frozen=True)
class Spans:
    """Byte ranges grouped by text. The slice `bounds[i]:bounds[i + 1]` belongs to text `i`."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each span belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


class TextBlock:
    """Newline-terminated texts in a single byte buffer. Nulls are treated as empty strings."""

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.string()).fill_null("")
        terminated = pc.binary_join_element_wise(texts, "", "\n")
        self.bounds = lengths_to_bounds(pc.binary_length(terminated).to_numpy())
        self.data: bytes = terminated.buffers()[2].to_pybytes()[: self.bounds[-1]]

    def mask(self, byte_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that match a `byte_class` table."""
        return np.frombuffer(self.data.translate(byte_table), bool)

    def words(self, byte_table: bytes = NOT_SPACE) -> Spans:
        """Return the maximal runs of bytes matching `byte_table`, which must exclude newlines."""
        boundaries = np.flatnonzero(np.diff(self.mask(byte_table), prepend=False))
        return self._spans(boundaries[0::2].copy(), boundaries[1::2].copy())

    def lines(self) -> Spans:
        """Return the span of each line, excluding its newline. Every text has at least one line."""
        ends = np.flatnonzero(np.frombuffer(self.data, np.uint8) == ord("\n"))
        return self._spans(np.concatenate([[0], ends + 1])[:-1], ends)

    def hashes(self, spans: Spans) -> np.ndarray:
        """Return a 64-bit hash of the bytes in each span."""
        windows = self._eights()
        starts = spans.starts
        lengths = spans.ends - spans.starts
        hashes = windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix(hashes ^ lengths.astype(np.uint64) * _GOLDEN_GAMMA)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_SPAN, 8):
            bytes_left = lengths[pending] - offset
            chunks = (
                windows[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
            )
            hashes[pending] = mix(hashes[pending] ^ chunks)
            pending = pending[bytes_left > 8]
        long_spans = zip(starts[pending].tolist(), spans.ends[pending].tolist())
        digests = (
            xxhash.xxh3_64_intdigest(self.data[start:end]) for start, end in long_spans
        )
        hashes[pending] = np.fromiter(digests, np.uint64, len(pending))
        return hashes

    def heads(self, spans: Spans) -> np.ndarray:
        """Encode each span's first `PREFIX_BYTES`, zero-padded, as an order-preserving integer."""
        lengths = np.minimum(spans.ends - spans.starts, PREFIX_BYTES)
        return (self._eights()[spans.starts] & _LOW_BYTE_MASKS[lengths]).byteswap()

    def _eights(self) -> np.ndarray:
        return np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=(1,))

    def _spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        return Spans(starts, ends, np.searchsorted(starts, self.bounds))


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = values.astype(np.uint64) + _GOLDEN_GAMMA
    values ^= values >> np.uint64(30)
    values *= _MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of `width` items at each position. Trailing windows are padded."""
    windows = hashes.copy()
    for offset in range(1, width):
        windows *= _GOLDEN_GAMMA
        windows[:-offset] += hashes[offset:]
    return mix(windows)


def window_starts(words: Spans, width: int) -> np.ndarray:
    """Return the start index of every window of `width` words that fits within a single text."""
    return concat_ranges(words.bounds[:-1], np.maximum(words.counts - width + 1, 0))


def compute_random_keys(
    doc_ids: pa.Array, digests: np.ndarray, row_ids: pa.Array
) -> np.ndarray:
    """Derive a deterministic pseudorandom key below 2**63 from each row's document id and digest.

    Only rows that are heavily duplicated within the batch are salted with `row_ids`, to avoid skew.
    """
    keys = mix(mix(doc_ids.fill_null(-1).to_numpy()) ^ digests.astype(np.uint64))
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    salts = np.where(
        counts[inverse] > _DUPLICATE_SKEW_THRESHOLD, row_ids.to_numpy(), 0
    ).astype(np.uint64)
    return (mix(keys + salts) >> np.uint64(1)).view(np.int64)
