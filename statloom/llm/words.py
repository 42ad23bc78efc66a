"""Vectorized tokenization and hashing over the UTF-8 bytes of a batch of texts.

A word is a run of characters other than ASCII whitespace (space and 0x09-0x0D). Words, n-grams and
lines are compared by 64-bit hash, so tasks never create a Python object per word.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The increment and the two multipliers of the SplitMix64 generator. All three are odd.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
HASH_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LONG_SPAN_BYTES = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mix in which every output bit depends on every input bit."""
    mixed = values ^ (values >> 30)
    mixed *= np.uint64(HASH_MULTIPLIERS[0])
    mixed ^= mixed >> 27
    mixed *= np.uint64(HASH_MULTIPLIERS[1])
    mixed ^= mixed >> 31
    return mixed


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    filled = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = filled.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each ``data[start:end]``. Short spans are vectorized, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    lengths = ends - starts
    head = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(head ^ (lengths + 1).astype(np.uint64) * np.uint64(GOLDEN_RATIO_64))

    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_SPAN_BYTES, 8):
        remaining = lengths[pending] - offset
        chunk = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ chunk)
        pending = pending[remaining > 8]
    view = memoryview(padded)
    spans = zip(starts[pending].tolist(), ends[pending].tolist())
    hashes[pending] = np.fromiter(
        (xxhash.xxh3_64_intdigest(view[a:b]) for a, b in spans), np.uint64
    )
    return hashes


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each segment of ``values``. Segments must cover all values; an empty one sums to 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    if len(non_empty):
        sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def window_coverage_mask(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by a window.

    Windows begin at ``starts``, which must be distinct, and may extend past either end.
    """
    deltas = np.zeros(size + 2 * width, np.int32)
    deltas[starts + width] = 1
    deltas[starts + 2 * width] -= 1
    return np.cumsum(deltas, dtype=np.int32)[width : width + size] > 0


def byte_lookup_table(characters: str) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte value, for the given ASCII characters."""
    return np.isin(np.arange(256), list(characters.encode("ascii")))


def is_continuation(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 continuation bytes."""
    return data & 0xC0 == 0x80


def byte_to_char_offsets(data: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
    """Convert byte offsets to code point offsets."""
    return byte_offsets - np.searchsorted(
        np.flatnonzero(is_continuation(data)), byte_offsets
    )


class RollingHash:
    """Polynomial rolling hash over words. After one pass, any n-gram can be hashed in O(1)."""

    def __init__(self, word_hashes: np.ndarray, base: int = GOLDEN_RATIO_64):
        size = len(word_hashes)
        self._prefix = np.zeros(size + 1, np.uint64)
        np.cumsum(
            word_hashes * np.full(size, base, np.uint64).cumprod(), out=self._prefix[1:]
        )
        self._unshift = np.full(size, pow(base, -1, 1 << 64), np.uint64).cumprod()

    def at(self, starts: np.ndarray, width: int | np.ndarray) -> np.ndarray:
        """Return the hash of the ``width`` words beginning at each start index."""
        return (self._prefix[starts + width] - self._prefix[starts]) * self._unshift[
            starts
        ]


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, with words indexed consecutively across the batch."""

    data: np.ndarray
    """The bytes of the texts, each followed by a line feed."""
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: np.ndarray | None = None) -> "Words":
        """Split texts on whitespace or, if ``word_bytes`` is given, on every byte not in it."""
        filled = pc.fill_null(texts.cast(pa.string()), "")
        data, text_offsets = to_utf8_buffers(
            pc.binary_join_element_wise(filled, "", "\n")
        )
        if word_bytes is None:
            is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        else:
            is_word_byte = word_bytes[data]
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        return cls(data, text_offsets, boundaries[0::2], boundaries[1::2])

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def offsets(self) -> np.ndarray:
        """Word offsets: text ``i`` contains the words ``offsets[i]:offsets[i + 1]``."""
        return np.searchsorted(self.starts, self.text_offsets)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    @cached_property
    def lengths(self) -> np.ndarray:
        """The number of code points in each word."""
        continuation_word_idx = np.searchsorted(
            self.ends, np.flatnonzero(is_continuation(self.data))
        )
        return (
            self.ends
            - self.starts
            - np.bincount(continuation_word_idx, minlength=len(self))
        )

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values for each text."""
        return segment_sums(values, self.offsets)


def salt_hashes_by_text(hashes: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
    """Salt hashes with their text index, so that equal hashes match only within the same text."""
    return hashes + text_idx.astype(np.uint64) * np.uint64(GOLDEN_RATIO_64)


def find_duplicate_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: all occurrences of duplicated keys, and occurrences after the first."""
    codes = pc.dictionary_encode(pa.array(keys)).indices.to_numpy()
    # Codes are assigned in order of first appearance, so a new key's code exceeds all earlier ones.
    is_repeat = np.zeros(len(codes), bool)
    is_repeat[1:] = codes[1:] <= np.maximum.accumulate(codes)[:-1]
    return np.bincount(codes)[codes] > 1, is_repeat
