"""Vectorised tokenisation and 64-bit hashing of words and word shingles.

Words are delimited by spaces and the ASCII control characters from tab to carriage return.
Comparison is case-insensitive for ASCII letters only.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from quotemill.llm.ragged import (
    RaggedArray,
    bounds_from_sizes,
    from_binary,
    index_ranges,
)

# The constants of the SplitMix64 generator.
_HASH_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_SPAN_BYTES = 32


class Words(NamedTuple):
    """Word spans for a batch of texts. ``starts`` and ``ends`` are offsets in ``texts.values``."""

    texts: RaggedArray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> RaggedArray:
        """Return one row of word hashes per text."""
        data = self.texts.values
        lowercased = data | (data - np.uint8(ord("A")) < 26).view(np.uint8) * np.uint8(
            32
        )
        return RaggedArray(
            hash_spans(lowercased, self.starts, self.ends - self.starts), self.bounds
        )


def split_words(column: pa.Array) -> Words:
    """Split a text column into words. Null texts produce no words."""
    texts = from_binary(column)
    in_word = np.pad(
        (texts.values != ord(" ")) & (texts.values - np.uint8(ord("\t")) > 4), 1
    )
    prev_in_word = in_word[:-1]
    next_in_word = in_word[1:]
    is_boundary = prev_in_word != next_in_word
    is_boundary[texts.bounds] = True
    starts = np.flatnonzero(is_boundary & next_in_word)
    ends = np.flatnonzero(is_boundary & prev_in_word)
    return Words(texts, starts, ends, np.searchsorted(starts, texts.bounds))


def shingles(words: RaggedArray, width: int) -> RaggedArray:
    """Hash each row's shingles of ``width`` consecutive words, preserving order and duplicates.

    A row with fewer than ``width`` words produces one shingle, and an empty row produces none.
    """
    word_counts = words.sizes
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    padded = np.insert(words.values, np.repeat(words.bounds[1:], width - 1), 0)
    n_windows = len(padded) - width + 1
    rolling_hashes = padded[:n_windows].copy()
    for shift in range(1, width):
        rolling_hashes *= _HASH_STEP
        rolling_hashes += padded[shift : shift + n_windows]
    row_starts = words.bounds[:-1] + np.arange(len(word_counts)) * (width - 1)
    return RaggedArray(
        mix64(rolling_hashes[index_ranges(row_starts, shingle_counts)]),
        bounds_from_sizes(shingle_counts),
    )


def text_shingles(column: pa.Array, width: int) -> RaggedArray:
    """Compute :func:`shingles` for a text column."""
    return shingles(split_words(column).hashes(), width)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return distinct values in ascending order; faster than ``np.unique`` for short arrays."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return values[is_first]


def sliding_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    current_size = 1
    while current_size < window_size:
        shift = min(current_size, window_size - current_size)
        values = np.minimum(values[:-shift], values[shift:])
        current_size = current_size + shift
    return values


def is_first_in_row(hashes: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    """Return a mask marking the first occurrence of each signed hash within its row."""
    is_first = np.zeros(len(hashes), bool)
    is_first[np.unique(hashes + row_indices, return_index=True)[1]] = True
    return is_first


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values = values ^ (values >> shift)
        values *= multiplier
    return values ^ (values >> 31)


def odd_multipliers(count: int, dtype: type = np.uint32) -> np.ndarray:
    """Return deterministic pseudorandom odd multipliers, each defining a permutation of hashes."""
    return (
        mix64(np.arange(1, count + 1, dtype=np.uint64) * _HASH_STEP).astype(dtype) | 1
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each byte span to 64 bits. Short spans are vectorised in eight-byte blocks."""
    blocks = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))

    def update_hash(
        state: np.ndarray, positions: np.ndarray, remaining: np.ndarray
    ) -> np.ndarray:
        return mix64(
            state ^ (blocks[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
        )

    hashes = update_hash(lengths.astype(np.uint64) * _HASH_STEP, starts, lengths)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_SPAN_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = update_hash(
            hashes[pending], starts[pending] + offset, remaining
        )
        pending = pending[remaining > 8]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + lengths[span]]
        )
    return hashes
