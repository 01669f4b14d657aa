"""Words of whole texts as numpy arrays, for use inside Arrow tasks.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return. A batch of texts is read straight from its Arrow
buffers; words are hashed with prefix sums, so no Python object is made per
word. Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Texts are taken in slices of about this many bytes, which bounds the memory
# of a task; a longer text is a slice of its own.
SLICE_BYTES = 2_000_000

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xD6E8FEB86659FD93)


@dataclass
class Words:
    """Words of consecutive texts; ``first[i]:first[i + 1]`` are those of text i."""

    data: np.ndarray  # bytes of the texts, one after the other
    solid: np.ndarray  # which of them belong to words
    bounds: np.ndarray  # where each text starts in data, and the end
    starts: np.ndarray  # where each word starts in data
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """Words of each text."""
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def bytes_where(self, mask: np.ndarray) -> np.ndarray:
        """Marked bytes of each text."""
        return _sums_between(mask, self.bounds)

    def words_where(self, mask: np.ndarray) -> np.ndarray:
        """Marked words of each text."""
        return _sums_between(mask, self.first)


def _sums_between(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1, dtype=np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (an invertible finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=8)
def _byte_values(lower: bool, seed: int) -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    if lower:
        codes[65:91] += np.uint64(32)
    return mix(codes + np.uint64(1 + 1000 * seed))


_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, length: int) -> np.ndarray:
    """base^0 ... base^(length - 1) modulo 2^64; kept between calls and grown on demand."""
    table = _powers.get(base)
    if table is None or len(table) < length:
        table = np.full(max(length, SLICE_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if len(table) <= 4 * SLICE_BYTES:
            _powers[base] = table
    return table


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut an Arrow string array into (first row, rows) of about ``limit`` bytes each."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, texts.slice(row, end - row)
        row = end


def split_words(texts: pa.Array) -> Words:
    """Find the words of a slice of texts."""
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8)[offsets[0] : offsets[-1]] if raw is not None else np.zeros(0, np.uint8)
    bounds = offsets - offsets[0]
    solid = (data != 32) & ((data < 9) | (data > 13))
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = solid
    before[bounds] = False  # a word never runs on into the next text
    starts = np.flatnonzero(solid & ~before[:-1])
    after = np.zeros(len(data) + 1, dtype=bool)
    after[:-1] = solid
    after[bounds] = False
    ends = np.flatnonzero(solid & ~after[1:]) + 1
    return Words(data, solid, bounds, starts, ends, np.searchsorted(starts, bounds))


def byte_sums(words: Words, lower: bool = False, seed: int = 0) -> np.ndarray:
    """Running sums over the bytes, from which ``range_hashes`` hashes any stretch of them."""
    size = len(words.data)
    sums = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(_byte_values(lower, seed)[words.data] * _power_table(_BASE, size)[:size], out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each stretch of bytes from starts to ends."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    inverse = _power_table(_INVERSE, len(sums))
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def string_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where each string of a column of large strings without nulls starts, and the end; and their bytes."""
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8)[offsets[0] : offsets[-1]] if raw is not None else np.zeros(0, np.uint8)
    return offsets - offsets[0], data


def string_hashes(texts: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string of a column of large strings without nulls."""
    hashes = [np.zeros(0, np.uint64)]
    for _, part in text_slices(texts):  # the running sums take many times the memory of the strings
        bounds, data = string_bytes(part)
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_byte_values(False, 0)[data] * _power_table(_BASE, len(data))[: len(data)], out=sums[1:])
        hashes.append(range_hashes(sums, bounds[:-1], bounds[1:]))
    return np.concatenate(hashes)


def word_hashes(words: Words, lower: bool = False, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each word; ``lower`` treats A-Z as a-z."""
    return range_hashes(byte_sums(words, lower, seed), words.starts, words.ends)


def join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of a sequence from the hashes of its two halves."""
    return mix(left * _STEP + right)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive entries, put together from shorter windows.

    Windows run over text boundaries; use ``window_starts`` for those that don't.
    """
    if len(hashes) < length:
        return np.zeros(0, dtype=np.uint64)
    if length == 1:
        return hashes
    half = (length + 1) // 2
    part = window_hashes(hashes, half)
    count = len(hashes) - length + 1
    return join_hashes(part[:count], part[length - half : length - half + count])


def window_starts(first: np.ndarray, length: int) -> np.ndarray:
    """Mask over words: where a window of ``length`` words stays within its text."""
    total = int(first[-1])
    left = np.repeat(first[1:], np.diff(first)) - np.arange(total)
    return left >= length
