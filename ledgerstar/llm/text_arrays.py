"""Whole Arrow text columns as numpy arrays: words, hashes and n-grams without a Python loop per word.

A text column arrives as one buffer of UTF-8 bytes plus row offsets. Words are
found by comparing neighbouring bytes, and hashed with prefix sums: the sum of
``table[byte] * base**i`` over a span, divided by ``base**start``, is the same
wherever the span stands, so equal words (or equal runs of words) get equal
64-bit hashes in every task.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at a time; a longer single text is handled alone.
SLICE_BYTES = 1 << 20

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of the splitmix64 generator)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
LOWER_VALUES = BYTE_VALUES[LOWER]
BASE = 0xD1342543DE82EF95
_POWERS: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``BASE**i`` and its inverse modulo 2**64 for i in 0..n, grown by doubling and kept."""
    if len(_POWERS.get("up", ())) <= n:
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
            size = 1 << max(16, n.bit_length())
            out = np.ones(size, dtype=np.uint64)
            done = 1
            while done < size:
                out[done:2 * done] = out[:done] * np.uint64(pow(base, done, 1 << 64))
                done *= 2
            _POWERS[name] = out
    return _POWERS["up"], _POWERS["down"]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of ``values[start:end]`` for every span."""
    return spans_of(prefix_sums(values), starts, ends)


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """What ``spans_of`` needs of the values, for hashing spans of them many times."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _powers(len(values))[0][:len(values)], out=sums[1:])
    return sums


def spans_of(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of every span, from the values' prefix sums."""
    down = _powers(len(sums) - 1)[1]
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Texts:
    """Some texts of one batch: their bytes, and where each text begins (one offset more than texts)."""
    data: np.ndarray
    offsets: np.ndarray

    def word_spans(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every word, and per text the index of its first word (one more than texts)."""
        solid = ~SPACE[self.data]
        first, last = solid.copy(), solid.copy()
        first[1:] &= ~solid[:-1]
        last[:-1] &= ~solid[1:]
        full = self.offsets[:-1] < self.offsets[1:]
        heads, tails = self.offsets[:-1][full], self.offsets[1:][full] - 1
        first[heads] = solid[heads]
        last[tails] = solid[tails]
        starts = np.flatnonzero(first)
        return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, self.offsets)

    def word_hashes(self, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every word, and per text the index of its first word."""
        starts, ends, firsts = self.word_spans()
        return span_hashes((LOWER_VALUES if lower else BYTE_VALUES)[self.data], starts, ends), firsts


def _buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data, offsets


def text_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """Cut a text column (null: empty) into runs of rows of about ``size`` bytes: (first row, end row, texts)."""
    if not len(column):
        return
    data, offsets = _buffers(column)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
        end = min(end, len(column))
        yield row, end, Texts(data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end
    release_memory()


def release_memory() -> None:
    """Give freed memory back to the system: Spark keeps idle Python workers, each with all it ever held."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def ngrams(words: np.ndarray, firsts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Start index and hash of every run of ``n`` words that lies within one text."""
    starts = np.arange(max(0, len(words) - n + 1))
    owner_end = np.repeat(firsts[1:], np.diff(firsts))
    starts = starts[starts + n <= owner_end[:len(starts)]]
    return starts, span_hashes(words, starts, starts + n)


def owners(firsts: np.ndarray) -> np.ndarray:
    """Per word the index of its text."""
    return np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
