"""Whole Arrow text columns as NumPy arrays: bytes, words and rolling hashes.

A column's texts lie one after the other in one byte buffer, so words are found and
hashed for thousands of documents at once. Words are runs of bytes other than space,
tab, line feed, vertical tab, form feed and carriage return. Arrays take about 50
bytes of memory per text byte; ``slices`` bounds them to a few megabytes of text, or
to one document where a single one is longer.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2_000_000

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER_CASE = np.arange(256, dtype=np.uint8)
LOWER_CASE[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser); one-to-one."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
BASE = 0xD6E8FEB86659FD93
INVERSE_BASE = pow(BASE, -1, 1 << 64)


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    out = np.ones(max(n, 1), np.uint64)
    done = 1
    while done < n:
        more = min(done, n - done)
        out[done : done + more] = out[:more] * np.uint64(pow(base, done, 1 << 64))
        done += more
    return out[:n]


class RollingHash:
    """Hashes of any runs of a code array, from one cumulative sum."""

    def __init__(self, codes: np.ndarray):
        self.prefix = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * powers(BASE, len(codes)), out=self.prefix[1:])
        self.inverse = powers(INVERSE_BASE, len(codes) + 1)

    def runs(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.prefix[ends] - self.prefix[starts]) * self.inverse[starts])

    def windows(self, length: int) -> np.ndarray:
        """The hash of every run of ``length`` codes, by its start."""
        n = len(self.prefix) - length
        if n <= 0:
            return np.empty(0, np.uint64)
        return mix((self.prefix[length:] - self.prefix[:n]) * self.inverse[:n])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and its n + 1 offsets; a null is an empty text."""
    if column.null_count:
        column = pc.fill_null(column, pa.scalar("", column.type))
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    kind = np.int64 if wide else np.int32
    size = np.dtype(kind).itemsize
    offsets = np.frombuffer(column.buffers()[1], kind, len(column) + 1, column.offset * size)
    offsets = offsets.astype(np.int64)
    if offsets[-1] == offsets[0]:
        return np.empty(0, np.uint8), offsets - offsets[0]
    data = np.frombuffer(column.buffers()[2], np.uint8, offsets[-1] - offsets[0], offsets[0])
    return data, offsets - offsets[0]


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` bytes of text each; a longer text stands alone."""
    _, offsets = text_bytes(column)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, last
        first = last


class Words(NamedTuple):
    """Words of several texts: byte ranges, hashes, and n + 1 word offsets by text."""

    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray


def words(data: np.ndarray, offsets: np.ndarray, is_gap: np.ndarray = IS_SPACE) -> Words:
    """Find and hash the words of texts that lie one after the other in ``data``."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~is_gap[data]
    opens = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    opens[edges] = inside[1:-1][edges]
    closes[edges - 1] = inside[1:-1][edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    codes = RollingHash(BYTE_CODES[data]).runs(starts, ends)
    return Words(starts, ends, codes, np.searchsorted(starts, offsets))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values, by doubling steps."""
    out, reach = values, 1
    while reach < width:
        step = min(reach, width - reach)
        out = np.minimum(out[:-step], out[step:])
        reach += step
    return out


def covered(n: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``n`` positions lie in any of the ranges."""
    depth = np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1)
    return np.cumsum(depth[:-1]) > 0
