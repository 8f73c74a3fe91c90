"""Whole-column text handling on the bytes of an Arrow string column.

UTF-8 keeps every character above U+007F in bytes of 0x80 and more, so word
patterns that name ASCII separators only can be applied to bytes. That lets
NumPy cut and hash the words of thousands of texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 20

# Words parted by ASCII white space, for Spark's regular expressions.
SPACED_WORD = r"[^\x20\x09-\x0D]+"

_ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_FACTOR = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and leave every other character alone."""
    return F.translate(text, _ASCII_UPPER, _ASCII_UPPER.lower())


def byte_class(separators: str | None = None, words: str | None = None) -> np.ndarray:
    """256 flags that say which bytes belong to words: all but the
    separators, or the given ASCII characters and all of 0x80 and above."""
    flags = np.full(256, separators is not None)
    if separators is not None:
        flags[[ord(c) for c in separators]] = False
    else:
        flags[[ord(c) for c in words or ""]] = True
        flags[0x80:] = True
    return flags


SPACED = byte_class(separators=" \t\n\v\f\r")
ALPHANUMERIC = byte_class(words="0123456789" + _ASCII_UPPER + _ASCII_UPPER.lower())


def mix(h: np.ndarray) -> np.ndarray:
    """Finaliser of splitmix64: spreads every input bit over the output."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_FACTOR))
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]


class _Powers:
    """Powers of the hash factor and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << (n - 1).bit_length()
            inverse = pow(_FACTOR, -1, 1 << 64)
            self.up, self.down = (
                np.concatenate([[np.uint64(1)], np.full(size - 1, f, np.uint64)])
                .cumprod(dtype=np.uint64) for f in (_FACTOR, inverse))
        return self.up, self.down


_POWERS = _Powers()


@dataclass
class Words:
    """Words of several texts in order. Text i owns the words from
    ``first[i]`` up to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def grams(self, n: int) -> Words:
        """Hashes of all runs of n words that lie within one text."""
        if n == 1:
            return self
        total = max(len(self.hashes) - n + 1, 0)
        out = self.hashes[:total].copy()
        for k in range(1, n):
            out = mix(out * np.uint64(_FACTOR) + self.hashes[k:k + total])
        left = np.arange(total) + n <= self.first[1:][self.owner()[:total]]
        counts = np.maximum(self.counts - n + 1, 0)
        return Words(out[left], np.concatenate([[0], counts.cumsum()]))


def column_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the bounds of its texts; a null
    is an empty text."""
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(texts.type)
    _, bounds, data = texts.buffers()
    at = np.frombuffer(bounds, np.int64 if wide else np.int32)
    at = at[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes of text, so that the working arrays
    stay small however many rows a batch holds. One text is never cut."""
    at = column_bytes(texts)[1]
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(at, at[row] + size, "right")) - 1)
        yield row, end
        row = end


def words(texts: pa.Array, flags: np.ndarray = SPACED, lower: bool = True) -> Words:
    """Cut texts into maximal runs of word bytes and hash each (64 bits)."""
    raw, at = column_bytes(texts)
    if not len(raw):
        return Words(np.empty(0, np.uint64), np.zeros(len(at), np.int64))
    inside = flags[raw]
    head = np.zeros(len(raw) + 1, bool)  # texts begin here
    head[at] = True
    before = np.concatenate([[False], inside[:-1]]) & ~head[:-1]
    after = np.concatenate([inside[1:], [False]]) & ~head[1:]
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    up, down = _POWERS.upto(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((_LOWER_CODES if lower else _BYTE_CODES)[raw] * up[:len(raw)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return Words(hashes, np.searchsorted(starts, at))


def binary_column(parts: list[np.ndarray]) -> pa.Array:
    return pa.array([p.tobytes() for p in parts], pa.binary())
