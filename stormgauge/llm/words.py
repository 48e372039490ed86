"""Words of whole Arrow text columns as numpy arrays, hashed without a Python loop over words.

A word is a run of characters other than blank and the ASCII controls 9 to 13. In UTF-8 these are
single bytes that never occur inside another character, so the bytes are split without decoding.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit hashes so that any bits of them can serve as a hash of their own."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Text(NamedTuple):
    """Texts laid end to end. ``offsets[i]`` to ``offsets[i + 1]`` are the bytes of text i."""

    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """One entry per word: first byte, byte after the last, number of the text, hash."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray


def slices(column: pa.Array, most: int = 1 << 19) -> Iterator[Text]:
    """The column (null: empty) in consecutive slices of about ``most`` bytes, so that working
    memory follows the slice, or the longest text, and not the Arrow batch. No text is cut."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + most, "right")) - 1)
        yield Text(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
        i = j


def lower(data: np.ndarray) -> np.ndarray:
    """A-Z in lower case, all else as it is."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def is_blank(data: np.ndarray) -> np.ndarray:
    return (data == 32) | ((data >= 9) & (data <= 13))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, from one running sum: the polynomial of a span is the
    difference of two sums, divided by the power at its start."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
    powers = np.full(len(data) + 1, BASE, np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * powers[:-1], out=sums[1:])
    back = np.full(len(data) + 1, pow(BASE, -1, 1 << 64), np.uint64)
    back[0] = 1
    return mix((sums[end] - sums[start]) * np.multiply.accumulate(back)[start])


def words(text: Text) -> Words:
    """All words of a slice, in order."""
    data, offsets = text
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none, none, none, none.astype(np.uint64))
    blank = is_blank(data)
    first = np.zeros(n + 1, bool)
    first[offsets] = True
    before = np.concatenate([[True], blank[:-1]])
    after = np.concatenate([blank[1:], [True]])
    start = np.flatnonzero(~blank & (before | first[:-1]))
    end = np.flatnonzero(~blank & (after | first[1:])) + 1
    return Words(start, end, np.searchsorted(offsets, start, "right") - 1, span_hashes(data, start, end))


def windows(w: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of n consecutive words of one text, and the number of each window's first word."""
    if len(w.hash) < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    h = np.zeros(len(w.hash) - n + 1, np.uint64)
    for k in range(n):
        h = h * np.uint64(BASE) + w.hash[k:len(w.hash) - n + 1 + k]
    at = np.flatnonzero(w.text[:len(h)] == w.text[n - 1:])
    return mix(h[at]), at


def plain(text: Text) -> Text:
    """The slice with blanks for everything but letters, digits and non-ASCII characters, A-Z as a-z."""
    data = lower(text.data)
    kept = (data >= 128) | ((data >= 97) & (data <= 122)) | ((data >= 48) & (data <= 57))
    return Text(np.where(kept, data, np.uint8(32)), text.offsets)


class Stretches:
    """Hashes of any stretches of a sequence of hashes, each found from two running sums."""

    def __init__(self, values: np.ndarray):
        powers, self.back = (np.full(len(values) + 1, x, np.uint64) for x in (BASE, pow(BASE, -1, 1 << 64)))
        powers[0] = self.back[0] = 1
        self.back = np.multiply.accumulate(self.back)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * np.multiply.accumulate(powers)[:-1], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.back[start])
