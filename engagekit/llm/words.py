"""Words of many texts at once, as byte ranges and 64-bit hashes.

Both word patterns of this package class ASCII characters one by one and keep
every other character, so words can be cut from UTF-8 bytes directly: a byte
of 0x80 or more is always part of a word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

# [^\x20\x09-\x0D]+
BETWEEN_SPACES = np.ones(256, bool)
BETWEEN_SPACES[[0x20, *range(0x09, 0x0E)]] = False

# [^\x00-\x2F\x3A-\x60\x7B-\x7F]+, for texts whose A-Z are lower-cased
LETTERS_AND_DIGITS = np.zeros(256, bool)
LETTERS_AND_DIGITS[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

# Bytes that are hashed at a time.
PIECE = 1 << 17


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rabin-Karp hash of every range ``values[start:end]``.

    Equal ranges hash alike wherever they stand: the prefix sums of
    ``values[i] * BASE**i`` are subtracted and divided by ``BASE**start``.
    """
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(BASE, len(values)), dtype=np.uint64, out=total[1:])
    return mix((total[ends] - total[starts]) * powers(BASE_INVERSE, len(values) + 1)[starts])


@dataclass
class Words:
    """Words of a block of texts: bytes ``data[starts[i]:ends[i]]``; text d has
    the words ``bounds[d]`` to ``bounds[d + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word: its bytes, mixed with their places, added up.

        The bytes are taken in pieces, so a very long text needs little memory beside its own.
        """
        total = np.zeros(len(self.starts), np.uint64)
        for begin in range(0, len(self.data), PIECE):
            words = slice(np.searchsorted(self.ends, begin, "right"), np.searchsorted(self.starts, begin + PIECE))
            starts = self.starts[words]
            if not len(starts):
                continue
            first = np.maximum(starts, begin)
            lengths = np.minimum(self.ends[words], begin + PIECE) - first
            at = np.cumsum(lengths) - lengths
            place = np.arange(at[-1] + lengths[-1]) + np.repeat(first - starts - at, lengths)
            values = (place + 1 << 8) + self.data[place + np.repeat(starts, lengths)]
            total[words] += np.add.reduceat(mix(values.view(np.uint64)), at)
        return mix(total)

    def windows(self, size: int) -> np.ndarray:
        """First word of each run of ``size`` words that lies in one text."""
        last = np.repeat(self.bounds[1:], self.counts)
        first = np.arange(len(self.starts))
        return first[first + size <= last]


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts in a row, and where each text starts; null is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(at), np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def split_words(texts: pa.Array, word_bytes: np.ndarray, fold_case: bool = False) -> Words:
    data, at = utf8(texts)
    if fold_case:
        data = LOWER[data]
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = word_bytes[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = at[:-1][at[:-1] < len(data)]
    begins[edges] = inside[edges]
    after = np.zeros(len(data) + 1, bool)      # the byte before it ends a word
    after[1:] = inside[:-1] & (~inside[1:] | begins[1:])
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(after), np.searchsorted(starts, at))


def joined_by_spaces(words: Words) -> Words:
    """The same words with one space between neighbours of a text."""
    lengths = words.ends - words.starts
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    data = np.full(int(ends[-1]) + 1 if len(ends) else 0, 0x20, np.uint8)
    kept = np.zeros(len(words.data) + 1, np.int8)
    kept[words.starts] += 1
    kept[words.ends] -= 1
    inside = np.ones(len(data), bool)
    inside[ends] = False
    data[inside] = words.data[np.cumsum(kept[:-1], dtype=np.int8).astype(bool)]
    return Words(data, starts, ends, words.bounds)
