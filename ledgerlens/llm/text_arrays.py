"""Words and hashes of whole Arrow text columns, computed with numpy on the column's own bytes.

Everything here runs inside Spark tasks. A column is worked through in runs of rows of about a
megabyte, so memory follows the longest text, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

RUN_BYTES = 1 << 20
HASH_BLOCK = 1 << 18

# Multipliers of the rolling hashes; any odd 64-bit numbers do.
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD1342543DE82EF95


def byte_set(pattern_bytes: bytes) -> np.ndarray:
    """256 flags, true for the given bytes."""
    flags = np.zeros(256, dtype=bool)
    flags[np.frombuffer(pattern_bytes, dtype=np.uint8)] = True
    return flags


# Space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = byte_set(b" \t\n\v\f\r")
# Every ASCII byte but digits and letters.
NOT_ALPHANUMERIC = byte_set(bytes(b for b in range(128) if not chr(b).isalnum()))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the splitmix64 finaliser)."""
    x = values.astype(np.uint64) + np.uint64(BYTE_BASE)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=8)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base % 2**64, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def powers(base: int, size: int) -> np.ndarray:
    """base**0 .. base**(size-1) modulo 2**64."""
    return _powers(base, 1 << max(10, int(size - 1).bit_length()))[:size]


def rolling_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Rabin-Karp fingerprints of values[start:end] for many ranges at once."""
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(base, len(values)), dtype=np.uint64, out=total[1:])
    return (total[ends] - total[starts]) * powers(pow(base, -1, 2**64), len(values) + 1)[starts]


@lru_cache(maxsize=2)
def _byte_values(fold_case: bool) -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    if fold_case:
        codes[65:91] += np.uint64(32)
    return mix(codes)


class TextRun:
    """Consecutive texts of a column, split into words.

    ``starts`` and ``ends`` are the words' byte ranges in ``data``; the words of text ``i`` are
    ``first[i]`` up to ``first[i + 1]``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, separators: np.ndarray):
        self.data, self.offsets = data, offsets
        inside = ~separators[data]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        edges = offsets[(offsets > 0) & (offsets < len(data))]
        opens[edges] = inside[edges]
        closes[edges - 1] = inside[edges - 1]
        self.starts = np.flatnonzero(opens)
        self.ends = np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.starts, offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def word_counts(self) -> np.ndarray:
        return np.diff(self.first)

    def word_hashes(self, fold_case: bool = False) -> np.ndarray:
        """One 64-bit hash a word; fold_case reads A-Z as a-z."""
        table = _byte_values(fold_case)
        out = np.empty(len(self.starts), dtype=np.uint64)
        at = 0
        while at < len(out):
            begin = self.starts[at]
            to = max(at + 1, int(np.searchsorted(self.ends, begin + HASH_BLOCK, side="right")))
            block = table[self.data[begin : self.ends[to - 1]]]
            out[at:to] = rolling_sums(block, self.starts[at:to] - begin, self.ends[at:to] - begin, BYTE_BASE)
            at = to
        return mix(out)

    def windows(self, size: int) -> np.ndarray:
        """First words of all windows of ``size`` words that lie within one text."""
        last = np.repeat(self.first[1:], self.word_counts())
        return np.flatnonzero(np.arange(len(last)) + size <= last)

    def text_of(self, words: np.ndarray) -> np.ndarray:
        """Index of the text each word belongs to."""
        return np.searchsorted(self.first, words, side="right") - 1


def window_hashes(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Rabin-Karp hash of the ``size`` word hashes from each start on."""
    return mix(rolling_sums(words, starts, starts + size, WORD_BASE))


def text_runs(texts: pa.Array, separators: np.ndarray) -> Iterator[tuple[int, TextRun]]:
    """The column as runs of whole texts, each with the row it begins at. A null reads as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if len(texts) == 0:
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer or b"", dtype=np.uint8)
    row = 0
    while row < len(texts):
        to = max(row + 1, int(np.searchsorted(offsets, offsets[row] + RUN_BYTES, side="right")) - 1)
        yield row, TextRun(data[offsets[row] : offsets[to]], offsets[row : to + 1] - offsets[row], separators)
        row = to
