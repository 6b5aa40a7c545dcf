"""Words of many texts at once, as 64-bit codes in NumPy arrays.

The functions work on the UTF-8 bytes of an Arrow string column.  A word is a
run of word bytes; its code is a polynomial hash over the lower-cased bytes,
computed for a whole block of texts with one running sum.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_BLOCK_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit integers that spreads every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix((_LOWER.astype(np.uint64) + np.uint64(1)) * np.uint64(_BASE))

#: Everything but the ASCII white space characters.
NON_SPACE = np.ones(256, dtype=bool)
NON_SPACE[[9, 10, 11, 12, 13, 32]] = False

#: Digits, letters A-Z and a-z, and every byte of a non-ASCII character.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    factor, inverse = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
    factor[0] = inverse[0] = 1
    return np.cumprod(factor), np.cumprod(inverse)


def text_blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets) for runs of whole texts of about 1 MB; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + _BLOCK_BYTES, side="right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


class Words:
    """The words of a block: codes, byte spans, and where each text's words begin."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray):
        inside = word_bytes[data]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        cuts = offsets[:-1][offsets[:-1] < len(data)]
        first[cuts] = inside[cuts]
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        cuts = offsets[1:][offsets[1:] > 0] - 1
        last[cuts] = inside[cuts]
        self.starts, self.ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        size = 1 << max(20, int(len(data) + 1).bit_length())
        power, self._inverse = _powers(size)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * power[:len(data)], out=self._sums[1:])
        self.offsets = np.searchsorted(self.starts, offsets)
        self.codes = self.span_codes(self.starts, self.ends)

    def span_codes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Codes of byte spans; equal lower-cased bytes have equal codes."""
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts] + (ends - starts).astype(np.uint64))


def sequence_codes(codes: np.ndarray, length: int) -> np.ndarray:
    """One code for each run of ``length`` consecutive codes."""
    count = len(codes) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(count, length, np.uint64)
    for i in range(length):
        total = mix(total + codes[i:i + count])
    return total
