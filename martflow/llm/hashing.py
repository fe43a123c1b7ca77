"""Hashes of all words of a batch of texts at once.

The bytes of a batch are one array. A polynomial hash summed along it gives the hash
of any run of bytes as a difference, so no text is handled word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 21
_BASE = 0x9E3779B97F4A7C15
_SEPARATORS = bytes([32, *range(9, 14)])

_is_word = np.ones(256, dtype=bool)
_is_word[list(_SEPARATORS)] = False
_lower = np.arange(256, dtype=np.uint64)
_lower[65:91] += 32
_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def _power_tables(size: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, kept for later calls."""
    if len(_powers[0]) < size:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            factors = np.full(size, base, dtype=np.uint64)
            factors[0] = 1
            _powers[i] = np.multiply.accumulate(factors)
    return _powers


def scramble(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of blocks of texts; a text is never split, null is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[
        texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, dtype=np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
        yield row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
        row = stop


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of a block, A-Z lower-cased, and where the words of each text start."""
    if not len(data):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    power, inverse = _power_tables(max(len(data), BLOCK_BYTES))
    word = _is_word[data]
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    starts = offsets[:-1][offsets[:-1] < len(data)]
    first[starts] = word[starts]
    ends = offsets[1:][offsets[1:] > 0] - 1
    last[ends] = word[ends]
    begin, end = np.flatnonzero(first), np.flatnonzero(last)
    total = np.cumsum((_lower[data] + np.uint64(1)) * power[:len(data)], dtype=np.uint64)
    before = np.where(begin > 0, total[begin - 1], np.uint64(0))
    return (scramble((total[end] - before) * inverse[begin]),
            np.searchsorted(begin, offsets))
