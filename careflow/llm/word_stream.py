"""Words of whole Arrow text columns as 64-bit hashes, without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Text bytes handled at once; a longer text is handled alone.
CHUNK_BYTES = 1 << 20
# The mark after the last word of a text.
END = np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_CODES = np.random.default_rng(0).integers(1, 2**63, 256, np.uint64)[_LOWER]


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2^64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        table = np.full(size, base, np.uint64)
        table[0] = 1
        out.append(np.multiply.accumulate(table))
    return out[0], out[1]


def _words(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of each word in joined texts that end at ``ends``.

    Letters are summed with a weight by position; the inverse power takes the
    word's own position out, so that a word hashes alike wherever it stands.
    """
    if not len(data):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    blank = _BLANK[data]
    first = np.ones(len(data), bool)
    first[1:] = blank[:-1]
    first[ends[ends < len(data)]] = True
    starts = np.flatnonzero(first & ~blank)
    if not len(starts):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    power, inverse = _powers(1 << max(20, int(len(data)).bit_length()))
    sums = np.add.reduceat(np.where(blank, np.uint64(0), _CODES[data] * power[: len(data)]), starts)
    hashes = sums * inverse[starts]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(32)
    return hashes, np.searchsorted(ends, starts, side="right")


def token_chunks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, rows, tokens, text number of each token) for stretches of a text column.

    The tokens of a text are its lower-cased words (A-Z only) and ``END``; a null text has only ``END``.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        to = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, side="right")) - 1)
        hashes, owner = _words(data[offsets[row] : offsets[to]], offsets[row + 1 : to + 1] - offsets[row])
        count = np.bincount(owner, minlength=to - row)
        tokens = np.full(len(hashes) + to - row, END, np.uint64)
        tokens[np.arange(len(hashes)) + owner] = hashes
        yield row, to - row, tokens, np.repeat(np.arange(to - row), count + 1)
        row = to
