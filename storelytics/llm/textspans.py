"""Hashes of the words and word shingles of many texts at once.

Texts are read straight from Arrow's buffers and hashed with numpy: a span's
hash is a polynomial over its bytes, taken from running sums modulo 2**64, so no
word ever becomes a Python object. A word is a run of characters other than
space and the control characters 9 to 13, with A-Z in lower case."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time; memory is about forty times this.
BLOCK = 1 << 21

_BASE = 0x9E3779B97F4A7C15
_FOLD = np.uint64(0xD6E8FEB86659FD93)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, *range(9, 14)]] = True
_BYTE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, BLOCK + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can serve as a hash."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offsets of its rows; NULL counts as empty."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:][:len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8), offsets


def row_blocks(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of rows with at most ``BLOCK`` bytes, or one longer row."""
    i = 0
    while i < len(offsets) - 1:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + BLOCK, "right")) - 1)
        yield i, j
        i = j


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every word of the rows that ``offsets`` bounds.

    A text longer than a block is hashed in pieces cut between words."""
    found = []
    start, stop = int(offsets[0]), int(offsets[-1])
    while start < stop:
        end = min(start + BLOCK, stop)
        if end < stop and len(offsets) == 2:
            spaces = np.flatnonzero(_IS_SPACE[data[start:end]])
            if len(spaces):
                end = start + int(spaces[-1]) + 1
            else:
                rest = np.flatnonzero(_IS_SPACE[data[end:stop]])
                end = end + int(rest[0]) + 1 if len(rest) else stop
        else:
            end = stop
        piece = data[start:end]
        inside = ~_IS_SPACE[piece]
        breaks = np.zeros(len(piece) + 1, bool)
        cuts = offsets - start
        breaks[cuts[(cuts >= 0) & (cuts <= len(piece))]] = True
        breaks[[0, -1]] = True
        before = np.concatenate(([False], inside[:-1]))
        after = np.concatenate((inside[1:], [False]))
        s = np.flatnonzero(inside & (~before | breaks[:-1]))
        e = np.flatnonzero(inside & (~after | breaks[1:])) + 1
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_BYTE[piece] * _power_table(_BASE, len(piece))[:len(piece)], out=sums[1:])
        inverse = _power_table(pow(_BASE, -1, 2**64), len(piece))
        found.append((s + start, e + start, mix((sums[e] - sums[s]) * inverse[s])))
        start = end
    if not found:
        none = np.empty(0, np.int64)
        return none, none, np.empty(0, np.uint64)
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def row_words(column: pa.Array) -> Iterator[np.ndarray]:
    """The word hashes of each row, in order."""
    data, offsets = text_bytes(column)
    for i, j in row_blocks(offsets):
        starts, _, hashes = word_spans(data, offsets[i:j + 1])
        first = np.searchsorted(starts, offsets[i:j + 1])
        for a, b in zip(first[:-1], first[1:], strict=True):
            yield hashes[a:b]


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each row's runs of ``words`` words.

    A row with fewer words has its whole sequence as its only shingle, one
    without words none."""
    for hashes in row_words(column):
        n = min(words, len(hashes))
        if n == 0:
            yield hashes
            continue
        runs = np.full(len(hashes) - n + 1, n, np.uint64)
        for k in range(n):
            runs = runs * _FOLD + hashes[k:k + len(runs)]
        runs = mix(runs)
        runs.sort()
        yield runs[np.concatenate(([True], runs[1:] != runs[:-1]))]
