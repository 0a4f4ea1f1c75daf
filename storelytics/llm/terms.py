"""Terms of many texts at once, as Arrow arrays.

Texts are read straight from Arrow's buffers: numpy finds the runs of term
characters and Arrow gets them as one array of strings, so that no term becomes
a Python object. Characters beyond ASCII are bytes from 128 in UTF-8, so a class
of characters that differs in ASCII only is a class of bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from storelytics.llm.textspans import text_bytes

#: Bytes read at a time; memory is about thirty times this.
BLOCK = 1 << 22

_BYTES = np.arange(256)
_LETTER = (_BYTES >= 128) | ((_BYTES | 32) >= ord("a")) & ((_BYTES | 32) <= ord("z"))
_DIGIT = (_BYTES >= ord("0")) & (_BYTES <= ord("9"))
_SPACE = (_BYTES == 32) | (_BYTES >= 9) & (_BYTES <= 13)

#: Letters, and everything beyond ASCII.
LETTERS = _LETTER
#: Letters, digits, and everything beyond ASCII.
LETTERS_AND_DIGITS = _LETTER | _DIGIT
#: Everything but space and the control characters 9 to 13.
NO_SPACE = ~_SPACE
#: ASCII letters and digits, and signs that no common split pattern joins to them.
WORDS_AND_SIGNS = LETTERS_AND_DIGITS & (_BYTES < 128), np.isin(_BYTES, [*b"!#%&*,.:;?"])

_SAME = _BYTES.astype(np.uint8)
_LOWER = np.where((_BYTES >= ord("A")) & (_BYTES <= ord("Z")), _BYTES + 32, _BYTES).astype(np.uint8)


def text_terms(column: pa.Array, term_bytes: np.ndarray, lower: bool = True,
               apart: tuple[np.ndarray, np.ndarray] | None = None, block: int | None = None,
               ) -> Iterator[tuple[int, np.ndarray, pa.Array]]:
    """The terms of a text column, block by block: how many rows are read to
    their end so far, the row of each term, and the terms.

    ``term_bytes`` tells for every byte whether it belongs to a term; terms are
    the longest runs of such bytes, with A-Z in lower case if ``lower``. Terms
    are also cut where a byte of one class of ``apart`` follows one of the other.
    A NULL text has none. Long texts are cut between terms, about every ``block`` bytes."""
    block = block or BLOCK
    data, offsets = text_bytes(column)
    start, stop = int(offsets[0]), int(offsets[-1])
    while True:
        end = _block_end(data, offsets, term_bytes, start, stop, block)
        piece = data[start:end]
        inside = term_bytes[piece]
        edges = np.zeros(len(piece) + 1, bool)  # rows may follow each other without a gap
        edges[offsets[np.searchsorted(offsets, start):np.searchsorted(offsets, end, "right")] - start] = True
        edges[0] = edges[-1] = True
        if apart:
            one, two = apart[0][piece], apart[1][piece]
            edges[1:-1] |= one[:-1] & two[1:] | two[:-1] & one[1:]
        begins = np.flatnonzero(inside & (edges[:-1] | ~np.concatenate(([False], inside[:-1]))))
        ends = np.flatnonzero(inside & (edges[1:] | ~np.concatenate((inside[1:], [False])))) + 1
        bounds = np.zeros(len(begins) + 1, np.int64)
        np.cumsum(ends - begins, out=bounds[1:])
        letters = (_LOWER if lower else _SAME)[piece[inside]]
        terms = pa.Array.from_buffers(pa.large_string(), len(begins),
                                      [None, pa.py_buffer(bounds), pa.py_buffer(letters)])
        yield (int(np.searchsorted(offsets[1:], end, "right")),
               np.searchsorted(offsets, begins + start, "right") - 1, terms)
        start = end
        if start >= stop:
            return


def _block_end(data: np.ndarray, offsets: np.ndarray, term_bytes: np.ndarray, start: int, stop: int,
               block: int) -> int:
    """Where a block from ``start`` ends: at the end of a text, or between terms
    if a single text is longer than a block."""
    end = start + block
    row = int(np.searchsorted(offsets, start, "right")) - 1
    if offsets[row] == start:
        edge = int(offsets[np.searchsorted(offsets, end, "right") - 1])
        if edge > start or start >= stop:
            return edge
    edge = int(offsets[row + 1])
    if edge <= end:
        return edge
    gaps = np.flatnonzero(~term_bytes[data[start:end]])
    if len(gaps):
        return start + int(gaps[-1]) + 1
    gaps = np.flatnonzero(~term_bytes[data[end:edge]])  # one term fills the block
    return end + int(gaps[0]) + 1 if len(gaps) else edge


def term_frequencies(column: pa.Array, term_bytes: np.ndarray,
                     ) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]]:
    """Which rows of a text column hold which terms, block by block: rows,
    different terms, and for each row the place of its term there and how often
    it occurs. Every pair of a row and a term comes once."""
    parts: list[pa.Table] = []  # of a text longer than a block
    row = -1
    for done, rows, terms in text_terms(column, term_bytes):
        terms = terms.dictionary_encode()
        values = terms.dictionary
        pairs, counts = np.unique(rows * max(1, len(values)) + terms.indices.to_numpy(), return_counts=True)
        rows, codes = np.divmod(pairs, max(1, len(values)))
        if parts or len(rows) and rows[-1] >= done:
            row = int(rows[0]) if len(rows) else row
            parts.append(pa.table({"term": values.take(pa.array(codes)), "n": counts}))
            if row >= done:
                continue
            merged = pa.concat_tables(parts).group_by("term").aggregate([("n", "sum")])
            values, counts, parts = merged["term"].combine_chunks(), merged["n_sum"].to_numpy(), []
            rows, codes = np.full(len(counts), row), np.arange(len(counts))
        yield rows, values, codes, counts
