"""Terms of texts against regular expressions, across the borders of blocks."""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from storelytics.llm import terms

_CLASSES = [(terms.LETTERS, r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"),
            (terms.LETTERS_AND_DIGITS, r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"),
            (terms.NO_SPACE, r"[^\x20\x09-\x0D]+")]


def _lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


@pytest.mark.parametrize("block", [1, 7, 1 << 22])
@settings(deadline=None)
@given(texts=st.lists(st.none() | st.text(st.sampled_from("aB1é漢 \n-_\x00"), max_size=40), max_size=8))
def test_terms_match_patterns(texts, block):
    column = pa.array([None, *texts], pa.string())[1:]
    before, terms.BLOCK = terms.BLOCK, block
    try:
        for table, pattern in _CLASSES:
            expected = [[_lower(t) for t in re.findall(pattern, text or "")] for text in texts]
            found = [[] for _ in texts]
            done = 0
            for done, rows, values in terms.text_terms(column, table):
                for row, term in zip(rows, values.to_pylist(), strict=True):
                    found[row].append(term)
            assert found == expected and done == len(texts)
            counts = [Counter() for _ in texts]
            for rows, values, codes, n in terms.term_frequencies(column, table):
                for row, code, k in zip(rows, codes, n, strict=True):
                    assert values[int(code)].as_py() not in counts[row]
                    counts[row][values[int(code)].as_py()] = k
            assert counts == [Counter(row) for row in expected]
    finally:
        terms.BLOCK = before
