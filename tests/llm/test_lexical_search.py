"""Ranked search against scores of every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from storelytics.llm import lexical_search


def _words(text):
    return Counter(re.sub("[A-Z]+", lambda m: m[0].lower(), w)
                   for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or ""))


def _plain(docs, items, k):
    """Scores of all documents, in Python's integers."""
    docs = [(d, c) for d, text in docs if (c := _words(text))]
    total = sum(c.total() for _, c in docs)
    holders = Counter(t for _, c in docs for t in c)
    result = []
    for item, text in items:
        scores = []
        for d, c in docs:
            m = 25 + 75 * c.total() * len(docs) // total
            scores.append((-sum(
                n * math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * holders[t] + 1)))
                * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, n in _words(text).items() if t in c), d))
        result += [(item, r + 1, d, -s) for r, (s, d) in enumerate(sorted(x for x in scores if x[0] < 0)[:k])]
    return sorted(result)


@pytest.mark.parametrize("searched", [40, 1 << 16])
def test_search_ranks_as_all_scores_do(spark, monkeypatch, searched):
    monkeypatch.setattr(lexical_search, "_SEARCHED_TEXT", searched)
    rng = random.Random(2)
    words = ["a", "B", "é", "漢字", "7", *[f"w{k}" for k in range(60)]]
    docs = [(n, " ".join(rng.choices(words, weights=range(len(words), 0, -1), k=rng.choice([0, 1, 5, 40, 400]))))
            for n in range(400)]
    docs += [(1000 + n, "same w59 text") for n in range(50)] + [(2000, None), (2001, "-- !")]
    items = [(1, "w59 w58 w59 b"), (2, "A"), (3, None), (4, "nowhere else"), (5, docs[3][1]), (6, "same TEXT")]
    found = lexical_search.best_matches(
        spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, score int").repartition(7),
        spark.createDataFrame(items + items[:1], "item_id int, text string"), k=5)
    assert found.schema["item_id"].dataType.typeName() == "integer"
    assert sorted(tuple(r) for r in found.collect()) == _plain(docs, items, 5)


def test_nothing_to_search(spark):
    docs = spark.createDataFrame([(1, "a"), (None, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert lexical_search.best_matches(docs, items.limit(0)).count() == 0
    assert lexical_search.best_matches(docs.limit(0), items).count() == 0
    assert [r.doc_id for r in lexical_search.best_matches(docs, items).orderBy("rank").collect()] == [None, 1]
