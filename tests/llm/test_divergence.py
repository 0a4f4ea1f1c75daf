"""Divergence of sources against a plain comparison of all terms."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from storelytics.llm import divergence
from storelytics.llm.divergence import Quadtree, compare_rows, shares


def _plain(rows, min_docs, top):
    """All differences, term by term, in Python's integers."""
    holders, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        words = [re.sub("[A-Z]+", lambda m: m[0].lower(), w)
                 for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        holders[lang or ""].update(set(words))
        counts[lang or "", source or ""].update(words)
    result = []
    for lang in {lang for lang, _ in counts}:
        kept = [t for t, n in holders[lang].items() if n >= min_docs]
        sources = {s: counts[lang, s] for found, s in counts if found == lang}
        whole = sum(sources.values(), Counter())

        def share(c, kept=kept):
            return {t: 1 + 10**9 * (c[t] + 2) // (sum(c[k] for k in kept) + 2 * len(kept)) for t in kept}

        q = share(whole)
        p = {s: share(c) for s, c in sources.items()}
        for s in sources:
            pairs = [(-sum((p[s][t] - p[o][t])**2 // (p[s][t] + p[o][t]) for t in kept), o.encode())
                     for o in sources if o != s]
            terms = [(-((p[s][t] - q[t])**2 // (p[s][t] + q[t])), t.encode())
                     for t in kept if sources[s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                result += [(lang, s, part, item.decode(), -v, k + 1) for k, (v, item) in enumerate(found)]
    return sorted(result)


def test_sources_compare_as_term_by_term(spark):
    rng = random.Random(5)
    words = ["the", "The", "é", "漢字", "of", *[f"w{chr(97 + k)}" for k in range(26)]]
    rows = [(rng.choice(["en", "de", None, ""]), rng.choice(["a", "b", "c", None, "hot", "hot", "hot"]),
             " ".join(rng.choices(words, weights=range(len(words), 0, -1), k=rng.randrange(30)))) for _ in range(300)]
    rows += [("fr", "x", "alone"), ("fr", "y", None), ("it", "x", ""), ("en", "silent", "123 -")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, n int")
    found = sorted(tuple(r) for r in divergence.source_divergence(docs, min_docs=3, top=4).collect())
    assert found == _plain(rows, 3, 4)
    assert ("fr", "x", "pair", "y", 0, 1) in found
    assert divergence.source_divergence(docs.limit(0)).count() == 0


@pytest.mark.parametrize("frontier", [4, 1 << 18])
def test_trees_of_unequal_height(monkeypatch, frontier):
    monkeypatch.setattr(divergence, "_FRONTIER", frontier)
    rng = np.random.default_rng(3)
    full = np.where(rng.random((14, 37)) < 0.1, rng.integers(5, 10**9, (14, 37)), 0)
    empty = np.arange(2, 16)

    def tree(part):
        rows, columns = np.nonzero(part)
        return Quadtree(rows, columns, part[rows, columns], *part.shape)

    p = np.where(full, full, empty[:, None])
    exact = ((p[:, None] - p[None])**2 // (p[:, None] + p[None])).sum(2)
    assert (compare_rows(tree(full[:3]), tree(full[3:]), empty[:3], empty[3:], False) == exact[:3, 3:]).all()
    above = np.triu_indices(14, 1)
    assert (compare_rows(tree(full), tree(full), empty, empty, True)[above] == exact[above]).all()


def test_shares_do_not_overflow():
    assert shares(np.array([10**15]), np.array([3 * 10**15])).tolist() == [1 + 10**9 * (10**15 + 2) // (3 * 10**15)]
