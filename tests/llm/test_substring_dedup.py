"""Repeated passages against an exhaustive search of made-up texts."""

from __future__ import annotations

import random

import pytest

from storelytics.llm import substring_dedup


def _texts(spaces: bool) -> list[tuple[int, str]]:
    """Documents that share passages of different lengths, each after different text."""
    rng = random.Random(6)
    signs = "abcdefgh" if spaces else [chr(0x4E00 + k) for k in range(300)]

    def prose(n: int) -> str:
        words = ["".join(rng.choices(signs, k=rng.randint(1, 7) if spaces else 6)) for _ in range(n)]
        return (" " if spaces else "").join(words)

    passages = [prose(n) for n in (60, 90, 300)]
    docs = []
    for n in range(24):
        parts = [prose(rng.randint(1, 80)), rng.choice(passages), prose(rng.randint(1, 80)), rng.choice(passages)]
        docs.append((n, (" " if spaces else "").join(parts)))
    return [*docs, (7, prose(200)), (30, prose(20)), (31, "")]  # a repeated id with another text


@pytest.mark.parametrize("spaces", [True, False])
def test_passages_match_exhaustive_search(spark, spaces):
    docs = _texts(spaces)
    rng = random.Random(1)
    rng.shuffle(docs)
    table = spark.createDataFrame([(i, t, i) for i, t in docs], "doc_id long, text string, begin long").repartition(5)
    kept = [(r.doc_id, r.text) for r in substring_dedup.drop_repeated_passages(table).collect()]
    assert len(kept) == len(docs)
    cut = {(i, t): [] for i, t in docs}
    by_hash = {(r.doc_id, r.h): r.text for r in table.selectExpr("doc_id", "text", "xxhash64(text) AS h").collect()}
    for r in substring_dedup.repeated_passages(table).collect():
        text = by_hash[r.doc_id, r.text_hash]
        passage = text.encode()[r.begin:r.end].decode()  # never within a character
        cut[r.doc_id, text].append((r.begin, r.end))
        earlier = "\n".join(t for i, t in docs if i < r.doc_id)
        width = min(40, len(passage))
        assert all(passage[k:k + width] in earlier for k in range(0, len(passage) - width + 1, 7))
    for (i, text), spans in cut.items():
        rest, end = b"", 0
        for a, b in sorted(spans):
            rest, end = rest + text.encode()[end:a], b
        left = (rest + text.encode()[end:]).decode()
        assert (i, left) in kept
        # No run of 50 words (or 300 characters) of an earlier document is left whole.
        width = 300
        earlier = [t for j, t in docs if j < i]
        assert not any(left[k:k + width] in t for k in range(0, len(left) - width + 1, 5) for t in earlier)


def test_frequent_chunks_are_found_too(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "_FREQUENT", 4)
    docs = _texts(True)
    passage = docs[0][1]
    table = spark.createDataFrame(docs + [(100 + n, f"x{n} {passage} y{n}") for n in range(40)], "doc_id long, text string")
    lengths = {r.doc_id: len(r.text) for r in substring_dedup.drop_repeated_passages(table).collect() if r.doc_id >= 100}
    assert len(lengths) == 40 and max(lengths.values()) < 200 < len(passage)
