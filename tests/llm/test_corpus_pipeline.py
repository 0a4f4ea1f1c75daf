"""The whole pipeline over a small made-up corpus with odd rows."""

from __future__ import annotations

import random

import corpus_pipeline


def test_pipeline_packs_what_the_stages_keep(spark, tmp_path):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(400)]

    def good(n: int) -> str:
        return " ".join(rng.choices(words, k=n)) + "."

    docs = [(n, good(80) if n % 3 else "$$ || " * 60 + str(n), "en", f"s{n % 4}", 9) for n in range(600)]
    copied = good(200)
    docs += [(1000 + n, copied, "en", "s1", 9) for n in range(5)]
    docs += [(1010 + n, copied.replace(words[0], "x") + f" x{n}", "en", "s2", 9) for n in range(5)]
    docs += [(1020, good(50) + " " * 3_000_000 + good(50), "en", None, 9), (1021, None, None, None, None),
             (1022, good(2000) + " " + "w" * 3_000_000, "en", "s3", 9)]
    labels = [(n, int(n % 3 > 0), 0) for n in range(500)]
    for name, rows, schema in (
            ("documents", docs, "doc_id long, text string, lang string, source string, n_chars int"),
            ("labels", labels, "doc_id long, quality int, toxic int")):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {p.doc_id for p in pieces}
    assert len(kept & set(range(1000, 1020))) == 1  # one of all copies and near copies
    assert not {n for n in range(600) if n % 3 == 0} & kept
    assert len({n for n in range(600) if n % 3} & kept) > 200  # the mix leaves some out
    ends = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert max(ends.values()) <= 1024
