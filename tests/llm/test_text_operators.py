"""The text operators against brute force, on small made-up rows.

Texts, urls and ids are invented for the tests; odd rows (NULLs, empty texts,
repeats, clashing column names) are there on purpose."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from storelytics.llm import (
    boosting,
    cutting_stock,
    exact_dedup,
    jaccard,
    line_dedup,
    mixing,
    neighbours,
    packing,
    perfect_hash,
    quality,
    substring_dedup,
    url_filter,
    warc,
)
from storelytics.runtime import run_dir

DOC = "doc_id long, text string, source string, size long, row string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdefghé", k=rng.randint(1, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Copies, near copies, shared lines and passages, and odd texts by doc_id."""
    rng = random.Random(5)
    base, passage = sentence(rng, 120), sentence(rng, 60)
    line = sentence(rng, 12)
    out: dict[int, str | None] = {1: None, 2: "", 3: " \n\t", 4: "One", 5: "ONE", 6: "one two"}
    for i in range(10, 40):
        words = base.split(" ")
        for _ in range(i % 5):
            words[rng.randrange(len(words))] = "x" + str(rng.randrange(99))
        out[i] = " ".join(words)
    for i in range(40, 60):
        out[i] = "\n".join([sentence(rng, 40), "  " + line.upper() + "\t", sentence(rng, 3), line])
    for i in range(60, 66):
        out[i] = f"{sentence(rng, 30 + i)} {passage} {sentence(rng, 20)}"
    out[70] = sentence(rng, 60_000)
    out[71] = "w" * 3_000_000
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", 1, "own") for i, t in texts.items()]
    return spark.createDataFrame(rows, DOC).repartition(4)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOC)


def test_copy_groups(docs, texts):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[lower(t or "")].append(i)
    for counters in (3, 1000):
        rows = exact_dedup.copy_groups(docs, counters).collect()
        assert len(rows) == len(texts)
        for r in rows:
            text = lower(texts[r.doc_id] or "")
            assert (r.keep_id, r.group_size) == (max(groups[text]), len(groups[text]))
            assert r.kept == (r.doc_id == r.keep_id)
            assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(max(g) for g in groups.values())


def test_drop_copies_with_repeated_and_null_ids(spark):
    rows = [(1, "A"), (1, "a"), (None, "a"), (None, "b"), (None, "b"), (2, None), (3, "")]
    kept = exact_dedup.drop_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter((r.doc_id, lower(r.text or "")) for r in kept.collect()) == Counter(
        [(1, "a"), (None, "b"), (3, "")])


def test_frequent_values_finds_every_large_group(spark):
    values = ["hot"] * 400 + ["warm"] * 150 + [f"v{i}" for i in range(450)]
    random.Random(1).shuffle(values)
    rows = spark.createDataFrame([(v,) for v in values], "v string").repartition(7)
    found = {r.v for r in exact_dedup.frequent_values(rows, "v", counters=19).collect()}
    assert {"hot", "warm"} <= found and len(found) <= 20


@pytest.mark.parametrize(("words", "similarity"), [(3, "0.9"), (5, "0.8"), (2, "0.5")])
def test_near_duplicate_groups(docs, texts, words, similarity):
    sets = {}
    for i, t in texts.items():
        w = WORD.findall(lower(t or ""))
        n = min(words, len(w))
        sets[i] = {tuple(w[k:k + n]) for k in range(len(w) - n + 1)} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and both >= float(similarity) * (len(sets[a]) + len(sets[b]) - both):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    rows = jaccard.near_duplicate_groups(docs, words, similarity).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {
        i: (len(s), group[i]) for i, s in sets.items()}


def test_source_targets_and_mix(docs, texts):
    rows = mixing.mix_sources(docs).select("row.doc_id", "row.source", "mix.*").collect()
    again = mixing.mix_sources(docs.repartition(3)).select("row.doc_id", "row.source", "mix.*").collect()
    assert sorted(rows, key=lambda r: r.doc_id) == sorted(again, key=lambda r: r.doc_id)
    sizes, taken, targets = Counter(), Counter(), {}
    for r in rows:
        assert r["size"] == len(WORD.findall(texts[r.doc_id] or ""))
        assert r.taken == r.copies * r["size"] and 0 <= r.copies <= 3
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        targets[r.source] = r.target
    # Sharing the excess step by step, as the definition says it.
    weights = {s: 1 + k % 3 for k, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    expected, open_, left = {}, set(sizes), float(sum(sizes.values()))
    while open_:
        share = {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
        full = {s for s in open_ if share[s] > 3 * sizes[s]}
        if not full:
            expected |= share
            break
        expected |= {s: 3.0 * sizes[s] for s in full}
        left -= sum(3 * sizes[s] for s in full)
        open_ -= full
    assert targets == pytest.approx(expected)
    mixed = mixing.sample_mix(docs)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({r.doc_id: r.copies for r in rows if r.copies})


def test_mix_meets_its_targets(spark):
    rng = random.Random(3)
    rows = [(i, sentence(rng, rng.choice([3, 20, 90])), f"s{min(i % 9, 4)}") for i in range(900)]
    found = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    for r in found.groupBy("row.source").agg({"mix.taken": "sum", "mix.target": "max"}).collect():
        assert r[1] == pytest.approx(r[2], abs=5) or r[2] == pytest.approx(r[1], abs=5)


@settings(max_examples=40, deadline=None)
@given(st.dictionaries(st.integers(1, 63), st.integers(1, 40), max_size=20))
def test_cutting_stock_places_every_piece(pieces):
    counts = np.zeros(64, np.int64)
    for length, n in pieces.items():
        counts[length] = n
    placed = np.zeros(64, np.int64)
    for items, times in cutting_stock.solve(counts, 64):
        assert sum(items) <= 64 and times > 0
        np.add.at(placed, list(items), times)
    assert (placed == counts).all()


def test_packing_round_trip(docs, texts):
    from tokenizers import Tokenizer

    path = packing.default_tokenizer()
    tokenizer = Tokenizer.from_file(path)
    texts = texts | {80: "a <|endoftext|> b  c  d\r\n\n e'll 12", 81: "a" + " " * 3_000_000 + "b\n <|endoftext|>"}
    rows = docs.sparkSession.createDataFrame(list(texts.items()), "doc_id long, text string")
    ids = {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4")
           for i, t in texts.items()}
    used, pieces = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(rows, path, 256).collect():
        piece = ids[r.doc_id][r.start:r.start + r.length]
        assert (zlib.crc32(piece), len(ids[r.doc_id])) == (r.ids_crc32, r.doc_tokens)
        used[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.start, r.length))
    for spans, total in [*((s, None) for s in used.values()), *((pieces[i], len(x)) for i, x in ids.items())]:
        end = 0
        for start, length in sorted(spans):
            assert start == end
            end += length
        assert end == total if total else end <= 256


def test_quality_model_on_held_out_rows(spark):
    rng = random.Random(2)
    rows = [(i, sentence(rng, 60) if i % 3 else " | ".join(sentence(rng, 2) for _ in range(20)).upper(),
             int(i % 3 > 0)) for i in range(900)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    odd = spark.createDataFrame([(None, None, None), (5000, "", None)], table.schema)
    scored = quality.score_quality(table.unionByName(odd).drop("quality"), table.select("doc_id", "quality")).collect()
    assert len(scored) == 902 and all(0 <= r.score <= 1 for r in scored)
    held = [r for r in scored if r.held_out and r.doc_id < 900]
    assert all(zlib.crc32(str(r.doc_id).encode()) % 5 == 0 for r in held)
    assert sum(r.predicted == int(r.doc_id % 3 > 0) for r in held) / len(held) > 0.97
    kept = quality.keep_good(table, table.select("doc_id", "quality"))
    assert kept.columns == table.columns


def test_boosting_without_both_classes():
    for y in (np.empty(0), np.ones(10)):
        model = boosting.fit_trees(np.zeros((len(y), 2)), y, trees=3)
        assert (0 <= model.predict(np.ones((4, 2)))).all()


def test_repeated_lines(docs, texts, monkeypatch):
    def key(line: str) -> str:
        return lower(line.strip(" \t\n\v\f\r"))

    holders = defaultdict(set)
    for i, t in texts.items():
        for line in (t or "").split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(i)
    expected = {}
    for i, t in texts.items():
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(holders.get(key(x), ())) < 5 or max(holders[key(x)]) == i]
        expected[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert any(x[2] for x in expected.values())
    for size in (1 << 26, 1):  # everything in one pass, and one shard per pass
        monkeypatch.setattr(line_dedup, "_PASS_BYTES", size)
        found = line_dedup.drop_repeated_lines(docs).collect()
        assert {r.doc_id: (r.text or "", r.n_lines, r.n_dropped) for r in found} == expected


@pytest.mark.parametrize("n", [0, 1, 2, 7, 5000])
def test_perfect_hash(n):
    keys = np.random.default_rng(n).integers(0, 2**63, n, dtype=np.uint64)
    seeds = perfect_hash.build(keys)
    if n:
        assert sorted(perfect_hash.places(keys, seeds, n)) == list(range(n))


def test_repeated_passages(docs, texts):
    found = substring_dedup.repeated_passages(docs).collect()
    for r in found:
        passage = texts[r.doc_id].encode()[r.begin:r.end]
        assert r.first_doc_id < r.doc_id and len(passage.split()) >= 28
    changed = {r.doc_id for r in found}
    assert set(range(61, 66)) <= changed  # the passage of 60 words, but for its first holder
    assert not changed & {1, 2, 3, 4, 5, 6, 60, 70, 71, *range(40, 60)}
    cleaned = substring_dedup.drop_repeated_passages(docs)
    assert cleaned.columns == docs.columns
    for r in cleaned.collect():
        assert (r.text == texts[r.doc_id]) == (r.doc_id not in changed)


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 12))
    m = np.round(centres[rng.integers(0, 40, 3000)] + 0.4 * rng.normal(size=(3000, 12)), 3)
    m[:300] = m[0]
    rows = [(i, v.tolist()) for i, v in enumerate(m)]
    rows += [(3000, None), (3100, [0.0] * 12), (3200, [math.nan] * 12), (3300, [None] * 12), (3400, [])]
    found = defaultdict(list)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    for r in neighbours.nearest_neighbours(table).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    assert set(found) == set(range(0, 3000, 100))
    hits = 0
    for q, near in found.items():
        distance = np.sqrt(((m - m[q]) ** 2).sum(axis=1))
        assert [s for _, s in near] == pytest.approx(distance[[v for v, _ in near]].tolist())
        order = [int(i) for i in np.lexsort((np.arange(3000), distance)) if i != q][:10]
        hits += len({v for v, _ in near} & set(order))
    assert hits / (10 * len(found)) >= 0.9
    few = spark.createDataFrame(rows[300:303], table.schema)
    assert neighbours.nearest_neighbours(few).count() == 2
    assert neighbours.nearest_neighbours(few.limit(0)).count() == 0


def test_nearest_neighbours_without_clusters(spark):
    m = np.random.default_rng(7).normal(size=(12_000, 64))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(m)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in neighbours.nearest_neighbours(table).collect()}
    true = {(q, int(i)) for q in range(0, 12_000, 100)
            for i in np.argsort(((m - m[q]) ** 2).sum(axis=1))[1:11]}
    assert len(found) == len(true)
    assert len(found & true) / len(true) >= 0.9


def test_a_wide_search_takes_no_more_jobs(spark):
    """Without clusters a query must look far, which takes longer walks but no further shuffles."""
    m = np.random.default_rng(8).normal(size=(9000, 48))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(m)], "vec_id long, embedding array<double>")
    vectors = neighbours.distinct_vectors(table, 1).select("node", "vector")
    graph = neighbours.neighbour_graph(vectors)
    assert graph.select("shard").distinct().count() == 2
    asking = vectors.where("node % 300 = 0").selectExpr("node AS query_id", "vector", "node AS entry")
    jobs, found = [], []
    for width in (32, 512):
        spark.sparkContext.setJobGroup(f"width-{width}", "search")
        rows = neighbours.search(asking, graph, width).collect()
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"width-{width}")))
        found.append(sum(r.distance for r in rows))
        assert len(rows) == 30 * 11 and sum(r.distance == 0 for r in rows) == 30
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[0] == jobs[1] < 20
    assert found[1] < found[0]


def test_archives_round_trip(spark):
    rng = random.Random(6)
    same = "é" * 700
    trap = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n" * 30
    html = {1: None, 2: "", 3: same, 4: same, 5: same, 6: trap, 7: f"{trap}WARC/1.1\r\n", 8: "short", 9: "short"}
    html |= {i: sentence(rng, rng.randint(0, 900)) for i in range(10, 60)}
    pages = spark.createDataFrame([(i, f"http://a.example/{i}\r\n", h) for i, h in html.items()],
                                  "page_id long, url string, html string")
    path = run_dir(spark, "test-archives")
    warc.write_archives(pages.repartition(3), path)
    found = {r.page_id: r for r in warc.read_archives(spark, path).collect()}
    assert set(found) == set(html)
    for i, h in html.items():
        payload = (h or "").encode()
        revisit = h == same and i != 5
        assert (found[i].payload_bytes, found[i].payload_digest, found[i].record_type, found[i].refers_to) == (
            len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if revisit else "response",
            5 if revisit else None)


@pytest.mark.parametrize("start", ["WARC/1.0", "WXRC/1.1"])
def test_archives_without_a_readable_record_raise(spark, start):
    path = run_dir(spark, "test-archives")
    warc.write_archives(spark.createDataFrame([(1, "http://a.example/", "x")], "page_id long, url string, html string"),
                        path)
    assert warc.read_archives(spark, path).count() == 1
    # A record made up for the test, with a first line that cannot be read.
    record = f"{start}\r\nWARC-Type: response\r\nContent-Length: 1\r\n\r\nx"
    spark.createDataFrame([(record,)], "value string").write.mode("append").option("lineSep", "\r\n\r\n").text(path)
    with pytest.raises(ValueError, match="damaged archives"):
        warc.read_archives(spark, path)


def test_page_verdicts(spark):
    pages = [
        (1, "https://WWW.Example.com/en/a?x", None), (2, "http://example.com/en/a", ""),
        (3, "http://b.net/es/", None), (4, "http://c.org/x", '<link rel="canonical" href="http://b.net/es/">'),
        (5, "http://d.org/", '<meta http-equiv="refresh" content="0; url=//c.org/x">'),
        (6, "http://e.org/", '<link rel=canonical href=/y>'), (7, None, None), (8, "no address", None),
        (9, "http://e.org/y", "<link href='http://f.com/' rel='canonical'>"), (9, "http://e.org/y", None),
        (10, "http://e.org/y/#top", '<link rel="canonical" href="http://b.net/fr/">'),
    ]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = url_filter.judge_pages(table.unionByName(
        spark.createDataFrame([(11, "http://f.com/", None), (12, "http://b.net/fr/", None)], table.schema))).collect()
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows}
    assert len(rows) == 13
    assert found == {
        1: ("www.example.com", "/en/a", "www.example.com/en/", "allow"),
        2: ("example.com", "/en/a", "example.com/en/", "block"),
        3: ("b.net", "/es/", "net/es/", "block"), 4: ("c.org", "/x", None, "block"), 5: ("d.org", "/", None, "block"),
        6: ("e.org", "/", None, "allow"), 7: ("", "", None, "allow"), 8: ("", "", None, "allow"),
        9: ("e.org", "/y", None, "allow"), 10: ("e.org", "/y/", None, "block"),
        11: ("f.com", "/", "com/", "allow"), 12: ("b.net", "/fr/", "net/fr/", "block"),
    }


def test_page_verdicts_from_targets_that_are_no_pages(spark):
    table = spark.createDataFrame([
        (1, "http://c.org/x", '<link rel="canonical" href="http://b.net/es/1">'), (2, "http://c.org/z", None),
        (3, "http://d.org/", '<meta http-equiv="refresh" content="0; url=http://www.c.org/x/">'),
    ], "page_id long, url string, html string")
    found = {r.page_id: (r.verdict, r.inherited) for r in url_filter.judge_pages(table).collect()}
    assert found == {1: ("block", True), 2: ("allow", False), 3: ("allow", False)}


def test_page_verdicts_keep_queries_apart(spark):
    table = spark.createDataFrame([
        (1, "http://c.org/view?id=1", '<link rel="canonical" href="http://b.net/es/1">'),
        (2, "http://c.org/view?id=2", None), (3, "https://www.c.org/view/?id=1#top", None),
    ], "page_id long, url string, html string")
    found = {r.page_id: r.verdict for r in url_filter.judge_pages(table).collect()}
    assert found == {1: "block", 2: "allow", 3: "allow"}


def test_empty_tables(spark, no_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    path = run_dir(spark, "test-archives")
    warc.write_archives(pages, path)
    for result in (
        exact_dedup.copy_groups(no_docs), exact_dedup.drop_copies(no_docs), jaccard.drop_near_duplicates(no_docs),
        mixing.sample_mix(no_docs), packing.pack_documents(no_docs, packing.default_tokenizer()),
        quality.score_quality(no_docs, labels), line_dedup.drop_repeated_lines(no_docs),
        substring_dedup.drop_repeated_passages(no_docs), url_filter.judge_pages(pages),
        warc.read_archives(spark, path),
    ):
        assert result.count() == 0
