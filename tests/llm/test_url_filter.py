"""Verdicts on linked pages against union-find, and link targets against the standard library."""

from __future__ import annotations

import random
from urllib.parse import urldefrag, urljoin

import pytest
from pyspark.sql import functions as F

from storelytics.llm import url_filter
from storelytics.llm.aliases import alias_groups


def _groups(links):
    """The smallest member of each node's group, by union-find."""
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {x: root(x) for x in parent}


@pytest.mark.parametrize("order", ["rising", "falling", "mixed", "star"])
def test_groups_of_long_chains(spark, order):
    names = [f"{n:04}" for n in range(400)]
    if order == "falling":
        names.reverse()
    if order == "mixed":
        random.Random(1).shuffle(names)
    links = [(names[0], n) for n in names] if order == "star" else list(zip(names, names[1:], strict=False))
    links += [("x", "y"), ("y", "x"), ("z", "z")]
    found = alias_groups(spark.createDataFrame([*links, (None, "x"), ("y", None)], "src string, dst string"))
    assert {r.url: r.alias_group for r in found.collect()} == _groups(links)


def test_targets_resolve_as_in_browsers(spark):
    pages = ["http://c.org/x/a", "http://c.org", "https://c.org/x/", "http://c.org/a/b/c?q=/1"]
    targets = ["b", "./b", "../b", "../../../b", "b/.", "b/..", "/r/./s", "//D.org/x", "?k=1", "http://e.org/A?b#c",
               "b?c=../d", "b#c", "/"]
    rows = spark.createDataFrame([(p, t) for p in pages for t in targets], "url string, target string")
    found = rows.withColumn("found", url_filter.resolve(F.col("url"), F.col("target"))).collect()
    for r in found:
        expected = urldefrag(urljoin(r.url, r.target))[0].replace("D.org", "d.org")
        expected += "/" if expected.count("/") == 2 and "?" not in expected else ""
        assert r.found == expected.replace("c.org?", "c.org/?"), (r.url, r.target)
    none = spark.createDataFrame([("http://c.org/", t) for t in ("", "#top", "mailto:a@c.org", "  ")], rows.schema)
    assert [r[0] for r in none.select(url_filter.resolve(F.col("url"), F.col("target"))).collect()] == [None] * 4


def test_linked_pages_share_verdicts(spark):
    rng = random.Random(8)
    urls = [f"http://{h}/{p}" for h in ("a.org", "b.net", "c.com", "d.org") 
            for p in ("x", "x/", "y?z=1", *[f"es/{n}" for n in range(40)], *[f"a{n}" for n in range(40)])]
    pages, links = [], []
    for n in range(300):
        url, target = rng.choice(urls), rng.choice([*urls, "http://gone.net/fr/"])
        tag = rng.choice([f'<link rel="canonical" href="{target}">', f'<meta http-equiv=refresh content="0;url={target}">', None,
                          None])
        pages.append((n, url, tag, "extra"))
        links += [(url, url), (url, target)] if tag else [(url, url)]
    groups = _groups(links)

    def rule(url):
        host, path = url.removeprefix("http://").split("/", 1)
        return ("allow" if host.endswith("com") else
                "block" if host.endswith("net") and path.startswith(("es/", "fr/")) else None)

    verdicts = {}
    for url, group in groups.items():
        verdicts.setdefault(group, set()).add(rule(url))
    found = url_filter.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string, verdict string"))
    rows = found.collect()
    assert len(rows) == 300
    for r in rows:
        url = pages[r.page_id][1]
        group = verdicts[groups[url]]
        assert r.verdict == (rule(url) or ("allow" if "allow" in group or "block" not in group else "block"))
    assert {r.verdict for r in rows if r.inherited} == {"allow", "block"}
