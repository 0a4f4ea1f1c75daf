"""Jobs without a SQL statement of their answer, checked against brute force."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from storelytics.functions.text import normalize_term_py
from storelytics.operators import derive, graph
from storelytics.plans import analytics, derived, graphs
from storelytics.sources.store import StoreTables
from tests.compare import assert_same_rows, duck_rows, spark_rows


def test_product_rank_is_the_pagerank_fixed_point(spark, duck, sf_dir):
    edges = duck.execute(graphs.FREQUENTLY_BOUGHT_WITH_EDGES_SQL).fetchall()
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    index = {n: i for i, n in enumerate(nodes)}
    out_w = defaultdict(float)
    for a, _, w in edges:
        out_w[a] += w
    n = len(nodes)
    rank = [1.0 / n] * n
    for _ in range(500):
        nxt = [0.15 / n] * n
        for a, b, w in edges:
            nxt[index[b]] += 0.85 * rank[index[a]] * w / out_w[a]
        done = max(abs(x - y) for x, y in zip(nxt, rank)) < 1e-15
        rank = nxt
        if done:
            break
    got = {r["product_id"]: r["rank"] for r in graphs.product_rank(spark, sf_dir).collect()}
    assert set(got) == set(nodes)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-6)
    for node, i in index.items():
        assert math.isclose(got[node], rank[i], rel_tol=1e-4), node


def test_purchase_components_match_union_find(spark, duck, sf_dir):
    pairs = duck.execute(graphs.PURCHASE_EDGES_SQL).fetchall()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, p, _ in pairs:
        ru, rp = find(("user", u)), find(("product", p))
        if ru != rp:
            parent[ru] = rp
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    expected = {}
    for group in members.values():
        smallest = min(v for kind, v in group if kind == "product")
        for node in group:
            expected[node] = smallest
    got = {(r["node_type"], r["node_id"]): r["component_id"]
           for r in graphs.purchase_components(spark, sf_dir).collect()}
    assert got == expected


def test_sample_is_exact_and_reproducible(spark, duck, sf_dir):
    n = duck.execute("SELECT count(DISTINCT order_id) FROM store_orders "
                     "WHERE status = 'delivered'").fetchall()[0][0]
    first = {r[0] for r in derived.sample_delivered_orders(spark, sf_dir).collect()}
    again = {r[0] for r in derived.sample_delivered_orders(spark, sf_dir).collect()}
    assert len(first) == int(0.08 * n) and first == again
    delivered = {r[0] for r in duck.execute(
        "SELECT order_id FROM store_orders WHERE status = 'delivered'").fetchall()}
    assert first <= delivered
    t = StoreTables(spark, sf_dir)
    other = {r[0] for r in derive.sample_delivered_orders(t.store_orders, 0.08, seed=7).collect()}
    assert len(other) == len(first) and other != first
    half = derive.sample_delivered_orders(t.store_orders, 0.5, seed=7, buckets=8).count()
    assert half == int(0.5 * n)


def test_search_without_results_matches_python(spark, duck, sf_dir):
    rows = duck.execute(
        "SELECT DISTINCT event_id, user_id, ts, data.search_term, data.results_count "
        "FROM user_events "
        "WHERE event_type = 'search' AND data.search_term IS NOT NULL").fetchall()
    searches, zero, users = Counter(), Counter(), defaultdict(set)
    for _, user, _, term, results in rows:
        key = normalize_term_py(term)
        if key is None:
            continue
        searches[key] += 1
        zero[key] += results == 0
        if user is not None:
            users[key].add(user)
    expected = {k: (searches[k], zero[k], len(users[k])) for k in searches if zero[k] > 0}
    got = {r["term"]: (r["searches"], r["zero_result"], r["searchers"], r["zero_share"])
           for r in analytics.search_without_results(spark, sf_dir).collect()}
    assert expected and set(got) == set(expected)
    for k, (n, z, u) in expected.items():
        assert got[k][:3] == (n, z, u)
        assert float(got[k][3]) == round(z / n + 1e-12, 4)
    assert normalize_term_py("Wireless  Headphones ") == normalize_term_py("wireless headphones")


def test_assign_shipping_uses_latest_address(spark, duck, sf_dir):
    expected = duck_rows(duck, """
        WITH latest AS (
          SELECT user_id, max(address_id) AS addr FROM addresses
          WHERE address_type = 'shipping' GROUP BY user_id)
        SELECT o.order_id, l.addr,
               CAST(o.order_date AS DATE) + CAST(CASE o.shipping_option
                   WHEN 'standard' THEN 3 WHEN 'mid_tier' THEN 2 WHEN 'expedited' THEN 1
                   WHEN 'overnight' THEN 1 END AS INTEGER),
               CAST(o.order_date AS DATE) + CAST(CASE o.shipping_option
                   WHEN 'standard' THEN 7 WHEN 'mid_tier' THEN 5 WHEN 'expedited' THEN 3
                   WHEN 'overnight' THEN 1 END AS INTEGER)
        FROM store_orders o LEFT JOIN latest l ON l.user_id = o.user_id""")
    actual = spark_rows(derived.assign_shipping(spark, sf_dir))
    assert_same_rows(actual, expected, context="assign_shipping")


def test_recommendations_beat_chance_on_held_out_purchases(spark):
    import os

    from pyspark.sql import functions as F

    from storelytics.operators import learning

    # Scale 0.1: the smaller tables have too few products for a meaningful hit rate.
    t = StoreTables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))
    split = F.to_timestamp_ntz(F.lit("2025-10-01 00:00:00"))
    early = t.store_orders.filter(F.col("order_date") < split)
    late = t.store_orders.filter(F.col("order_date") >= split)
    train = learning.interaction_strength(
        t.user_events.filter(F.col("ts") < split), graph.purchase_edges(early, t.order_items))
    recs = learning.recommend_products(train, t.products, k=10)
    held = graph.purchase_edges(late, t.order_items).select("user_id", "product_id").distinct()
    users = recs.select("user_id").distinct().join(held.select("user_id").distinct(), "user_id")
    hits = recs.join(held, ["user_id", "product_id"]).select("user_id").distinct().count()
    n_users = users.count()
    n_products = t.products.count()
    per_user = held.join(users, "user_id").groupBy("user_id").count().agg(F.avg("count")).first()[0]
    chance = 1 - (1 - per_user / n_products) ** 10
    assert n_users > 0 and hits / n_users > 3 * chance, (hits, n_users, chance)


def test_co_purchase_rewrite_equals_path_count(spark):
    # Targets H1, H2; user A bought H1, H2, X; user B bought H1, X.
    products = spark.createDataFrame(
        [(1, 1, "H1 Headphone"), (2, 1, "H2 Headphone"), (3, 1, "X"), (4, 2, "Y")],
        "product_id bigint, category_id bigint, product_name string")
    categories = spark.createDataFrame([(1, "electronics"), (2, "books")],
                                       "category_id bigint, category_name string")
    purchased = spark.createDataFrame([(10, 1), (10, 2), (10, 3), (11, 1), (11, 3)],
                                      "user_id bigint, product_id bigint")
    got = [tuple(r) for r in graph.co_purchased(products, categories, purchased, k=5).collect()]
    assert got == [(3, "X", 3), (1, "H1 Headphone", 1), (2, "H2 Headphone", 1)]
    # No name matches: the whole category becomes the target set.
    fallback = graph.co_purchased(products, categories, purchased, name_contains="zzz", k=5)
    assert [r[0] for r in fallback.collect()] == [1, 3, 2]
    none = graph.co_purchased(products, categories, purchased, name_contains="zzz",
                              fallback=False)
    assert none.count() == 0


def test_components_on_a_long_path(spark):
    # A path product 1 - user 1 - product 2 - user 2 - ... - product 40.
    rows = [(u, u) for u in range(1, 40)] + [(u, u + 1) for u in range(1, 40)]
    rows += [(100, 500), (101, 500), (101, 501)]
    purchased = spark.createDataFrame([(u, p, 1) for u, p in rows],
                                      "user_id long, product_id long, count long")
    got = {(r[0], r[1]): r[2] for r in graph.purchase_components(purchased).collect()}
    assert {v for (kind, _), v in got.items() if kind == "product" and _ <= 40} == {1}
    assert got[("user", 39)] == 1
    assert got[("product", 501)] == 500 and got[("user", 100)] == 500


def test_product_rank_spreads_rank_of_sink_nodes(spark):
    edges = [(1, 2, 1), (2, 3, 2), (3, 1, 1), (1, 3, 1), (3, 4, 1)]  # product 4 has no out-edge
    df = spark.createDataFrame(edges, "product_id long, other_product_id long, "
                                      "co_purchase_count long")
    nodes = [1, 2, 3, 4]
    out = {a: sum(w for x, _, w in edges if x == a) for a in nodes}
    rank = {v: 0.25 for v in nodes}
    for _ in range(1000):
        sink = sum(rank[v] for v in nodes if v not in {a for a, _, _ in edges})
        nxt = {v: 0.15 / 4 + 0.85 * sink / 4 for v in nodes}
        for a, b, w in edges:
            nxt[b] += 0.85 * rank[a] * w / out[a]
        rank = nxt
    got = {r["product_id"]: r["rank"] for r in graph.product_rank(df).collect()}
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-6)
    for v in nodes:
        assert math.isclose(got[v], rank[v], rel_tol=1e-4), v


def test_product_rank_broadcasts_no_ranks(spark, monkeypatch):
    """Every join of a round that the optimizer sees asks for a merge join."""
    plans, write = [], graph.materialize

    def recorded(df, job):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return write(df, job)

    monkeypatch.setattr(graph, "materialize", recorded)
    edges = spark.createDataFrame([(1, 2, 1), (2, 1, 1), (2, 3, 2), (3, 2, 2)],
                                  "product_id long, other_product_id long, co_purchase_count long")
    assert graph.product_rank(edges).count() == 3
    for plan in plans:
        joins = [line for line in plan.split("\n") if " Join " in f" {line.lstrip(' :+-')}"]
        assert len(joins) == 3 and all("strategy=merge" in line for line in joins)
