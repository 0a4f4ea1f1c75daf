"""Hand-computed edge cases on tiny inputs built in the test (all rows made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from storelytics.operators import carts, catalog, derive, events, graph, journeys, orders, sessions
from storelytics.sources.model import EVENT_DATA_DDL, SCHEMAS

D = Decimal
T = dt.datetime


def _events(spark, rows):
    """rows: (event_id, user_id, event_type, ts, product_id, category, term)"""
    full = [(e, u, t, ts, ts, None, "mobile",
             (p, c, None, None, term, 0 if term else None, None)) for e, u, t, ts, p, c, term in rows]
    return spark.createDataFrame(full, SCHEMAS["user_events"])


def test_recently_viewed_keeps_cutoff_and_latest(spark):
    ev = _events(spark, [
        (1, 1, "page_view", T(2025, 7, 1), 10, "a", None),          # exactly at the cutoff
        (2, 1, "page_view", T(2025, 8, 1), 11, "b", None),
        (3, 1, "page_view", T(2025, 9, 1), 11, "c", None),          # later view of 11
        (4, 1, "page_view", T(2025, 6, 30, 23, 59), 12, "d", None),  # before the cutoff
        (3, 1, "page_view", T(2025, 9, 1), 11, "c", None),          # replay
    ])
    rows = [tuple(r) for r in events.recently_viewed(ev, 1, "2026-01-01 00:00:00", 6, 5).collect()]
    assert rows == [(11, T(2025, 9, 1), "c"), (10, T(2025, 7, 1), "a")]
    assert [r.product_id for r in events.recently_viewed(ev, 1, "2025-09-30 00:00:00", days=29).collect()] == [11]
    assert events.recently_viewed(ev, 1, "2025-09-30 00:00:00", days=28).count() == 0


def test_popularity_counts_views_and_viewers(spark):
    ev = _events(spark, [(i, 7, "page_view", T(2025, 8, 1, i), 5, "x", None) for i in range(3)]
                 + [(9, None, "page_view", T(2025, 8, 2), 5, "x", None)])
    assert [tuple(r) for r in events.product_popularity(ev).collect()] == [(5, 4, 1)]


def test_dayparts(spark):
    hours = [5, 6, 11, 12, 17, 18, 21, 22]
    ev = _events(spark, [(h, 1, "search", T(2025, 8, 1, h), None, None, f"t{h}") for h in hours])
    got = {r["search_term"]: r["time_of_day"] for r in events.search_terms_by_daypart(ev).collect()}
    assert [got[f"t{h}"] for h in hours] == ["night", "morning", "morning", "afternoon",
                                             "afternoon", "evening", "evening", "night"]


def test_low_stock_threshold_and_unknown_category(spark):
    products = spark.createDataFrame(
        [(1, 1, "a", None, D("1.00"), 4, T(2025, 1, 1), T(2025, 1, 1)),
         (2, 1, "b", None, D("1.00"), 5, T(2025, 1, 1), T(2025, 1, 1)),
         (3, None, "c", None, D("1.00"), 0, T(2025, 1, 1), T(2025, 1, 1))], SCHEMAS["products"])
    cats = spark.createDataFrame([(1, "books", None, None)], SCHEMAS["categories"])
    assert [r[0] for r in catalog.low_stock(products, cats).collect()] == [1]


def test_variant_filter_any_element(spark):
    docs = spark.createDataFrame(
        [(1, "fashion", "{}", [("s1", "blue", "S"), ("s2", "red", "L")], None),
         (2, "fashion", "{}", [("s3", "red", "XL")], None),
         (3, "fashion", "{}", [], None),
         (4, "fashion", "{}", None, None),
         (5, "fashion", "{}", [("s5", "Blue", "M")], None)], SCHEMAS["product_catalog"])
    rows = catalog.catalog_by_variant(docs).collect()
    assert [(r["product_id"], len(r["variants"]), r["match_count"]) for r in rows] == [(1, 2, 1)]


def test_cart_summary_counts_lines_and_drops_empty_carts(spark):
    cart_rows = spark.createDataFrame(
        [(1, 5, None, "mobile", T(2025, 12, 1), T(2025, 12, 1), True, False, None),
         (2, 5, None, "mobile", T(2025, 12, 2), T(2025, 12, 2), True, False, None)],
        SCHEMAS["carts"])
    items = spark.createDataFrame(
        [(1, 1, 10, 2, T(2025, 12, 1)), (2, 1, 11, 1, T(2025, 12, 1)),
         (2, 1, 11, 1, T(2025, 12, 1))],  # an exported copy
        SCHEMAS["cart_items"])
    products = spark.createDataFrame(
        [(10, 1, "a", None, D("10.00"), 1, T(2025, 1, 1), T(2025, 1, 1)),
         (11, 1, "b", None, D("5.50"), 1, T(2025, 1, 1), T(2025, 1, 1))], SCHEMAS["products"])
    rows = carts.cart_summary(cart_rows, items, products).collect()
    assert [(r["cart_id"], r["item_count"], r["total_amount"]) for r in rows] == [(1, 2, D("25.50"))]


def test_cart_abandonment_null_flag_and_empty_window(spark):
    c = spark.createDataFrame(
        [(i, None, None, None, T(2025, 12, 20), T(2025, 12, 20), True, flag, None)
         for i, flag in enumerate([False, True, None])], SCHEMAS["carts"])
    assert tuple(carts.cart_abandonment(c).first()) == (D("33.33"), 3, 1)
    assert tuple(carts.cart_abandonment(c, days=1).first()) == (None, 0, 0)


def _orders(spark, rows):
    """rows: (order_id, user_id, order_date, status)"""
    return spark.createDataFrame(
        [(o, u, d, s, D("1.00"), D("0.08"), D("5.99"), "standard", None, d.date(), d.date())
         for o, u, d, s in rows], SCHEMAS["store_orders"])


def test_avg_days_between_purchases(spark):
    users = spark.createDataFrame([(1, "Sárah", "e", "h", None, None, None, T(2025, 1, 1), None)],
                                  SCHEMAS["users"])
    o = _orders(spark, [(1, 1, T(2025, 1, 1, 23, 59), "delivered"),
                        (2, 1, T(2025, 1, 2, 0, 1), "shipped"),
                        (3, 1, T(2025, 1, 6), "Delivered"),
                        (4, 1, T(2025, 3, 1), "cancelled")])
    assert orders.avg_days_between_purchases(users, o, "sarah").first()[0] == D("2.5")
    single = _orders(spark, [(1, 1, T(2025, 1, 1), "delivered")])
    assert orders.avg_days_between_purchases(users, single, "SARAH").first()[0] is None


def test_customer_recency_never_buyers_last(spark):
    users = spark.createDataFrame(
        [(u, f"u{u}", "e", "h", None, None, None, T(2025, 1, 1), None) for u in (1, 2, 3)],
        SCHEMAS["users"])
    o = _orders(spark, [(1, 1, T(2025, 12, 30, 23), "delivered"),
                        (2, 2, T(2025, 12, 31), "cancelled"),
                        (3, 3, T(2025, 11, 1), None)])
    rows = [tuple(r) for r in orders.customer_recency(users, o).collect()]
    assert rows == [(1, "u1", 1, 2), (2, "u2", 0, None), (3, "u3", 0, None)]


def test_order_history_fans_out_over_payments(spark):
    users = spark.createDataFrame([(1, "sarah", "e", "h", None, None, None, T(2025, 1, 1), None)],
                                  SCHEMAS["users"])
    o = _orders(spark, [(1, 1, T(2025, 5, 1), "delivered"), (2, 1, T(2025, 6, 1), "pending")])
    items = spark.createDataFrame(
        [(11, 1, 5, "a", D("1.00"), 1, D("1.00")), (12, 1, 6, "b", D("2.00"), 1, D("2.00")),
         (21, 2, 5, "a", D("1.00"), 1, D("1.00"))], SCHEMAS["order_items"])
    pays = spark.createDataFrame(
        [(1, 1, "paypal", "declined", D("3.00"), T(2025, 5, 1), None, None),
         (2, 1, "paypal", "approved", D("3.00"), T(2025, 5, 1), None, None)], SCHEMAS["payments"])
    rows = orders.order_history(users, o, items, pays).collect()
    assert len(rows) == 4 and {r["order_id"] for r in rows} == {1}


def test_bought_together_counts_orders_once(spark):
    items = spark.createDataFrame(
        [(1, 1, 10, "a", D("1"), 1, D("1")), (2, 1, 10, "a", D("1"), 1, D("1")),
         (3, 1, 11, "b", D("1"), 1, D("1"))], SCHEMAS["order_items"])
    got = sorted(tuple(r) for r in graph.frequently_bought_with_edges(items).collect())
    assert got == [(10, 11, 1), (11, 10, 1)]


def test_viewed_then_purchased_weights_views(spark):
    ev = _events(spark, [(1, 7, "page_view", T(2025, 8, 1), 101, "x", None),
                         (2, 7, "page_view", T(2025, 8, 2), 101, "x", None)])
    purchased = spark.createDataFrame([(7, 101, 1), (7, 200, 1)],
                                      "user_id long, product_id long, count long")
    products = spark.createDataFrame([(200, 1, "Y", None, D("1"), 1, T(2025, 1, 1), T(2025, 1, 1))],
                                     SCHEMAS["products"])
    got = [tuple(r) for r in graph.viewed_then_purchased(ev, purchased, products).collect()]
    assert got == [(200, "Y", 2)]


def test_cross_device_needs_two_devices(spark):
    s = spark.createDataFrame(
        [(f"s{i}", 1, "mobile", "expired", None, T(2025, 10, 1), T(2025, 10, 1),
          T(2025, 10, 2), None) for i in range(2)], SCHEMAS["sessions"])
    assert sessions.cross_device_users(s).count() == 0


def test_session_cache_ttl(spark):
    def row(sid, user, status, expires):
        return (sid, user, "mobile", status, None, T(2025, 12, 30), T(2025, 12, 31), expires, None)

    s = spark.createDataFrame([
        row("a", 1, "active", T(2026, 1, 1, 0, 1, 30)),
        row("b", 2, "active", T(2025, 12, 31, 23)),
        row("c", 3, "revoked", T(2026, 1, 2))], SCHEMAS["sessions"])
    got = {r["user_id"]: (r["key"], r["ttl_seconds"]) for r in sessions.warm_session_cache(s).collect()}
    assert got == {1: ("session:user:1", 90), 2: ("session:user:2", 86400)}
    value = sessions.warm_session_cache(s).filter(F.col("user_id") == 1).first()["value"]
    assert value == ('{"session_id":"a","user_id":1,"device_type":"mobile",'
                     '"last_active_at":"2025-12-31 00:00:00","expires_at":"2026-01-01 00:01:30",'
                     '"restored_from_session_id":null,"status":"active"}')


def test_order_totals_and_refund_rounding(spark):
    o = _orders(spark, [(1, 1, T(2025, 5, 1), "delivered")])
    items = spark.createDataFrame([(1, 1, 5, "a", D("50.00"), 2, D("100.00"))],
                                  SCHEMAS["order_items"])
    t = derive.order_totals(o, items).first()
    assert (t["lines_total"], t["tax"], t["shipping_fee"], t["total"]) == \
        (D("100.00"), D("8.00"), D("5.99"), D("113.99"))
    lines = spark.createDataFrame([(1, 1, D("19.99"), 3)],
                                  "order_item_id long, product_id long, unit_price decimal(10,2), "
                                  "quantity int")
    ret = spark.createDataFrame([(7, 1, D("0.15"))],
                                "return_item_id long, order_item_id long, restocking_rate decimal(5,4)")
    r = derive.compute_refunds(ret, lines).first()
    assert (r["subtotal"], r["restocking_fee"], r["refund_amount"]) == \
        (D("59.97"), D("9.00"), D("50.97"))


def test_browsing_paths_cross_hour_boundaries(spark):
    # Views of one user at 10:59, 11:00 and 13:30 cross two hour buckets.
    ev = _events(spark, [(1, 1, "page_view", T(2025, 8, 1, 10, 59), 1, "x", None),
                         (2, 1, "page_view", T(2025, 8, 1, 11, 0), 2, "x", None),
                         (3, 1, "page_view", T(2025, 8, 1, 13, 30), 2, "x", None),
                         (4, 2, "page_view", T(2025, 8, 1, 13, 30), 3, "x", None)])
    got = sorted(tuple(r) for r in events.browsing_paths(ev).collect())
    assert got == [(1, 2, 1), (2, 2, 1)]


def test_event_data_schema_is_declared():
    assert EVENT_DATA_DDL.startswith("struct<product_id:bigint")


def test_shallow_tree_walk_falls_back_for_deep_chains_and_cycles(spark):
    from storelytics.operators import hierarchy

    # Made-up categories: a chain 1 <- 2 <- ... <- 8, a two-node cycle 20 <-> 21,
    # a node leading into the cycle, and a parent that does not exist.
    rows = [(1, "c1", None, None)] + [(i, f"c{i}", i - 1, None) for i in range(2, 9)]
    rows += [(20, "x", 21, None), (21, "y", 20, None), (22, "z", 20, None), (30, "w", 99, None)]
    cats = spark.createDataFrame(rows, SCHEMAS["categories"])
    got = {r[0]: tuple(r[1:]) for r in hierarchy.category_paths(cats).collect()}
    full = {r[0]: tuple(r[1:]) for r in hierarchy.resolve_chains(
        cats, "category_id", "parent_category_id", "category_name").collect()}
    assert got == full
    assert got[8] == (1, 7, "c1/c2/c3/c4/c5/c6/c7/c8")
    assert got[20] == got[22] == (None, None, None)
    assert got[30] == (30, 0, "w")
    shallow = spark.createDataFrame(rows[:3], SCHEMAS["categories"])
    assert {r[0]: r[2] for r in hierarchy.category_paths(shallow).collect()} == {1: 0, 2: 1, 3: 2}


def test_purchase_journeys_count_only_earlier_views(spark):
    def view(event_id, ts, device, user=1, product=5):
        return (event_id, user, "page_view", ts, ts, None, device, (product, None, None, None, None, None, None))

    ev = spark.createDataFrame([
        view(1, T(2025, 3, 1, 9), None), view(2, T(2025, 3, 1, 9), "tablet"),   # one moment, one device known
        view(3, T(2025, 3, 4, 8), "mobile"), view(3, T(2025, 3, 4, 8), "mobile"),  # a replay
        view(4, T(2025, 3, 4, 10), "laptop"),                                   # at the moment of order 11
        view(5, T(2025, 3, 1), "mobile", user=2), view(6, T(2025, 3, 1), "mobile", product=6),
    ], SCHEMAS["user_events"])
    sold = spark.createDataFrame(
        [(10, 1, T(2025, 3, 1, 9)), (11, 1, T(2025, 3, 4, 10)), (12, 1, T(2025, 4, 1)), (13, None, T(2025, 4, 1))],
        "order_id long, user_id long, order_date timestamp_ntz")
    lines = spark.createDataFrame([(100, 10, 5), (101, 11, 5), (102, 12, 5), (103, 13, 5), (104, 12, None)],
                                  "order_item_id long, order_id long, product_id long")
    got = {r["order_item_id"]: tuple(r)[4:] for r in journeys.purchase_journeys(ev, sold, lines).collect()}
    start = T(2025, 3, 1, 9)
    assert got == {
        100: (0, None, None, None, None, False),
        101: (3, start, T(2025, 3, 4, 8), "tablet", "mobile", True),
        102: (4, start, T(2025, 3, 4, 10), "tablet", "laptop", True),
    }
