"""The bucketed (skew-safe) window computations against brute force on random
inputs in which one user holds most rows, spread over a few hours and days."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from storelytics.operators import events, learning
from storelytics.sources.model import SCHEMAS


def _random_views(seed: int, n: int = 300):
    rng = random.Random(seed)
    start = dt.datetime(2025, 8, 1)
    rows = []
    for i in range(n):
        user = 1 if rng.random() < 0.6 else rng.randint(2, 6)
        ts = start + dt.timedelta(minutes=rng.randint(0, 60 * 30))
        rows.append((i, user, ts, rng.randint(1, 8)))
    # Replays of some views and a reused id with different content.
    rows += [rows[k] for k in range(0, n, 37)]
    rows.append((5, 2, start, 3))
    return rows


def test_browsing_paths_equals_per_user_sequence(spark):
    for seed in range(3):
        rows = _random_views(seed)
        df = spark.createDataFrame(
            [(e, u, "page_view", ts, ts, None, None, (p, None, None, None, None, None, None))
             for e, u, ts, p in rows], SCHEMAS["user_events"])
        distinct = sorted(set(rows), key=lambda r: (r[1], r[2], r[0], r[3]))
        expected = Counter()
        for a, b in zip(distinct, distinct[1:]):
            if a[1] == b[1]:
                expected[(a[3], b[3])] += 1
        got = {(r[0], r[1]): r[2] for r in events.browsing_paths(df).collect()}
        assert got == dict(expected), seed


def test_prior_order_counts_equal_brute_force(spark):
    rng = random.Random(11)
    start = dt.datetime(2025, 11, 1)
    orders = []
    carts = []
    for i in range(200):
        user = 1 if rng.random() < 0.5 else rng.choice([2, 3, None])
        t = start + dt.timedelta(hours=rng.randint(0, 24 * 10))
        orders.append((i, user, t))
    for c in range(150):
        user = 1 if rng.random() < 0.5 else rng.choice([2, 3, None])
        t = start + dt.timedelta(hours=rng.randint(0, 24 * 10))
        carts.append((c, user, t))
    carts.append((999, 1, orders[0][2]))  # a cart at the same instant as an order
    o_df = spark.createDataFrame(
        [(i, u, t, "delivered", None, None, None, None, None, None, None) for i, u, t in orders],
        SCHEMAS["store_orders"])
    c_df = spark.createDataFrame(
        [(c, u, None, "mobile", t, t, True, False, None) for c, u, t in carts], SCHEMAS["carts"])
    got = {r["cart_id"]: r["prior_orders"] for r in learning.prior_order_counts(c_df, o_df).collect()}
    for c, u, t in carts:
        expected = 0 if u is None else sum(1 for _, ou, ot in orders if ou == u and ot < t)
        assert got[c] == expected, c
