"""Approximate aggregates against exact answers, and the learned models."""

from __future__ import annotations

import math

from storelytics.functions.text import normalize_term_py
from storelytics.operators import forecast
from storelytics.plans import models
from storelytics.sources.store import StoreTables
from tests.conftest import data_dir


def test_approx_unique_viewers_within_bound(spark, duck, sf_dir):
    exact = dict(duck.execute(
        "SELECT data.product_id, count(DISTINCT user_id) FROM user_events "
        "WHERE event_type = 'page_view' AND data.product_id IS NOT NULL GROUP BY 1").fetchall())
    views = dict(duck.execute(
        "SELECT data.product_id, count(DISTINCT event_id) FROM user_events "
        "WHERE event_type = 'page_view' AND data.product_id IS NOT NULL GROUP BY 1").fetchall())
    got = models.approx_unique_viewers(spark, sf_dir).collect()
    assert {r["product_id"] for r in got} == set(exact)
    for r in got:
        e = exact[r["product_id"]]
        assert abs(r["approx_viewers"] - e) <= 0.10 * e + 2
        assert r["view_count"] == views[r["product_id"]]


def test_approx_daily_active_users_within_bound(spark, duck, sf_dir):
    exact = {d: (u, n) for d, u, n in duck.execute(
        "SELECT CAST(ts AS DATE), count(DISTINCT user_id), count(DISTINCT event_id) "
        "FROM user_events GROUP BY 1 HAVING count(user_id) > 0").fetchall()}
    got = models.approx_daily_active_users(spark, sf_dir).collect()
    assert {r["day"] for r in got} == set(exact)
    for r in got:
        users, events = exact[r["day"]]
        assert abs(r["approx_users"] - users) <= 0.05 * users + 2
        assert r["events"] == events


def test_approx_percentiles_within_rank_bound(spark, duck, sf_dir):
    rows = duck.execute(
        "SELECT strftime(order_date, '%Y-%m'), total_amount FROM store_orders "
        "WHERE total_amount IS NOT NULL AND status IS NOT NULL AND status <> 'cancelled'"
    ).fetchall()
    by_month = {}
    for m, v in rows:
        by_month.setdefault(m, []).append(v)
    got = models.approx_order_value_percentiles(spark, sf_dir).collect()
    assert {r["month"] for r in got} == set(by_month)
    for r in got:
        vals = sorted(by_month[r["month"]])
        n = len(vals)
        assert r["orders"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert vals[lo - 1] <= r[col] <= vals[hi - 1]


def test_approx_top_search_terms_bounds(spark, duck, sf_dir):
    rows = duck.execute(
        "SELECT DISTINCT event_id, data.search_term FROM user_events "
        "WHERE event_type = 'search' AND data.search_term IS NOT NULL").fetchall()
    counts = {}
    for _, term in rows:
        key = normalize_term_py(term)
        if key is not None:
            counts[key] = counts.get(key, 0) + 1
    n = sum(counts.values())
    got = {r["term"]: r["approx_searches"] for r in models.approx_top_search_terms(spark, sf_dir).collect()}
    for term, c in counts.items():
        if c >= 0.01 * n:
            assert term in got
    for term, est in got.items():
        assert counts[term] >= 0.01 * n / 2
        assert abs(est - counts[term]) <= 0.001 * n


def test_cart_conversion_model_scores_held_out_carts(spark, duck, sf_dir):
    scores = models.cart_conversion_model(spark, sf_dir).collect()
    held = {c for (c,) in duck.execute(
        "SELECT cart_id FROM carts WHERE converted_to_order IS NOT NULL "
        "AND created_at >= TIMESTAMP '2025-12-15 00:00:00'").fetchall()}
    assert {r["cart_id"] for r in scores} == held
    assert all(0.0 <= r["probability"] <= 1.0 for r in scores)


def test_cart_conversion_auc_at_scale_01(spark):
    import os

    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.sql import functions as F

    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores = models.cart_conversion_model(spark, base)
    carts = StoreTables(spark, base).carts.select(
        "cart_id", F.col("converted_to_order").cast("double").alias("label"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label") \
        .evaluate(scores.join(carts, "cart_id"))
    assert auc >= 0.62, auc


def test_product_recommendations_top_k(spark, sf_dir):
    recs = models.product_recommendations(spark, sf_dir)
    rows = recs.collect()
    assert rows
    per_user = {}
    for r in rows:
        per_user.setdefault(r["user_id"], []).append(r)
    for user_rows in per_user.values():
        assert len(user_rows) <= 10
        scores = [r["score"] for r in sorted(user_rows, key=lambda r: r["rank"])]
        assert scores == sorted(scores, reverse=True)


def test_demand_forecast_beats_repeating_the_last_weeks(spark, duck):
    folder = data_dir("sf0.1")
    found = {r.product_id: r for r in models.demand_forecast(spark, folder).collect()}
    units = {}
    for name, first in (("last", "2025-11-06"), ("real", "2025-12-04")):
        units[name] = dict(duck.execute(f"""
            SELECT i.product_id, CAST(sum(quantity) AS BIGINT) FROM read_parquet('{folder}/order_items.parquet') i
            JOIN read_parquet('{folder}/store_orders.parquet') o USING (order_id)
            WHERE quantity > 0 AND coalesce(status <> 'cancelled', true) AND order_date >= TIMESTAMP '{first}'
              AND order_date < TIMESTAMP '{first}' + INTERVAL 28 DAY GROUP BY 1""").fetchall())
    real = units["real"]
    error = sum(abs(r.forecast_units - real.get(p, 0)) for p, r in found.items())
    assert error <= 0.85 * sum(abs(units["last"].get(p, 0) - real.get(p, 0)) for p in found)
    assert all(r.forecast_units >= 0 and r.shortfall == max(0.0, r.forecast_units - r.stock_quantity)
               for r in found.values())


def test_demand_forecast_without_orders(spark, small_dir):
    t = StoreTables(spark, small_dir)
    none = forecast.demand_forecast(t.products, t.store_orders, t.order_items, as_of="2020-01-01 00:00:00").collect()
    assert len(none) == t.products.count() and {r.forecast_units for r in none} == {0.0}
