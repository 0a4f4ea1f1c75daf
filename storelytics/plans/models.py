"""Approximate-aggregate and learned-model jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelytics.operators import approx, forecast, graph, learning
from storelytics.runtime import run_dir
from storelytics.sources.store import StoreTables

CONVERSION_SPLIT = "2025-12-15 00:00:00"


def approx_unique_viewers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views and approximate distinct viewers per product."""
    return approx.approx_unique_viewers(StoreTables(spark, base_dir).user_events)


def approx_daily_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct active users and exact events per day."""
    return approx.approx_daily_active_users(StoreTables(spark, base_dir).user_events)


def approx_order_value_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly order count and approximate median, 90th and 99th percentile totals."""
    return approx.approx_order_value_percentiles(StoreTables(spark, base_dir).store_orders)


def approx_top_search_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalised search terms with at least 1% of all searches."""
    return approx.approx_top_search_terms(StoreTables(spark, base_dir).user_events)


def cart_conversion_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the conversion model on carts created before the split, save it
    under a fresh folder, and score the carts created on or after it."""
    t = StoreTables(spark, base_dir)
    out = run_dir(spark, "cart_conversion_model")
    features = learning.cart_features(t.carts, t.cart_items, t.products, t.store_orders)
    features.write.parquet(f"{out}/features")
    features = spark.read.parquet(f"{out}/features")
    model = learning.fit_conversion_model(features, CONVERSION_SPLIT, f"{out}/model")
    scored = learning.score_carts(model, features, CONVERSION_SPLIT)
    scored.write.parquet(f"{out}/scores")
    return spark.read.parquet(f"{out}/scores").select("cart_id", "probability")


def product_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top-10 ALS recommendations per user from purchases and page views."""
    t = StoreTables(spark, base_dir)
    strength = learning.interaction_strength(
        t.user_events, graph.purchase_edges(t.store_orders, t.order_items))
    out = f"{run_dir(spark, 'product_recommendations')}/recommendations"
    learning.recommend_products(strength, t.products, k=10).write.parquet(out)
    return spark.read.parquet(out).orderBy("user_id", "rank")


def demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units of every product expected to sell in four weeks, and what the stock lacks."""
    t = StoreTables(spark, base_dir)
    return forecast.demand_forecast(t.products, t.store_orders, t.order_items)
