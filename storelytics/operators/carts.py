"""Cart questions: contents and value, abandonment and conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelytics.functions.columns import DEFAULT_AS_OF, days_ago, div_half_up


def cart_lines(cart_items: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct cart lines (exported copies once) of known products, valued at
    today's price: cart_id, product_id, quantity, value."""
    prices = products.select("product_id", "base_price")
    return (cart_items.select("cart_item_id", "cart_id", "product_id", "quantity", "added_at")
            .distinct()
            .join(prices, "product_id")
            .select("cart_id", "product_id", "quantity",
                    (F.col("quantity") * F.col("base_price")).alias("value")))


def cart_totals(cart_items: DataFrame, products: DataFrame) -> DataFrame:
    """Per cart: item_count (lines, not units) and total_amount at today's price."""
    return (cart_lines(cart_items, products).groupBy("cart_id")
            .agg(F.count(F.lit(1)).cast("bigint").alias("item_count"),
                 F.sum("value").cast("decimal(20,2)").alias("total_amount")))


def cart_summary(carts: DataFrame, cart_items: DataFrame, products: DataFrame,
                 order_by: str = "created_at", limit: int | None = None) -> DataFrame:
    """Per cart with lines: owner, device, line count, value at today's prices,
    creation time and active flag; ordered by ``order_by`` descending."""
    if order_by not in ("created_at", "total_amount"):
        raise ValueError("order_by must be 'created_at' or 'total_amount'")
    out = (cart_totals(cart_items, products)
           .join(carts.select("cart_id", "user_id", "device_type", "created_at", "is_active"),
                 "cart_id")
           .select("cart_id", "user_id", "device_type", "item_count", "total_amount",
                   "created_at", "is_active")
           .orderBy(F.col(order_by).desc(), "cart_id"))
    return out.limit(limit) if limit else out


def cart_abandonment(carts: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Share of carts created since ``as_of - days`` that were not converted
    (a NULL flag counts only in the total); one row."""
    recent = carts.filter(F.col("created_at") >= days_ago(as_of, days))
    agg = recent.agg(F.count(F.lit(1)).alias("total_carts"),
                     F.count_if(F.col("converted_to_order") == F.lit(False)).alias("abandoned"))
    return agg.select(
        div_half_up(F.lit(100) * F.col("abandoned"), F.col("total_carts"), 2, 5)
        .alias("cart_abandonment_pct"),
        F.col("total_carts").cast("bigint").alias("total_carts"),
        F.col("abandoned").cast("bigint").alias("abandoned"))


def device_conversion(carts: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 60) -> DataFrame:
    """Cart conversion rate per device type (as stored) over recent carts."""
    recent = carts.filter(F.col("created_at") >= days_ago(as_of, days))
    agg = recent.groupBy("device_type").agg(
        F.count(F.lit(1)).alias("carts"),
        F.count_if(F.col("converted_to_order") == F.lit(True)).alias("converted"))
    return agg.select("device_type", F.col("carts").cast("bigint").alias("carts"),
                      F.col("converted").cast("bigint").alias("converted"),
                      div_half_up(F.lit(100) * F.col("converted"), F.col("carts"), 2, 5)
                      .alias("conversion_pct"))


def abandoned_cart_products(carts: DataFrame, cart_items: DataFrame,
                            products: DataFrame) -> DataFrame:
    """Products left in abandoned carts (converted_to_order = false): carts,
    units and value at today's price, most valuable first."""
    abandoned = carts.filter(F.col("converted_to_order") == F.lit(False)).select("cart_id")
    lines = cart_lines(cart_items, products).join(abandoned, "cart_id", "left_semi")
    return (lines.groupBy("product_id")
            .agg(F.count_distinct("cart_id").cast("bigint").alias("carts"),
                 F.sum("quantity").cast("bigint").alias("units"),
                 F.sum("value").cast("decimal(20,2)").alias("value"))
            .orderBy(F.col("value").desc(), "product_id"))
