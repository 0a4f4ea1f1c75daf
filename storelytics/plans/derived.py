"""Jobs that rebuild derived values from their inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelytics.operators import derive
from storelytics.sources.store import StoreTables


def price_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order line re-priced from today's products, with change flags."""
    t = StoreTables(spark, base_dir)
    return derive.price_order_lines(t.order_items, t.products)


PRICE_ORDER_LINES_SQL = """
SELECT i.order_item_id, p.product_name, p.base_price AS unit_price,
       CAST(p.base_price * i.quantity AS DECIMAL(20,2)) AS subtotal,
       p.product_name <> i.product_name AS name_changed,
       p.base_price <> i.unit_price AS price_changed
FROM order_items i LEFT JOIN products p ON p.product_id = i.product_id
"""


def derive_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """One payment record per order: its total and date, declined if cancelled."""
    return derive.derive_payments(StoreTables(spark, base_dir).store_orders)


DERIVE_PAYMENTS_SQL = """
SELECT order_id, total_amount AS amount, order_date AS transaction_date,
       CASE WHEN status = 'cancelled' THEN 'declined' ELSE 'approved' END AS payment_status,
       shipping_address_id + 1 AS billing_address_id
FROM store_orders
"""


def assign_shipping(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order's latest user shipping address and expected shipping and delivery dates."""
    t = StoreTables(spark, base_dir)
    return derive.assign_shipping(t.store_orders, t.addresses)


def sample_delivered_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """An exact, reproducible 8% sample of delivered orders (seed 42)."""
    return derive.sample_delivered_orders(StoreTables(spark, base_dir).store_orders,
                                          fraction=0.08, seed=42)
