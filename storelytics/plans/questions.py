"""The store's business questions as jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelytics.operators import carts, catalog, events, graph, orders
from storelytics.sources.store import StoreTables


def customer_recency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every user's non-cancelled order count and days since the last one, as of 2026-01-01;
    never-buyers last."""
    t = StoreTables(spark, base_dir)
    return orders.customer_recency(t.users, t.store_orders)


CUSTOMER_RECENCY_SQL = """
WITH o AS (
  SELECT user_id, count(*) AS n, max(order_date) AS last_order
  FROM store_orders
  WHERE status IS NOT NULL AND status <> 'cancelled' AND user_id IS NOT NULL
  GROUP BY user_id)
SELECT u.user_id, u.username, CAST(coalesce(o.n, 0) AS BIGINT) AS total_orders,
       CAST(date_diff('day', CAST(o.last_order AS DATE), DATE '2026-01-01') AS INTEGER)
         AS days_since_last_purchase
FROM users u LEFT JOIN o ON o.user_id = u.user_id
ORDER BY days_since_last_purchase ASC NULLS LAST, u.user_id
"""


def products_in_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products directly in the 'fashion' category (name matched ignoring case and accents)."""
    t = StoreTables(spark, base_dir)
    return catalog.products_in_category(t.products, t.categories, "fashion")


PRODUCTS_IN_CATEGORY_SQL = """
SELECT p.product_id, p.product_name, p.base_price, p.stock_quantity, p.description
FROM products p
WHERE p.category_id IN (SELECT category_id FROM categories
                        WHERE lower(strip_accents(category_name)) = 'fashion')
"""


def catalog_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size, colour and material attributes and the variants of 'fashion' documents, with
    the match count."""
    t = StoreTables(spark, base_dir)
    return catalog.catalog_attributes(t.product_catalog, "fashion")


def _json_string_sql(key: str) -> str:
    return (f"CASE WHEN json_valid(attributes) THEN CASE WHEN json_type(attributes) = 'OBJECT' "
            f"AND json_type(attributes, '$.{key}') = 'VARCHAR' "
            f"THEN json_extract_string(attributes, '$.{key}') END END")


CATALOG_ATTRIBUTES_SQL = f"""
WITH d AS (SELECT * FROM product_catalog WHERE category = 'fashion')
SELECT product_id, {_json_string_sql('size')} AS size, {_json_string_sql('color')} AS color,
       {_json_string_sql('material')} AS material, variants,
       (SELECT count(*) FROM d) AS match_count
FROM d
"""


def products_with_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    """'fashion' products with the material and style of their valid documents."""
    t = StoreTables(spark, base_dir)
    return catalog.products_with_attributes(t.products, t.categories, t.product_catalog, "fashion")


PRODUCTS_WITH_ATTRIBUTES_SQL = f"""
WITH core AS (
  SELECT product_id, product_name, base_price, stock_quantity FROM products
  WHERE category_id IN (SELECT category_id FROM categories
                        WHERE lower(strip_accents(category_name)) = 'fashion')),
docs AS (
  SELECT product_id, {_json_string_sql('material')} AS material,
         {_json_string_sql('style')} AS style
  FROM product_catalog
  WHERE product_id IS NOT NULL AND CASE WHEN json_valid(attributes)
        THEN json_type(attributes) = 'OBJECT' ELSE false END)
SELECT c.product_id, c.product_name, c.base_price, c.stock_quantity, d.material, d.style
FROM core c LEFT JOIN docs d ON d.product_id = c.product_id
"""


def recently_viewed(spark: SparkSession, base_dir: str) -> DataFrame:
    """User 1's five most recently viewed products in the six months before 2026-01-01."""
    t = StoreTables(spark, base_dir)
    return events.recently_viewed(t.user_events, user=1)


RECENTLY_VIEWED_SQL = """
WITH v AS (
  SELECT data.product_id AS product_id, ts, data.category AS category FROM user_events
  WHERE user_id = 1 AND event_type = 'page_view' AND data.product_id IS NOT NULL
    AND ts >= TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 6 MONTH),
m AS (SELECT product_id, max(ts) AS last_viewed FROM v GROUP BY product_id)
SELECT m.product_id, m.last_viewed,
       (SELECT max(v.category) FROM v
        WHERE v.product_id = m.product_id AND v.ts = m.last_viewed) AS category
FROM m ORDER BY m.last_viewed DESC, m.product_id LIMIT 5
"""


def low_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products with fewer than 5 in stock and a known category, lowest stock first."""
    t = StoreTables(spark, base_dir)
    return catalog.low_stock(t.products, t.categories, 5)


LOW_STOCK_SQL = """
SELECT p.product_id, p.product_name, c.category_name, p.stock_quantity
FROM products p JOIN categories c ON c.category_id = p.category_id
WHERE p.stock_quantity < 5
ORDER BY p.stock_quantity, p.product_id
"""


def catalog_by_variant(spark: SparkSession, base_dir: str) -> DataFrame:
    """'fashion' documents with a blue or aqua-blue variant or a size L variant."""
    t = StoreTables(spark, base_dir)
    return catalog.catalog_by_variant(t.product_catalog)


CATALOG_BY_VARIANT_SQL = """
WITH d AS (
  SELECT product_id, variants, attributes FROM product_catalog
  WHERE category = 'fashion'
    AND coalesce(len(list_filter(variants, lambda v: v.color IN ('blue', 'aqua-blue')
                                              OR v.size IN ('L'))) > 0, false))
SELECT product_id, variants, attributes, (SELECT count(*) FROM d) AS match_count FROM d
"""


def products_by_variant(spark: SparkSession, base_dir: str) -> DataFrame:
    """Id, name and price of 'fashion' products whose documents pass the variant filter."""
    t = StoreTables(spark, base_dir)
    return catalog.products_by_variant(t.products, t.categories, t.product_catalog)


PRODUCTS_BY_VARIANT_SQL = """
SELECT p.product_id, p.product_name, p.base_price FROM products p
WHERE p.category_id IN (SELECT category_id FROM categories
                        WHERE lower(strip_accents(category_name)) = 'fashion')
  AND p.product_id IN (
    SELECT product_id FROM product_catalog
    WHERE category = 'fashion'
      AND coalesce(len(list_filter(variants, lambda v: v.color IN ('blue', 'aqua-blue')
                                                OR v.size IN ('L'))) > 0, false))
"""


def product_popularity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views and distinct viewers per product, most viewed first."""
    t = StoreTables(spark, base_dir)
    return events.product_popularity(t.user_events)


PRODUCT_POPULARITY_SQL = """
SELECT data.product_id AS product_id, count(DISTINCT event_id) AS view_count,
       count(DISTINCT user_id) AS unique_viewer_count
FROM user_events WHERE event_type = 'page_view' AND data.product_id IS NOT NULL
GROUP BY 1 ORDER BY view_count DESC, product_id
"""


def search_terms_by_daypart(spark: SparkSession, base_dir: str) -> DataFrame:
    """User 1's searches per exact term and time of day, with the last search time."""
    t = StoreTables(spark, base_dir)
    return events.search_terms_by_daypart(t.user_events, user=1)


SEARCH_TERMS_BY_DAYPART_SQL = """
WITH s AS (
  SELECT DISTINCT event_id, ts, data.search_term AS search_term FROM user_events
  WHERE user_id = 1 AND event_type = 'search' AND data.search_term IS NOT NULL),
p AS (
  SELECT search_term, ts,
         CASE WHEN hour(ts) BETWEEN 6 AND 11 THEN 'morning'
              WHEN hour(ts) BETWEEN 12 AND 17 THEN 'afternoon'
              WHEN hour(ts) BETWEEN 18 AND 21 THEN 'evening' ELSE 'night' END AS time_of_day
  FROM s)
SELECT search_term, time_of_day, count(*) AS frequency, max(ts) AS last_searched
FROM p GROUP BY 1, 2 ORDER BY frequency DESC, search_term, time_of_day
"""


def search_term_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often user 1 searched each exact term."""
    t = StoreTables(spark, base_dir)
    return events.search_term_frequency(t.user_events, user=1)


SEARCH_TERM_FREQUENCY_SQL = """
WITH s AS (
  SELECT DISTINCT event_id, ts, data.search_term AS search_term FROM user_events
  WHERE user_id = 1 AND event_type = 'search' AND data.search_term IS NOT NULL)
SELECT search_term, count(*) AS frequency FROM s
GROUP BY 1 ORDER BY frequency DESC, search_term
"""


def cart_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cart with lines: owner, device, line count and value at today's prices, newest
    first."""
    t = StoreTables(spark, base_dir)
    return carts.cart_summary(t.carts, t.cart_items, t.products)


CART_SUMMARY_SQL = """
WITH l AS (SELECT DISTINCT * FROM cart_items),
a AS (
  SELECT l.cart_id, count(*) AS item_count,
         CAST(sum(l.quantity * p.base_price) AS DECIMAL(20,2)) AS total_amount
  FROM l JOIN products p ON p.product_id = l.product_id GROUP BY l.cart_id)
SELECT c.cart_id, c.user_id, c.device_type, a.item_count, a.total_amount, c.created_at,
       c.is_active
FROM a JOIN carts c ON c.cart_id = a.cart_id
ORDER BY c.created_at DESC, c.cart_id
"""


def order_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The order lines and payments of user 'sarah', newest order first."""
    t = StoreTables(spark, base_dir)
    return orders.order_history(t.users, t.store_orders, t.order_items, t.payments, "sarah")


ORDER_HISTORY_SQL = """
SELECT o.order_id, o.order_date, o.status AS order_status, i.product_name, i.quantity,
       i.unit_price, i.subtotal, p.payment_method, p.payment_status, o.shipping_option,
       o.total_amount, o.tax_amount, o.shipping_fee, o.expected_delivery_date
FROM store_orders o
JOIN order_items i ON i.order_id = o.order_id
JOIN payments p ON p.order_id = o.order_id
WHERE o.user_id IN (SELECT user_id FROM users
                    WHERE lower(strip_accents(username)) = 'sarah')
ORDER BY o.order_date DESC, o.order_id, i.order_item_id, p.payment_id
"""


def returned_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """The returned lines of user 'sarah' with refunds and statuses, newest first."""
    t = StoreTables(spark, base_dir)
    return orders.returned_items(t.users, t.return_lines, t.products, "sarah")


RETURNED_ITEMS_SQL = """
SELECT r.return_id, r.return_date, r.return_status, r.product_id, p.product_name, r.quantity,
       r.refund_amount, r.restocking_fee, r.refund_status, r.reason
FROM return_lines r JOIN products p ON p.product_id = r.product_id
WHERE r.user_id IN (SELECT user_id FROM users
                    WHERE lower(strip_accents(username)) = 'sarah')
ORDER BY r.return_date DESC, r.return_item_id
"""


def avg_days_between_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean days between consecutive non-cancelled orders of user 'sarah'."""
    t = StoreTables(spark, base_dir)
    return orders.avg_days_between_purchases(t.users, t.store_orders, "sarah")


AVG_DAYS_BETWEEN_PURCHASES_SQL = """
WITH o AS (
  SELECT CAST(order_date AS DATE) AS d FROM store_orders
  WHERE status IS NOT NULL AND status <> 'cancelled'
    AND user_id IN (SELECT user_id FROM users WHERE lower(strip_accents(username)) = 'sarah'))
SELECT CASE WHEN count(*) >= 2 THEN CAST(
         CAST((20 * date_diff('day', min(d), max(d)) + (count(*) - 1)) // (2 * (count(*) - 1))
              AS DECIMAL(20,1)) * 0.1 AS DECIMAL(10,1)) END AS avg_days_between_purchases
FROM o
"""


def cart_abandonment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of carts created in the 30 days before 2026-01-01 that were not converted."""
    t = StoreTables(spark, base_dir)
    return carts.cart_abandonment(t.carts)


CART_ABANDONMENT_SQL = """
WITH c AS (SELECT * FROM carts
           WHERE created_at >= TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 30 DAY),
a AS (SELECT count(*) AS total_carts,
             count(*) FILTER (WHERE converted_to_order = false) AS abandoned FROM c)
SELECT CASE WHEN total_carts > 0 THEN CAST(
         CAST((20000 * abandoned + total_carts) // (2 * total_carts) AS DECIMAL(20,2)) * 0.01
         AS DECIMAL(5,2)) END AS cart_abandonment_pct,
       total_carts, abandoned
FROM a
"""


def co_purchased(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 3 products most bought by buyers of electronics named 'Headphone' (or of all
    electronics when none is)."""
    t = StoreTables(spark, base_dir)
    purchased = graph.purchase_edges(t.store_orders, t.order_items)
    return graph.co_purchased(t.products, t.categories, purchased)


CO_PURCHASED_SQL = """
WITH pairs AS (
  SELECT DISTINCT o.user_id, i.product_id FROM order_items i
  JOIN store_orders o ON o.order_id = i.order_id
  WHERE o.user_id IS NOT NULL AND i.product_id IS NOT NULL),
incat AS (
  SELECT product_id, contains(product_name, 'Headphone') AS m FROM products
  WHERE category_id IN (SELECT category_id FROM categories
                        WHERE lower(strip_accents(category_name)) = 'electronics')),
targets AS (
  SELECT product_id FROM incat WHERE m OR NOT (SELECT coalesce(bool_or(m), false) FROM incat)),
paths AS (
  SELECT b.product_id, count(*) AS n
  FROM targets t
  JOIN pairs a ON a.product_id = t.product_id
  JOIN pairs b ON b.user_id = a.user_id AND b.product_id <> t.product_id
  GROUP BY b.product_id)
SELECT x.product_id, p.product_name, x.n AS co_purchase_count
FROM (SELECT * FROM paths WHERE n > 0 ORDER BY n DESC, product_id LIMIT 3) x
LEFT JOIN products p ON p.product_id = x.product_id
ORDER BY co_purchase_count DESC, x.product_id
"""


def returned_items_by_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every user's returned lines with refunds, fees and reasons, newest first."""
    t = StoreTables(spark, base_dir)
    return orders.returned_items_by_user(t.users, t.return_lines, t.products)


RETURNED_ITEMS_BY_USER_SQL = """
SELECT u.user_id, u.username, r.return_item_id, r.return_id, r.return_date, r.return_status,
       r.product_id, p.product_name, r.quantity, r.refund_amount, r.restocking_fee,
       r.refund_status, r.reason
FROM return_lines r JOIN users u ON u.user_id = r.user_id
JOIN products p ON p.product_id = r.product_id
ORDER BY u.user_id, r.return_date DESC, r.return_item_id
"""
