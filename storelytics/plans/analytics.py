"""Reporting jobs over orders, carts and the clickstream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelytics.operators import carts, derive, events, hierarchy, journeys, orders
from storelytics.runtime import run_dir
from storelytics.sources import loading
from storelytics.sources.store import StoreTables

# Category tree walk in SQL, shared by the SQL statements below.
CATEGORY_PATHS_SQL = """
WITH RECURSIVE walk(category_id, cur, parent, depth, path, visited) AS (
  SELECT category_id, category_id, parent_category_id, 0, category_name, [category_id]
  FROM categories
  UNION ALL
  SELECT w.category_id, p.category_id, p.parent_category_id, w.depth + 1,
         p.category_name || '/' || w.path, list_append(w.visited, p.category_id)
  FROM walk w JOIN categories p ON p.category_id = w.parent
  WHERE NOT list_contains(w.visited, p.category_id)),
ends AS (
  SELECT * FROM walk
  WHERE parent IS NULL OR parent NOT IN (SELECT category_id FROM categories))
SELECT c.category_id, e.cur AS root_id, CAST(e.depth AS INTEGER) AS depth, e.path
FROM categories c LEFT JOIN ends e ON e.category_id = c.category_id
"""

_ROOTS_CTE = f"""
paths AS ({CATEGORY_PATHS_SQL}),
roots AS (
  SELECT p.category_id, r.category_name AS root_category
  FROM paths p LEFT JOIN categories r ON r.category_id = p.root_id),
lines AS (
  SELECT i.order_id, i.product_id, i.quantity, i.subtotal, o.order_date,
         strftime(o.order_date, '%Y-%m') AS month, rt.root_category
  FROM order_items i
  JOIN store_orders o ON o.order_id = i.order_id
  LEFT JOIN products p ON p.product_id = i.product_id
  LEFT JOIN roots rt ON rt.category_id = p.category_id
  WHERE o.status IS NOT NULL AND o.status <> 'cancelled' AND i.quantity > 0
    AND i.subtotal IS NOT NULL)
"""


def category_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Root, depth and name path of every category."""
    t = StoreTables(spark, base_dir)
    return hierarchy.category_paths(t.categories)


def _lines(t: StoreTables) -> DataFrame:
    return orders.lines_with_root_category(t.store_orders, t.order_items, t.products,
                                           hierarchy.root_categories(t.categories))


def revenue_by_category_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly line revenue, units and orders per root category."""
    return orders.revenue_by_category_month(_lines(StoreTables(spark, base_dir)))


REVENUE_BY_CATEGORY_MONTH_SQL = f"""
WITH {_ROOTS_CTE}
SELECT month, root_category, CAST(sum(subtotal) AS DECIMAL(20,2)) AS revenue,
       CAST(sum(quantity) AS BIGINT) AS units, count(DISTINCT order_id) AS orders
FROM lines GROUP BY month, root_category
"""


def revenue_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly line revenue with subtotals by root category and category."""
    t = StoreTables(spark, base_dir)
    return orders.revenue_rollup(_lines(t), t.categories)


REVENUE_ROLLUP_SQL = f"""
WITH {_ROOTS_CTE},
named AS (
  SELECT l.*, c.category_name AS category FROM lines l
  LEFT JOIN products p ON p.product_id = l.product_id
  LEFT JOIN categories c ON c.category_id = p.category_id),
g AS (
  SELECT month, root_category, category, CAST(sum(subtotal) AS DECIMAL(20,2)) AS revenue,
         CAST(sum(quantity) AS BIGINT) AS units, count(DISTINCT order_id) AS orders,
         GROUPING(month, root_category, category) AS gid
  FROM named GROUP BY ROLLUP (month, root_category, category))
SELECT CASE gid WHEN 0 THEN 'category' WHEN 1 THEN 'root' WHEN 3 THEN 'month' ELSE 'all' END
         AS level, month, root_category, category, revenue, units, orders
FROM g
"""


def top_products_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 3 products with the highest revenue in each root category."""
    t = StoreTables(spark, base_dir)
    return orders.top_products_by_category(_lines(t), t.products, k=3)


TOP_PRODUCTS_BY_CATEGORY_SQL = f"""
WITH {_ROOTS_CTE},
rev AS (
  SELECT root_category, product_id, CAST(sum(subtotal) AS DECIMAL(20,2)) AS revenue
  FROM lines WHERE root_category IS NOT NULL GROUP BY root_category, product_id),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY root_category
                                   ORDER BY revenue DESC, product_id) AS INTEGER) AS rank
  FROM rev)
SELECT r.root_category, r.rank, r.product_id, p.product_name, r.revenue
FROM ranked r LEFT JOIN products p ON p.product_id = r.product_id WHERE r.rank <= 3
"""


def customer_lifetime_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: completed orders, spend, refunds, net value, first and last order."""
    t = StoreTables(spark, base_dir)
    return orders.customer_lifetime_summary(t.users, t.store_orders, t.return_lines)


CUSTOMER_LIFETIME_SUMMARY_SQL = """
WITH o AS (
  SELECT user_id, count(*) AS orders, sum(total_amount) AS spend, min(order_date) AS first_order,
         max(order_date) AS last_order
  FROM store_orders WHERE status IS NOT NULL AND status <> 'cancelled' AND user_id IS NOT NULL
  GROUP BY user_id),
r AS (SELECT user_id, sum(refund_amount) AS refunds FROM return_lines GROUP BY user_id)
SELECT u.user_id, CAST(coalesce(o.orders, 0) AS BIGINT) AS orders,
       CAST(coalesce(o.spend, 0) AS DECIMAL(20,2)) AS spend,
       CAST(coalesce(r.refunds, 0) AS DECIMAL(20,2)) AS refunds,
       CAST(coalesce(o.spend, 0) - coalesce(r.refunds, 0) AS DECIMAL(21,2)) AS net,
       o.first_order, o.last_order
FROM users u LEFT JOIN o ON o.user_id = u.user_id LEFT JOIN r ON r.user_id = u.user_id
"""


def return_rate_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product: delivered units, returned units and return rate."""
    t = StoreTables(spark, base_dir)
    return orders.return_rate_by_product(t.store_orders, t.order_items, t.return_lines)


RETURN_RATE_BY_PRODUCT_SQL = """
WITH d AS (
  SELECT i.product_id, sum(i.quantity) AS delivered_units FROM order_items i
  JOIN store_orders o ON o.order_id = i.order_id
  WHERE o.status = 'delivered' AND i.quantity > 0 AND i.product_id IS NOT NULL
  GROUP BY i.product_id),
r AS (SELECT product_id, sum(quantity) AS returned_units FROM return_lines GROUP BY product_id)
SELECT d.product_id, CAST(d.delivered_units AS BIGINT) AS delivered_units,
       CAST(coalesce(r.returned_units, 0) AS BIGINT) AS returned_units,
       CAST(CAST((20000 * coalesce(r.returned_units, 0) + d.delivered_units)
                 // (2 * d.delivered_units) AS DECIMAL(20,4)) * 0.0001 AS DECIMAL(10,4))
         AS return_rate
FROM d LEFT JOIN r ON r.product_id = d.product_id WHERE d.delivered_units > 0
"""


def conversion_funnel_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day: users who viewed, who added to cart, and who converted a cart."""
    t = StoreTables(spark, base_dir)
    return events.conversion_funnel_daily(t.user_events, t.carts)


CONVERSION_FUNNEL_DAILY_SQL = """
WITH a AS (
  SELECT DISTINCT CAST(ts AS DATE) AS day, event_type AS kind, user_id FROM user_events
  WHERE user_id IS NOT NULL AND event_type IN ('page_view', 'add_to_cart')
  UNION
  SELECT DISTINCT CAST(converted_at AS DATE), 'converted', user_id FROM carts
  WHERE converted_to_order = true AND user_id IS NOT NULL AND converted_at IS NOT NULL)
SELECT day, count(*) FILTER (WHERE kind = 'page_view') AS viewers,
       count(*) FILTER (WHERE kind = 'add_to_cart') AS adders,
       count(*) FILTER (WHERE kind = 'converted') AS converters
FROM a GROUP BY day
"""


def abandoned_cart_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products left in abandoned carts with carts, units and value, most valuable first."""
    t = StoreTables(spark, base_dir)
    return carts.abandoned_cart_products(t.carts, t.cart_items, t.products)


ABANDONED_CART_PRODUCTS_SQL = """
WITH l AS (SELECT DISTINCT * FROM cart_items)
SELECT l.product_id, count(DISTINCT l.cart_id) AS carts, CAST(sum(l.quantity) AS BIGINT) AS units,
       CAST(sum(l.quantity * p.base_price) AS DECIMAL(20,2)) AS value
FROM l JOIN products p ON p.product_id = l.product_id
WHERE l.cart_id IN (SELECT cart_id FROM carts WHERE converted_to_order = false)
GROUP BY l.product_id ORDER BY value DESC, l.product_id
"""


def device_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cart conversion rate per device over the 60 days before 2026-01-01."""
    return carts.device_conversion(StoreTables(spark, base_dir).carts)


DEVICE_CONVERSION_SQL = """
WITH c AS (
  SELECT device_type, count(*) AS carts,
         count(*) FILTER (WHERE converted_to_order = true) AS converted
  FROM carts WHERE created_at >= TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 60 DAY
  GROUP BY device_type)
SELECT device_type, carts, converted,
       CAST(CAST((20000 * converted + carts) // (2 * carts) AS DECIMAL(20,2)) * 0.01
            AS DECIMAL(5,2)) AS conversion_pct
FROM c
"""


def monthly_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active customers per first-purchase cohort and month since."""
    return orders.monthly_cohort_retention(StoreTables(spark, base_dir).store_orders)


MONTHLY_COHORT_RETENTION_SQL = """
WITH a AS (
  SELECT DISTINCT user_id, date_trunc('month', order_date) AS m FROM store_orders
  WHERE user_id IS NOT NULL AND status IS NOT NULL AND status <> 'cancelled'),
c AS (SELECT user_id, min(m) AS cm FROM a GROUP BY user_id),
s AS (SELECT cm, count(*) AS cohort_size FROM c GROUP BY cm)
SELECT strftime(c.cm, '%Y-%m') AS cohort,
       CAST((year(a.m) * 12 + month(a.m)) - (year(c.cm) * 12 + month(c.cm)) AS INTEGER)
         AS months_since,
       count(*) AS active_users, any_value(s.cohort_size) AS cohort_size
FROM a JOIN c ON c.user_id = a.user_id JOIN s ON s.cm = c.cm
GROUP BY 1, 2
"""


def repeat_purchase_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean days between consecutive orders for every user with at least two."""
    return orders.repeat_purchase_gaps(StoreTables(spark, base_dir).store_orders)


REPEAT_PURCHASE_GAPS_SQL = """
WITH o AS (
  SELECT user_id, count(*) AS n,
         date_diff('day', min(CAST(order_date AS DATE)), max(CAST(order_date AS DATE))) AS span
  FROM store_orders
  WHERE user_id IS NOT NULL AND status IS NOT NULL AND status <> 'cancelled'
  GROUP BY user_id)
SELECT user_id, n AS orders,
       CAST(CAST((20 * span + (n - 1)) // (2 * (n - 1)) AS DECIMAL(20,1)) * 0.1
            AS DECIMAL(10,1)) AS avg_days
FROM o WHERE n >= 2
"""


def shipping_delay_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Promised shipping and delivery lead times per month and shipping option."""
    return orders.shipping_delay_report(StoreTables(spark, base_dir).store_orders)


SHIPPING_DELAY_REPORT_SQL = """
WITH o AS (
  SELECT strftime(order_date, '%Y-%m') AS month, shipping_option,
         date_diff('day', CAST(order_date AS DATE), expected_shipping_date) AS sd,
         date_diff('day', CAST(order_date AS DATE), expected_delivery_date) AS dd
  FROM store_orders WHERE shipping_option IS NOT NULL),
g AS (
  SELECT month, shipping_option, count(*) AS orders, sum(sd) AS ss, count(sd) AS sn,
         sum(dd) AS ds, count(dd) AS dn, count(*) FILTER (WHERE dd > 7) AS late_promises
  FROM o GROUP BY 1, 2)
SELECT month, shipping_option, orders,
       CAST(CAST(sign(ss) * ((200 * abs(ss) + sn) // (2 * sn)) AS DECIMAL(20,2)) * 0.01
            AS DECIMAL(10,2)) AS avg_ship_days,
       CAST(CAST(sign(ds) * ((200 * abs(ds) + dn) // (2 * dn)) AS DECIMAL(20,2)) * 0.01
            AS DECIMAL(10,2)) AS avg_delivery_days,
       late_promises
FROM g
"""


def payment_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders whose payments do not settle them, with the issue found."""
    t = StoreTables(spark, base_dir)
    return orders.payment_reconciliation(t.store_orders, t.payments)


PAYMENT_RECONCILIATION_SQL = """
WITH p AS (
  SELECT order_id, count(*) AS payment_count,
         sum(amount) FILTER (WHERE payment_status = 'approved') AS approved_sum,
         count(*) FILTER (WHERE payment_status = 'approved') AS approved_n
  FROM payments GROUP BY order_id),
j AS (
  SELECT o.order_id, o.status, o.total_amount, coalesce(p.payment_count, 0) AS payment_count,
         CAST(coalesce(p.approved_sum, 0) AS DECIMAL(20,2)) AS approved_amount,
         coalesce(p.approved_n, 0) AS approved_n
  FROM store_orders o LEFT JOIN p ON p.order_id = o.order_id),
k AS (
  SELECT *, CASE
    WHEN payment_count = 0 THEN 'unpaid'
    WHEN coalesce(status = 'cancelled', false) AND approved_amount > 0 THEN 'paid_cancelled'
    WHEN approved_n > 1 THEN 'multiple_approved'
    WHEN NOT coalesce(status = 'cancelled', false)
         AND (total_amount IS NULL OR approved_amount <> total_amount) THEN 'amount_mismatch'
    END AS issue
  FROM j)
SELECT order_id, total_amount, approved_amount, CAST(payment_count AS BIGINT) AS payment_count,
       issue
FROM k WHERE issue IS NOT NULL
"""


def order_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders whose stored total, tax or fee disagrees with the recomputed amounts."""
    t = StoreTables(spark, base_dir)
    return derive.order_reconciliation(t.store_orders, t.order_items)


ORDER_TOTALS_SQL = """
WITH l AS (SELECT order_id, sum(unit_price * quantity) AS lt FROM order_items GROUP BY order_id),
b AS (
  SELECT o.order_id, CAST(coalesce(l.lt, 0) AS DECIMAL(20,2)) AS lines_total,
         CAST(CASE o.shipping_option WHEN 'standard' THEN 5.99 WHEN 'mid_tier' THEN 9.99
              WHEN 'expedited' THEN 14.99 WHEN 'overnight' THEN 24.99 END AS DECIMAL(10,2))
           AS shipping_fee
  FROM store_orders o LEFT JOIN l ON l.order_id = o.order_id),
t AS (SELECT *, CAST(round(lines_total * 0.08, 2) AS DECIMAL(20,2)) AS tax FROM b)
SELECT order_id, lines_total, tax, shipping_fee,
       CAST(lines_total + tax + shipping_fee AS DECIMAL(20,2)) AS total
FROM t
"""

ORDER_RECONCILIATION_SQL = f"""
WITH t AS ({ORDER_TOTALS_SQL}),
j AS (
  SELECT o.order_id, o.total_amount, o.tax_amount, o.shipping_fee AS sfee, t.total, t.tax,
         t.shipping_fee AS cfee
  FROM store_orders o JOIN t ON t.order_id = o.order_id),
k AS (
  SELECT *, list_filter([
      CASE WHEN sfee IS DISTINCT FROM cfee THEN 'fee' END,
      CASE WHEN tax_amount IS DISTINCT FROM tax THEN 'tax' END,
      CASE WHEN total_amount IS DISTINCT FROM total THEN 'total' END], lambda x: x IS NOT NULL)
    AS issues
  FROM j)
SELECT order_id, total_amount AS stored_total, total AS computed_total,
       CAST(total_amount - total AS DECIMAL(21,2)) AS difference, issues
FROM k WHERE len(issues) > 0
"""


def order_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order's lines total, tax, shipping fee and total recomputed from its lines."""
    t = StoreTables(spark, base_dir)
    return derive.order_totals(t.store_orders, t.order_items)


def user_activity_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: events by type, sessions, devices and first and last event."""
    return events.user_activity_profile(StoreTables(spark, base_dir).user_events)


USER_ACTIVITY_PROFILE_SQL = """
WITH e AS (
  SELECT DISTINCT event_id, user_id, event_type, ts, session_id, device_type FROM user_events
  WHERE user_id IS NOT NULL)
SELECT user_id, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'page_view') AS page_views,
       count(*) FILTER (WHERE event_type = 'search') AS searches,
       count(*) FILTER (WHERE event_type = 'add_to_cart') AS add_to_carts,
       count(*) FILTER (WHERE event_type = 'remove_from_cart') AS removes,
       count(DISTINCT session_id) AS sessions, count(DISTINCT device_type) AS devices,
       min(ts) AS first_event, max(ts) AS last_event
FROM e GROUP BY user_id
"""


def late_event_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arrival delay of events per arrival day and lateness band."""
    return events.late_event_profile(StoreTables(spark, base_dir).user_events)


LATE_EVENT_PROFILE_SQL = """
WITH d AS (
  SELECT CAST(received_at AS DATE) AS day, epoch_us(received_at) - epoch_us(ts) AS us
  FROM user_events),
b AS (
  SELECT day, CASE WHEN us < 60000000 THEN 'under_1m' WHEN us < 3600000000 THEN '1m_1h'
                   WHEN us < 86400000000 THEN '1h_24h' ELSE 'over_24h' END AS band, us
  FROM d)
SELECT day, band, count(*) AS rows, CAST(trunc(max(us) / 1000000) AS BIGINT) AS max_delay_seconds
FROM b GROUP BY day, band
"""


def daily_page_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily page views per product, materialised as a table partitioned by
    month of view_date under the shared folder, and read back. Range
    partitioning on (month, day, product) spreads a month over several tasks
    and files instead of one."""
    t = StoreTables(spark, base_dir)
    out = run_dir(spark, "daily_page_views")
    (events.daily_page_views(t.user_events)
     .withColumn("month", F.date_format("view_date", "yyyy-MM"))
     .repartitionByRange("month", "view_date", "product_id")
     .sortWithinPartitions("view_date", "product_id")
     .write.partitionBy("month").mode("errorifexists").parquet(out))
    return spark.read.parquet(out).select("view_date", "product_id", "views", "viewers")


DAILY_PAGE_VIEWS_SQL = """
WITH v AS (
  SELECT DISTINCT event_id, user_id, ts, data.product_id AS product_id FROM user_events
  WHERE event_type = 'page_view' AND data.product_id IS NOT NULL)
SELECT CAST(ts AS DATE) AS view_date, product_id,
       count(DISTINCT event_id) AS views, count(DISTINCT user_id) AS viewers
FROM v GROUP BY 1, 2
"""


def enrich_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every event with its product's category, its session's device and page URL."""
    t = StoreTables(spark, base_dir)
    return events.enrich_events(t.user_events, t.products, t.categories, t.sessions)


ENRICH_EVENTS_SQL = """
SELECT e.event_id, e.received_at, e.data.product_id AS product_id, c.category_name AS category,
       s.device_type AS session_device,
       CASE WHEN e.event_type = 'page_view' AND c.category_name IS NOT NULL
                 AND e.data.product_id IS NOT NULL
            THEN '/products/' || c.category_name || '/' || CAST(e.data.product_id AS VARCHAR)
       END AS page_url
FROM user_events e
LEFT JOIN products p ON p.product_id = e.data.product_id
LEFT JOIN categories c ON c.category_id = p.category_id
LEFT JOIN sessions s ON s.session_id = e.session_id
"""


def browsing_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of next-view transitions between products over all users."""
    return events.browsing_paths(StoreTables(spark, base_dir).user_events)


BROWSING_PATHS_SQL = """
WITH v AS (
  SELECT DISTINCT event_id, user_id, ts, data.product_id AS product_id FROM user_events
  WHERE event_type = 'page_view' AND user_id IS NOT NULL AND data.product_id IS NOT NULL),
n AS (
  SELECT product_id AS from_product_id,
         lead(product_id) OVER (PARTITION BY user_id ORDER BY ts, event_id, product_id)
           AS to_product_id
  FROM v)
SELECT from_product_id, to_product_id, count(*) AS transitions
FROM n WHERE to_product_id IS NOT NULL GROUP BY 1, 2
"""


def search_without_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalised search terms that returned nothing at least once."""
    return events.search_without_results(StoreTables(spark, base_dir).user_events)


def expire_events(spark: SparkSession, base_dir: str, as_of: str = "2026-01-01 00:00:00",
                  days: int = 365) -> DataFrame:
    """Retention on a month-partitioned copy of the raw events (repeats kept):
    the copy is written under a fresh folder, only the months that lose rows
    are rewritten or removed, and the kept rows are read back."""
    raw = StoreTables(spark, base_dir).user_events
    path = f"{run_dir(spark, 'expire_events')}/events"
    marker = loading.write_event_store(raw.withColumn("month", F.date_format("ts", "yyyy-MM")),
                                       path)
    loading.expire_store_months(spark, path, marker, as_of, days)
    return spark.read.parquet(path).select(*raw.columns)


EXPIRE_EVENTS_SQL = """
SELECT * FROM user_events WHERE ts > TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 365 DAY
"""


def purchase_journeys(spark: SparkSession, base_dir: str) -> DataFrame:
    """The buyer's earlier views of the product behind every order line."""
    t = StoreTables(spark, base_dir)
    return journeys.purchase_journeys(t.user_events, t.store_orders, t.order_items)


def frequent_view_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Browsing paths of two and three products that many users follow."""
    return journeys.frequent_view_sequences(StoreTables(spark, base_dir).user_events)


PURCHASE_JOURNEYS_SQL = """
WITH views AS (
  SELECT user_id, data.product_id AS product_id, ts, count(*) AS n, min(device_type) AS device
  FROM (SELECT DISTINCT * EXCLUDE (received_at) FROM user_events WHERE event_type = 'page_view')
  GROUP BY ALL),
seen AS (
  SELECT i.order_item_id, i.order_id, o.user_id, i.product_id,
         CAST(coalesce(sum(v.n), 0) AS BIGINT) AS views, min(v.ts) AS first_view, max(v.ts) AS last_view,
         first(v.device ORDER BY v.ts) AS first_device, first(v.device ORDER BY v.ts DESC) AS last_device
  FROM order_items i JOIN store_orders o ON o.order_id = i.order_id
  LEFT JOIN views v ON v.user_id = o.user_id AND v.product_id = i.product_id AND v.ts < o.order_date
  WHERE o.user_id IS NOT NULL AND i.product_id IS NOT NULL
  GROUP BY ALL)
SELECT *, coalesce(first_device <> last_device, false) AS device_changed FROM seen
"""
