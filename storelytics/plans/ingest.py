"""Load, export and audit jobs over a folder of store exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelytics.operators import quality
from storelytics.runtime import run_dir
from storelytics.sources import export, loading
from storelytics.sources.model import ALL_TABLES, RELATIONAL_TABLES
from storelytics.sources.store import StoreTables

AUDITED_TABLES = ("users", "sessions", "carts", "cart_items", "store_orders", "order_items",
                  "payments", "return_lines")
KEYED_TABLES = ("categories", "users", "products", "product_catalog", "sessions", "carts",
                "cart_items", "store_orders", "order_items", "payments", "return_lines")


def _tables(spark: SparkSession, base_dir: str, names) -> dict[str, DataFrame]:
    t = StoreTables(spark, base_dir)
    return {n: t.table(n) for n in names}


def check_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows that break value-set, quantity, length or not-null rules, with the rules broken."""
    return quality.check_rows(_tables(spark, base_dir, AUDITED_TABLES))


CHECK_ROWS_SQL = """
WITH r AS (
  SELECT 'users' AS table_name, CAST(user_id AS VARCHAR) AS row_key, [
    CASE WHEN length(username) > 50 THEN 'length:username' END,
    CASE WHEN length(email) > 100 THEN 'length:email' END,
    CASE WHEN length(phone) > 20 THEN 'length:phone' END,
    CASE WHEN username IS NULL THEN 'not_null:username' END,
    CASE WHEN email IS NULL THEN 'not_null:email' END] AS f FROM users
  UNION ALL
  SELECT 'sessions', session_id, [
    CASE WHEN device_type NOT IN ('tablet', 'laptop', 'mobile', 'desktop')
         THEN 'domain:device_type' END,
    CASE WHEN status NOT IN ('active', 'expired', 'revoked') THEN 'domain:status' END,
    CASE WHEN user_id IS NULL THEN 'not_null:user_id' END,
    CASE WHEN status IS NULL THEN 'not_null:status' END,
    CASE WHEN expires_at IS NULL THEN 'not_null:expires_at' END] FROM sessions
  UNION ALL
  SELECT 'carts', CAST(cart_id AS VARCHAR), [
    CASE WHEN device_type NOT IN ('tablet', 'laptop', 'mobile', 'desktop')
         THEN 'domain:device_type' END] FROM carts
  UNION ALL
  SELECT 'cart_items', CAST(cart_item_id AS VARCHAR), [
    CASE WHEN quantity <= 0 THEN 'positive:quantity' END] FROM cart_items
  UNION ALL
  SELECT 'store_orders', CAST(order_id AS VARCHAR), [
    CASE WHEN status NOT IN ('pending', 'confirmed', 'shipped', 'delivered', 'cancelled')
         THEN 'domain:status' END,
    CASE WHEN shipping_option NOT IN ('standard', 'mid_tier', 'expedited', 'overnight')
         THEN 'domain:shipping_option' END] FROM store_orders
  UNION ALL
  SELECT 'order_items', CAST(order_item_id AS VARCHAR), [
    CASE WHEN quantity <= 0 THEN 'positive:quantity' END,
    CASE WHEN quantity IS NULL THEN 'not_null:quantity' END] FROM order_items
  UNION ALL
  SELECT 'payments', CAST(payment_id AS VARCHAR), [
    CASE WHEN payment_method NOT IN ('credit_card', 'debit_card', 'bank_account', 'paypal')
         THEN 'domain:payment_method' END,
    CASE WHEN payment_status NOT IN ('pending', 'approved', 'declined', 'refunded')
         THEN 'domain:payment_status' END,
    CASE WHEN length(card_last_four) <> 4 THEN 'length:card_last_four' END,
    CASE WHEN amount IS NULL THEN 'not_null:amount' END] FROM payments
  UNION ALL
  SELECT 'return_lines', CAST(return_item_id AS VARCHAR), [
    CASE WHEN return_status NOT IN ('initiated', 'label_printed', 'shipped_back', 'received',
                                    'refunded', 'exchanged') THEN 'domain:return_status' END,
    CASE WHEN refund_status NOT IN ('pending', 'processed', 'completed')
         THEN 'domain:refund_status' END,
    CASE WHEN quantity <= 0 THEN 'positive:quantity' END] FROM return_lines),
s AS (SELECT table_name, row_key, list_sort(list_filter(f, lambda x: x IS NOT NULL)) AS failed_rules
      FROM r)
SELECT * FROM s WHERE len(failed_rules) > 0
"""


def check_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    """Duplicated key and unique-column values with their occurrences."""
    return quality.check_unique(_tables(spark, base_dir, KEYED_TABLES))


def _dup_sql(table: str, col: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{col}' AS key_column, "
            f"CAST({col} AS VARCHAR) AS key_value, count(*) AS occurrences FROM {table} "
            f"WHERE {col} IS NOT NULL GROUP BY {col} HAVING count(*) > 1")


CHECK_UNIQUE_SQL = "\nUNION ALL\n".join(
    _dup_sql(t, c) for t, c in (
        ("categories", "category_id"), ("users", "user_id"), ("products", "product_id"),
        ("product_catalog", "product_id"), ("sessions", "session_id"), ("carts", "cart_id"),
        ("cart_items", "cart_item_id"), ("store_orders", "order_id"),
        ("order_items", "order_item_id"), ("payments", "payment_id"),
        ("return_lines", "return_item_id"), ("users", "username"), ("users", "email"),
        ("categories", "category_name")))


def check_foreign_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orphan references per foreign key with the number of rows holding them."""
    return quality.check_foreign_keys(_tables(spark, base_dir, KEYED_TABLES))


def _fk_sql(child: str, col: str, parent: str, pcol: str) -> str:
    return (f"SELECT '{child}' AS child_table, '{col}' AS fk_column, "
            f"CAST({col} AS VARCHAR) AS orphan_value, count(*) AS orphan_rows FROM {child} "
            f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pcol} FROM {parent} "
            f"WHERE {pcol} IS NOT NULL) GROUP BY {col}")


CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(_fk_sql(*fk) for fk in (
    ("categories", "parent_category_id", "categories", "category_id"),
    ("products", "category_id", "categories", "category_id"),
    ("sessions", "user_id", "users", "user_id"),
    ("carts", "user_id", "users", "user_id"),
    ("store_orders", "user_id", "users", "user_id"),
    ("return_lines", "user_id", "users", "user_id"),
    ("sessions", "restored_from_session_id", "sessions", "session_id"),
    ("carts", "session_id", "sessions", "session_id"),
    ("cart_items", "cart_id", "carts", "cart_id"),
    ("cart_items", "product_id", "products", "product_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("return_lines", "product_id", "products", "product_id"),
    ("product_catalog", "product_id", "products", "product_id"),
    ("order_items", "order_id", "store_orders", "order_id"),
    ("payments", "order_id", "store_orders", "order_id"),
    ("return_lines", "order_id", "store_orders", "order_id"),
    ("return_lines", "order_item_id", "order_items", "order_item_id")))


def check_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product documents that miss required fields or whose attributes are not a JSON object."""
    return quality.check_documents(StoreTables(spark, base_dir).product_catalog)


CHECK_DOCUMENTS_SQL = """
WITH r AS (
  SELECT product_id, list_sort(list_filter([
    CASE WHEN product_id IS NULL THEN 'required:product_id' END,
    CASE WHEN category IS NULL THEN 'required:category' END,
    CASE WHEN attributes IS NULL THEN 'required:attributes' END,
    CASE WHEN attributes IS NOT NULL AND NOT (CASE WHEN json_valid(attributes)
         THEN json_type(attributes) = 'OBJECT' ELSE false END) THEN 'type:attributes' END],
    lambda x: x IS NOT NULL)) AS failed_rules
  FROM product_catalog)
SELECT * FROM r WHERE len(failed_rules) > 0
"""


def table_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count of every table as stored."""
    return quality.table_row_counts(_tables(spark, base_dir, ALL_TABLES))


TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS tbl, count(*) AS cnt FROM {t}" for t in (
        "categories", "users", "products", "product_catalog", "sessions", "carts", "cart_items",
        "store_orders", "order_items", "payments", "return_lines", "user_events"))


def load_store_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the relational exports with rule checks and quarantine; report counts per table."""
    exports = {n: f"{base_dir.rstrip('/')}/{n}.parquet" for n in RELATIONAL_TABLES}
    return loading.load_store_tables(spark, exports, run_dir(spark, "store_tables"))


LOAD_STORE_TABLES_SQL = """
WITH counts AS (
  SELECT 'categories' AS table_name, (SELECT count(*) FROM categories) AS rows_read,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM categories WHERE category_name IS NOT NULL))
      AS rows_loaded,
    (SELECT count(*) FROM categories WHERE category_name IS NULL) AS rows_rejected
  UNION ALL SELECT 'users', (SELECT count(*) FROM users),
    (SELECT count(*) FROM (SELECT DISTINCT * FROM users WHERE username IS NOT NULL
       AND email IS NOT NULL AND password_hash IS NOT NULL)),
    (SELECT count(*) FROM users WHERE username IS NULL OR email IS NULL
       OR password_hash IS NULL)
  UNION ALL SELECT 'products', (SELECT count(*) FROM products),
    (SELECT count(*) FROM (SELECT DISTINCT * FROM products WHERE product_name IS NOT NULL
       AND base_price IS NOT NULL AND stock_quantity IS NOT NULL)),
    (SELECT count(*) FROM products WHERE product_name IS NULL OR base_price IS NULL
       OR stock_quantity IS NULL)
  UNION ALL SELECT 'sessions', (SELECT count(*) FROM sessions),
    (SELECT count(*) FROM (SELECT DISTINCT * FROM sessions WHERE user_id IS NOT NULL
       AND status IS NOT NULL AND expires_at IS NOT NULL
       AND status IN ('active', 'expired', 'revoked')
       AND coalesce(device_type IN ('tablet', 'laptop', 'mobile', 'desktop'), true))),
    (SELECT count(*) FROM sessions WHERE user_id IS NULL OR status IS NULL
       OR expires_at IS NULL OR status NOT IN ('active', 'expired', 'revoked')
       OR NOT coalesce(device_type IN ('tablet', 'laptop', 'mobile', 'desktop'), true))
  UNION ALL SELECT 'carts', (SELECT count(*) FROM carts),
    (SELECT count(*) FROM (SELECT DISTINCT * FROM carts
       WHERE coalesce(device_type IN ('tablet', 'laptop', 'mobile', 'desktop'), true))),
    (SELECT count(*) FROM carts
       WHERE NOT coalesce(device_type IN ('tablet', 'laptop', 'mobile', 'desktop'), true))
  UNION ALL SELECT 'cart_items', (SELECT count(*) FROM cart_items),
    (SELECT count(*) FROM (SELECT DISTINCT * FROM cart_items WHERE cart_id IS NOT NULL
       AND product_id IS NOT NULL AND quantity IS NOT NULL AND quantity > 0)),
    (SELECT count(*) FROM cart_items WHERE cart_id IS NULL OR product_id IS NULL
       OR quantity IS NULL OR quantity <= 0)
  UNION ALL SELECT 'store_orders', (SELECT count(*) FROM store_orders),
    (SELECT count(*) FROM (SELECT DISTINCT * FROM store_orders
       WHERE coalesce(status IN ('pending', 'confirmed', 'shipped', 'delivered', 'cancelled'), true)
         AND coalesce(shipping_option IN ('standard', 'mid_tier', 'expedited', 'overnight'), true))),
    (SELECT count(*) FROM store_orders
       WHERE NOT coalesce(status IN ('pending', 'confirmed', 'shipped', 'delivered', 'cancelled'), true)
          OR NOT coalesce(shipping_option IN ('standard', 'mid_tier', 'expedited', 'overnight'), true))
  UNION ALL SELECT 'order_items', (SELECT count(*) FROM order_items),
    (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items WHERE order_id IS NOT NULL
       AND quantity IS NOT NULL AND quantity > 0)),
    (SELECT count(*) FROM order_items WHERE order_id IS NULL OR quantity IS NULL OR quantity <= 0)
  UNION ALL SELECT 'payments', (SELECT count(*) FROM payments),
    (SELECT count(*) FROM (SELECT DISTINCT * FROM payments WHERE amount IS NOT NULL
       AND coalesce(payment_method IN ('credit_card', 'debit_card', 'bank_account', 'paypal'), true)
       AND coalesce(payment_status IN ('pending', 'approved', 'declined', 'refunded'), true))),
    (SELECT count(*) FROM payments WHERE amount IS NULL
       OR NOT coalesce(payment_method IN ('credit_card', 'debit_card', 'bank_account', 'paypal'), true)
       OR NOT coalesce(payment_status IN ('pending', 'approved', 'declined', 'refunded'), true))
  UNION ALL SELECT 'return_lines', (SELECT count(*) FROM return_lines),
    (SELECT count(*) FROM (SELECT DISTINCT * FROM return_lines
       WHERE coalesce(return_status IN ('initiated', 'label_printed', 'shipped_back', 'received',
                                        'refunded', 'exchanged'), true)
         AND coalesce(refund_status IN ('pending', 'processed', 'completed'), true)
         AND coalesce(quantity > 0, true))),
    (SELECT count(*) FROM return_lines
       WHERE NOT coalesce(return_status IN ('initiated', 'label_printed', 'shipped_back',
                                            'received', 'refunded', 'exchanged'), true)
          OR NOT coalesce(refund_status IN ('pending', 'processed', 'completed'), true)
          OR NOT coalesce(quantity > 0, true)))
SELECT table_name, CAST(rows_read AS BIGINT) AS rows_read, CAST(rows_loaded AS BIGINT) AS rows_loaded,
       CAST(rows_rejected AS BIGINT) AS rows_rejected
FROM counts
"""


def load_product_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load valid product documents with unique ids as the catalog table."""
    path = f"{base_dir.rstrip('/')}/product_catalog.parquet"
    return loading.load_product_catalog(spark, path, run_dir(spark, "product_catalog"))


def load_user_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the month-partitioned event store under a fresh folder and read it back."""
    t = StoreTables(spark, base_dir)
    path = f"{run_dir(spark, 'event_store')}/store"
    loading.write_event_store(loading.event_store_rows(t.user_events), path)
    return spark.read.parquet(path).select(*loading.EVENT_STORE_COLUMNS)


LOAD_USER_EVENTS_SQL = """
WITH k AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS r
  FROM user_events WHERE ts > TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 365 DAY)
SELECT event_id, user_id, event_type, ts, received_at, session_id, device_type,
       data.product_id AS product_id, data.category AS category,
       data.time_spent_seconds AS time_spent_seconds, data.page_url AS page_url,
       data.search_term AS search_term, data.results_count AS results_count,
       data.element AS element, strftime(ts, '%Y-%m') AS month
FROM k WHERE r = 1
"""


def export_store_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export every relational table as headed CSV and the catalog as JSON
    Lines under a fresh folder, verify each round trip, and report rows
    written per table. A failed round trip raises."""
    t = StoreTables(spark, base_dir)
    out = run_dir(spark, "export")
    reports = []
    for name in RELATIONAL_TABLES + ("product_catalog",):
        df = t.table(name)
        path = f"{out}/{name}"
        if name == "product_catalog":
            export.write_documents_json(df, path)
            back = export.read_documents_json(spark, path)
        else:
            export.write_table_csv(df, path)
            back = export.read_table_csv(spark, path, name)
        if not export.same_rows(df, back):
            raise ValueError(f"export of {name} does not read back identically")
        written = back.agg(F.count(F.lit(1)).cast("bigint").alias("rows_written"))
        reports.append(written.select(F.lit(name).alias("table_name"), "rows_written"))
    result = reports[0]
    for r in reports[1:]:
        result = result.unionByName(r)
    return result


EXPORT_STORE_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_written FROM {t}" for t in (
        "categories", "users", "products", "sessions", "carts", "cart_items", "store_orders",
        "order_items", "payments", "return_lines", "product_catalog"))



def catalog_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products and product documents that do not agree, with the issues of each."""
    t = StoreTables(spark, base_dir)
    return quality.catalog_consistency(t.products, t.categories, t.product_catalog)


CATALOG_CONSISTENCY_SQL = """
WITH p AS (SELECT product_id, category_name FROM products LEFT JOIN categories USING (category_id)),
ids AS (SELECT product_id FROM products UNION SELECT product_id FROM product_catalog),
r AS (
  SELECT i.product_id,
         (SELECT count(*) FROM product_catalog c
          WHERE c.product_id IS NOT DISTINCT FROM i.product_id) AS documents,
         EXISTS (SELECT 1 FROM p WHERE p.product_id = i.product_id) AS known,
         EXISTS (SELECT 1 FROM p JOIN product_catalog c ON c.product_id = p.product_id
                 WHERE p.product_id = i.product_id
                   AND c.category IS DISTINCT FROM p.category_name) AS differs
  FROM ids i)
SELECT product_id, documents, issues FROM (
  SELECT product_id, documents, list_filter([
    CASE WHEN differs THEN 'category_differs' END,
    CASE WHEN documents = 0 THEN 'no_document' END,
    CASE WHEN NOT known THEN 'no_product' END,
    CASE WHEN documents > 1 AND product_id IS NOT NULL THEN 'several_documents' END],
    lambda x: x IS NOT NULL) AS issues
  FROM r) WHERE len(issues) > 0
"""
