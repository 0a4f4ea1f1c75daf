"""Session jobs: cross-device use, the session cache, lineage and restore state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelytics.operators import hierarchy, sessions
from storelytics.runtime import run_dir
from storelytics.sources.loading import write_events_by_user
from storelytics.sources.store import StoreTables


def cross_device_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 5 users with at least two devices, by restore links then sessions."""
    return sessions.cross_device_users(StoreTables(spark, base_dir).sessions)


CROSS_DEVICE_USERS_SQL = """
SELECT user_id, count(*) AS session_count, count(DISTINCT device_type) AS device_count,
       count(restored_from_session_id) AS restored_links
FROM sessions GROUP BY user_id HAVING count(DISTINCT device_type) >= 2
ORDER BY restored_links DESC, session_count DESC, user_id LIMIT 5
"""


def write_session_snapshot(spark: SparkSession, snapshot: DataFrame) -> DataFrame:
    """Write the snapshot table under a fresh folder and read it back."""
    path = run_dir(spark, "session_snapshot")
    snapshot.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def warm_session_cache(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write and return the active-session cache snapshot as of 2026-01-01."""
    t = StoreTables(spark, base_dir)
    return write_session_snapshot(spark, sessions.warm_session_cache(t.sessions))


WARM_SESSION_CACHE_SQL = """
WITH a AS (
  SELECT *, row_number() OVER (PARTITION BY user_id
      ORDER BY last_active_at DESC NULLS LAST, session_id DESC) AS r
  FROM sessions WHERE status = 'active'),
s AS (SELECT * FROM a WHERE r = 1)
SELECT user_id, 'session:user:' || CAST(user_id AS VARCHAR) AS key,
       to_json(struct_pack(session_id := session_id, user_id := user_id,
                           device_type := device_type,
                           last_active_at := strftime(last_active_at, '%Y-%m-%d %H:%M:%S'),
                           expires_at := strftime(expires_at, '%Y-%m-%d %H:%M:%S'),
                           restored_from_session_id := restored_from_session_id,
                           status := status))::VARCHAR AS value,
       CASE WHEN trunc((epoch_us(expires_at) - epoch_us(TIMESTAMP '2026-01-01 00:00:00'))
                       / 1000000) <= 0 THEN 86400
            ELSE CAST(trunc((epoch_us(expires_at) - epoch_us(TIMESTAMP '2026-01-01 00:00:00'))
                            / 1000000) AS BIGINT) END AS ttl_seconds
FROM s
"""


def lookup_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every user's cached session from a fresh snapshot, with a hit flag and the snapshot size."""
    t = StoreTables(spark, base_dir)
    snapshot = write_session_snapshot(spark, sessions.warm_session_cache(t.sessions))
    return sessions.lookup_sessions(t.users, snapshot)


LOOKUP_SESSIONS_SQL = """
WITH a AS (
  SELECT *, row_number() OVER (PARTITION BY user_id
      ORDER BY last_active_at DESC NULLS LAST, session_id DESC) AS r
  FROM sessions WHERE status = 'active'),
s AS (SELECT * FROM a WHERE r = 1)
SELECT u.user_id, s.user_id IS NOT NULL AS cache_hit, s.session_id, s.device_type,
       (SELECT count(*) FROM s) AS snapshot_size
FROM users u LEFT JOIN s ON s.user_id = u.user_id
"""


def session_lineage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every session's restore-chain root, depth and device switch."""
    return hierarchy.session_lineage(StoreTables(spark, base_dir).sessions)


SESSION_LINEAGE_SQL = """
WITH RECURSIVE walk(session_id, cur, parent, depth, visited) AS (
  SELECT session_id, session_id, restored_from_session_id, 0, [session_id] FROM sessions
  UNION ALL
  SELECT w.session_id, p.session_id, p.restored_from_session_id, w.depth + 1,
         list_append(w.visited, p.session_id)
  FROM walk w JOIN sessions p ON p.session_id = w.parent
  WHERE NOT list_contains(w.visited, p.session_id)),
ends AS (
  SELECT * FROM walk WHERE parent IS NULL OR parent NOT IN (SELECT session_id FROM sessions))
SELECT s.session_id, s.user_id, e.cur AS root_session_id, CAST(e.depth AS INTEGER) AS depth,
       CASE WHEN p.session_id IS NOT NULL THEN s.device_type <> p.device_type END
         AS device_switched
FROM sessions s
LEFT JOIN ends e ON e.session_id = s.session_id
LEFT JOIN sessions p ON p.session_id = s.restored_from_session_id
"""


def session_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: latest session, open cart with value, recent views and last activity."""
    t = StoreTables(spark, base_dir)
    return sessions.session_state(t.sessions, t.carts, t.cart_items, t.products, t.user_events)


def session_state_from_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    """``session_state`` over events that are stored in buckets by user, for
    clusters that restore sessions often: only the store's writing moves events."""
    t = StoreTables(spark, base_dir)
    out = run_dir(spark, "events_by_user")
    table = f"events_by_user_{out.rsplit('/', 1)[-1]}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    write_events_by_user(t.user_events, table, out, buckets)
    stored = spark.table(table)
    # Only the name goes; the files stay in the run's folder.
    spark.sql(f"DROP TABLE {table}")
    return sessions.session_state(t.sessions, t.carts, t.cart_items, t.products, stored)


SESSION_STATE_SQL = """
WITH ls AS (
  SELECT user_id, session_id, device_type, row_number() OVER (PARTITION BY user_id
      ORDER BY last_active_at DESC NULLS LAST, session_id DESC) AS r FROM sessions),
sa AS (SELECT user_id, max(last_active_at) AS s_last FROM sessions GROUP BY user_id),
oc AS (
  SELECT user_id, cart_id, row_number() OVER (PARTITION BY user_id
      ORDER BY created_at DESC, cart_id DESC) AS r
  FROM carts WHERE is_active = true AND NOT coalesce(converted_to_order, false)
    AND user_id IS NOT NULL),
l AS (SELECT DISTINCT * FROM cart_items),
ct AS (
  SELECT l.cart_id, count(*) AS n, sum(l.quantity * p.base_price) AS v
  FROM l JOIN products p ON p.product_id = l.product_id GROUP BY l.cart_id),
pv AS (
  SELECT user_id, data.product_id AS product_id, max(ts) AS last_ts FROM user_events
  WHERE event_type = 'page_view' AND user_id IS NOT NULL AND data.product_id IS NOT NULL
  GROUP BY 1, 2),
rk AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY last_ts DESC, product_id) AS r
  FROM pv),
rp AS (SELECT user_id, list(product_id ORDER BY r) AS recent FROM rk WHERE r <= 5
       GROUP BY user_id),
le AS (SELECT user_id, max(ts) AS e_last FROM user_events WHERE user_id IS NOT NULL
       GROUP BY user_id)
SELECT ls.user_id, ls.session_id, ls.device_type, oc.cart_id,
       CASE WHEN oc.cart_id IS NOT NULL THEN CAST(coalesce(ct.n, 0) AS BIGINT) END
         AS cart_lines,
       CASE WHEN oc.cart_id IS NOT NULL THEN CAST(coalesce(ct.v, 0) AS DECIMAL(20,2)) END
         AS cart_total,
       coalesce(rp.recent, []) AS recent_products,
       greatest(sa.s_last, le.e_last) AS last_activity
FROM ls JOIN sa ON sa.user_id = ls.user_id
LEFT JOIN oc ON oc.user_id = ls.user_id AND oc.r = 1
LEFT JOIN ct ON ct.cart_id = oc.cart_id
LEFT JOIN rp ON rp.user_id = ls.user_id
LEFT JOIN le ON le.user_id = ls.user_id
WHERE ls.r = 1
"""
