"""Sign-in sessions: cross-device use, the active-session cache, restore records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelytics.functions.columns import DEFAULT_AS_OF, attach_one_row, ts_lit
from storelytics.operators.carts import cart_totals
from storelytics.operators.events import page_view_rows

SNAPSHOT_FIELDS = ("session_id", "user_id", "device_type", "last_active_at", "expires_at",
                   "restored_from_session_id", "status")
CACHE_TTL_RESET_SECONDS = 86400


def cross_device_users(sessions: DataFrame, min_devices: int = 2, k: int = 5) -> DataFrame:
    """Users seen on at least ``min_devices`` distinct devices: session count,
    device count and restore links; the k with most links, then sessions."""
    agg = sessions.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("session_count"),
        F.count_distinct("device_type").cast("bigint").alias("device_count"),
        F.count("restored_from_session_id").cast("bigint").alias("restored_links"))
    return (agg.filter(F.col("device_count") >= min_devices)
            .orderBy(F.col("restored_links").desc(), F.col("session_count").desc(), "user_id")
            .limit(k))


def latest_session_per_user(sessions: DataFrame) -> DataFrame:
    """Each user's session with the latest last_active_at (NULL loses), then the
    greatest session_id. An aggregate (max_by), so a user with many sessions is
    reduced map-side instead of in one window partition."""
    key = F.struct(F.col("last_active_at").isNotNull(), "last_active_at", "session_id")
    row = F.struct(*[F.col(c) for c in sessions.columns])
    return (sessions.groupBy("user_id").agg(F.max_by(row, key).alias("s"))
            .select("s.*"))


def warm_session_cache(sessions: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Key-value snapshot of every user's current active session.

    key = 'session:user:{id}'; value = compact JSON of seven fields in a fixed
    order with NULLs written as null and times as 'yyyy-MM-dd HH:mm:ss';
    ttl_seconds = whole seconds from as_of to expiry, reset to 86400 when the
    session is already past it."""
    active = latest_session_per_user(sessions.filter(F.col("status") == "active"))
    fmt = "yyyy-MM-dd HH:mm:ss"
    value = F.to_json(F.struct(
        "session_id", "user_id", "device_type",
        F.date_format("last_active_at", fmt).alias("last_active_at"),
        F.date_format("expires_at", fmt).alias("expires_at"),
        "restored_from_session_id", "status"), {"ignoreNullFields": "false"})
    micros = F.unix_micros(F.col("expires_at").cast("timestamp")) - F.unix_micros(
        ts_lit(as_of).cast("timestamp"))
    secs = F.when(micros >= 0, F.floor(micros / 1_000_000)).otherwise(-F.floor(-micros / 1_000_000))
    ttl = F.when(secs <= 0, F.lit(CACHE_TTL_RESET_SECONDS)).otherwise(secs)
    return active.select("user_id",
                         F.concat(F.lit("session:user:"), F.col("user_id").cast("string")).alias("key"),
                         value.alias("value"), ttl.cast("bigint").alias("ttl_seconds"))


def lookup_sessions(users: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Cached session for every user (hit flag, session and device parsed from
    the JSON value) and the snapshot's size on every row."""
    parsed = snapshot.select(
        F.col("user_id").alias("snap_user"),
        F.from_json("value", "session_id string, device_type string").alias("v"))
    size = snapshot.agg(F.count(F.lit(1)).cast("bigint").alias("snapshot_size"))
    j = users.select("user_id").join(parsed, F.col("user_id") == F.col("snap_user"), "left")
    out = j.select("user_id", F.col("snap_user").isNotNull().alias("cache_hit"),
                   F.col("v.session_id").alias("session_id"),
                   F.col("v.device_type").alias("device_type"))
    return attach_one_row(out, size)


def session_state(sessions: DataFrame, carts: DataFrame, cart_items: DataFrame,
                  products: DataFrame, events: DataFrame, recent: int = 5) -> DataFrame:
    """Per-user restore record: latest session and device, open cart with its
    line count and value, the last ``recent`` distinct viewed products and
    the last activity time."""
    key = F.struct(F.col("last_active_at").isNotNull(), "last_active_at", "session_id")
    latest = (sessions.groupBy("user_id")
              .agg(F.max_by(F.struct("session_id", "device_type"), key).alias("s"),
                   F.max("last_active_at").alias("s_last"))
              .select("user_id", "s.session_id", "s.device_type", "s_last"))
    open_carts = carts.filter((F.col("is_active") == F.lit(True))
                              & ~F.coalesce(F.col("converted_to_order"), F.lit(False))
                              & F.col("user_id").isNotNull())
    cart = (open_carts.groupBy("user_id")
            .agg(F.max_by("cart_id", F.struct("created_at", "cart_id")).alias("cart_id")))
    # Only each user's open cart is valued, so its lines are selected before
    # the distinct, the price join and the aggregation.
    open_lines = cart_items.join(cart.select("cart_id"), "cart_id", "left_semi")
    totals = cart_totals(open_lines, products)
    cart = (cart.join(totals, "cart_id", "left")
            .select("user_id", "cart_id",
                    F.coalesce("item_count", F.lit(0)).cast("bigint").alias("cart_lines"),
                    F.coalesce("total_amount", F.lit(0).cast("decimal(20,2)")).alias("cart_total")))
    # A latest time is the same with or without replays, so raw rows suffice.
    views = (page_view_rows(events).filter(F.col("user_id").isNotNull())
             .groupBy("user_id", "product_id").agg(F.max("ts").alias("last_ts")))
    w = Window.partitionBy("user_id").orderBy(F.col("last_ts").desc(), "product_id")
    recent_views = (views.withColumn("r", F.row_number().over(w)).filter(F.col("r") <= recent)
                    .groupBy("user_id")
                    .agg(F.sort_array(F.collect_list(F.struct("r", "product_id"))).alias("l"))
                    .select("user_id", F.col("l.product_id").alias("recent_products")))
    last_event = (events.filter(F.col("user_id").isNotNull()).groupBy("user_id")
                  .agg(F.max("ts").alias("e_last")))
    return (latest
            .join(cart, "user_id", "left")
            .join(recent_views, "user_id", "left")
            .join(last_event, "user_id", "left")
            .select("user_id", "session_id", "device_type", "cart_id", "cart_lines", "cart_total",
                    F.coalesce("recent_products", F.array().cast("array<bigint>"))
                    .alias("recent_products"),
                    F.greatest("s_last", "e_last").alias("last_activity")))
