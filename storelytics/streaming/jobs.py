"""Streaming jobs: builders that start a query, and readers of their results.

Each ``start_*`` function takes a streaming DataFrame, an output folder and a
checkpoint folder and returns the running ``StreamingQuery``; ``trigger``
defaults to processing what is available and stopping, and production runs
pass e.g. ``{"processingTime": "5 minutes"}``. Each ``read_*`` function turns
the job's output folder into its current result table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storelytics.functions.columns import attach_one_row
from storelytics.functions.text import normalize_search_term
from storelytics.operators.events import daily_viewers, merge_daily_viewers
from storelytics.operators.graph import frequently_bought_with_edges
from storelytics.streaming import state as st
from storelytics.streaming.sinks import (
    append_batch,
    create_table,
    every_batch,
    newest,
    newest_sets,
)

# Events arrive up to three days after they happen; the watermark allows one
# hour more, so no event is dropped for lateness while state stays bounded.
EVENT_DELAY = "73 hours"


# A replay repeats every field of its event but received_at.
REPLAY_KEY = ("event_id", "user_id", "event_type", "ts", "session_id", "device_type", "data")


def event_time(stream: DataFrame, key: tuple[str, ...] = REPLAY_KEY) -> DataFrame:
    """Add ``event_time`` (ts as a TIMESTAMP, as watermarks require) and drop
    replays: rows equal on ``key`` while their event time is within the
    watermark delay. Replays follow the first copy within minutes, so they
    are always caught; a reused event_id with different content is kept. The
    state holds a 128-bit digest of each event, not its content."""
    content = F.to_json(F.struct(*key), {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"})
    return (stream.withColumn("event_time", F.col("ts").cast("timestamp"))
            .withColumn("_replay", F.unhex(F.md5(content)))
            .withWatermark("event_time", EVENT_DELAY)
            .dropDuplicatesWithinWatermark(["_replay"]).drop("_replay"))


def _start(df: DataFrame, checkpoint: str, trigger: dict | None, batch_fn, mode: str = "update") -> StreamingQuery:
    return (df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).foreachBatch(batch_fn).start())


def _start_table(df: DataFrame, out_path: str, checkpoint: str, trigger: dict | None,
                 mode: str = "update") -> StreamingQuery:
    """Append every batch of results to the table at ``out_path``."""
    create_table(df.sparkSession, out_path, df.schema)
    return _start(df, checkpoint, trigger, partial(append_batch, path=out_path), mode)


@contextmanager
def _state_in_rocksdb(spark: SparkSession) -> Iterator[None]:
    """Queries started in this block keep their state in RocksDB, which state with
    single map entries and timers needs."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    spark.conf.set(name, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _to_ntz(col) -> F.Column:
    return col.cast("timestamp_ntz")


# Continuous ingest ------------------------------------------------------------

INGEST_COLUMNS = ("event_id", "user_id", "event_type", "ts", "received_at", "session_id",
                  "device_type", "product_id", "category", "search_term")


def start_ingest_events(stream: DataFrame, store_path: str, checkpoint: str,
                        trigger: dict | None = None, copy_days: int = 3) -> StreamingQuery:
    """Append each event_id once to the event store; the first copy to arrive is
    the one stored.

    ``stream`` brings events in the order of received_at. Of the copies in one
    batch the one with the smallest received_at counts, and none does if the
    event is stored already. The store is partitioned by day of arrival, and
    copies of an event arrive within ``copy_days`` days of each other, so a batch
    reads the event ids of those days only, whatever the events' own times. A
    batch that is repeated after a failure finds what it has stored and adds
    only the rest."""
    flat = stream.select(
        "event_id", "user_id", "event_type", "ts", "received_at", "session_id", "device_type",
        F.col("data.product_id").alias("product_id"), F.col("data.category").alias("category"),
        F.col("data.search_term").alias("search_term"))
    # This day has no events; it holds the schema while the store is empty.
    first_day = "1970-01-01"
    (stream.sparkSession.createDataFrame([], flat.schema).write.mode("ignore")
     .parquet(f"{store_path}/arrival_day={first_day}"))

    def store(batch: DataFrame, _: int) -> None:
        low, high = batch.agg(F.min("received_at"), F.max("received_at")).first()
        if low is None:
            return
        days = [first_day, *(str(high.date() - dt.timedelta(days=n))
                             for n in range((high.date() - low.date()).days + copy_days + 1))]
        stored = (batch.sparkSession.read.option("basePath", store_path)
                  .parquet(f"{store_path}/arrival_day={{{','.join(days)}}}").select("event_id"))
        rest = [c for c in INGEST_COLUMNS if c not in ("event_id", "received_at")]
        (batch.groupBy("event_id").agg(F.min(F.struct("received_at", *rest)).alias("first"))
         .join(stored, "event_id", "left_anti").select("event_id", "first.*")
         .withColumn("arrival_day", F.to_date("received_at"))
         .write.partitionBy("arrival_day").mode("append").parquet(store_path))

    return _start(flat, checkpoint, trigger, store, "append")


def read_ingested_events(spark: SparkSession, store_path: str) -> DataFrame:
    return spark.read.parquet(store_path).select(*INGEST_COLUMNS)


def stored_events_stream(spark: SparkSession, store_path: str, **options) -> DataFrame:
    """The events of ``start_ingest_events`` as a stream, each once, as they are stored."""
    columns = spark.read.parquet(store_path).schema
    return spark.readStream.schema(columns).options(**options).parquet(store_path).select(*INGEST_COLUMNS)


# Daily page views ---------------------------------------------------------------

DAILY_VIEWERS = "product_id long, user_id long, views long, batch_id long, view_date date"


def start_daily_page_views(stored: DataFrame, out_path: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Keep daily page views up to date from a stream of stored events.

    Each batch adds its own views and viewers to the days in which its events
    happened, so neither older events nor older counts are read. The table
    is partitioned by day."""
    spark = stored.sparkSession
    (spark.createDataFrame([], DAILY_VIEWERS).write.partitionBy("view_date").mode("ignore")
     .parquet(out_path))

    def add(batch: DataFrame, batch_id: int) -> None:
        append_batch(daily_viewers(batch), batch_id, out_path, ["view_date"])

    return _start(stored, checkpoint, trigger, add, "append")


def read_daily_page_views(spark: SparkSession, out_path: str, first_day: dt.date | None = None,
                          last_day: dt.date | None = None) -> DataFrame:
    """Views and distinct viewers per day and product; other days are not read."""
    parts = spark.read.schema(DAILY_VIEWERS).parquet(out_path)
    if first_day:
        parts = parts.filter(F.col("view_date") >= F.lit(first_day))
    if last_day:
        parts = parts.filter(F.col("view_date") <= F.lit(last_day))
    return merge_daily_viewers(every_batch(parts, ["view_date", "product_id", "user_id"]))


# Page-view counters -------------------------------------------------------------

def start_page_view_counts(stream: DataFrame, out_path: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Per-product page views per 5-minute window, updated every flush."""
    views = (event_time(stream)
             .filter((F.col("event_type") == "page_view") & F.col("data.product_id").isNotNull())
             .groupBy(F.window("event_time", "5 minutes").alias("w"),
                      F.col("data.product_id").alias("product_id"))
             .agg(F.count(F.lit(1)).alias("views"))
             .select(_to_ntz(F.col("w.start")).alias("window_start"), "product_id", "views"))
    return _start_table(views, out_path, checkpoint, trigger)


def read_page_view_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """Window counts plus each product's lifetime count (the sum of its windows)."""
    latest = newest(spark.read.parquet(out_path), ["window_start", "product_id"])
    lifetime = latest.groupBy("product_id").agg(F.sum("views").alias("lifetime_views"))
    return latest.join(lifetime, "product_id").select(
        "window_start", "product_id", F.col("views").cast("bigint"),
        F.col("lifetime_views").cast("bigint"))


# Search trends ------------------------------------------------------------------

def start_live_search_trends(stream: DataFrame, out_path: str, checkpoint: str,
                             trigger: dict | None = None) -> StreamingQuery:
    """Hourly searches and zero-result searches per normalised term."""
    searches = (event_time(stream)
                .filter((F.col("event_type") == "search") & F.col("data.search_term").isNotNull())
                .withColumn("term", normalize_search_term(F.col("data.search_term")))
                .filter(F.col("term").isNotNull())
                .groupBy(F.window("event_time", "1 hour").alias("w"), "term")
                .agg(F.count(F.lit(1)).alias("searches"),
                     F.count_if(F.col("data.results_count") == 0).alias("zero_result"))
                .select(_to_ntz(F.col("w.start")).alias("hour_start"), "term", "searches",
                        "zero_result"))
    return _start_table(searches, out_path, checkpoint, trigger)


def read_live_search_trends(spark: SparkSession, out_path: str) -> DataFrame:
    latest = newest(spark.read.parquet(out_path), ["hour_start", "term"])
    return latest.select("hour_start", "term", F.col("searches").cast("bigint"),
                         F.col("zero_result").cast("bigint"))


# Live cart ----------------------------------------------------------------------

def start_live_cart(stream: DataFrame, out_path: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Signed add/remove counts per (user, product), persisted each flush.
    The sum does not depend on arrival order, so a remove that arrives before
    its add still cancels it."""
    sign = F.when(F.col("event_type") == "add_to_cart", 1).otherwise(-1)
    cart = (event_time(stream)
            .filter(F.col("event_type").isin("add_to_cart", "remove_from_cart")
                    & F.col("user_id").isNotNull() & F.col("data.product_id").isNotNull())
            .groupBy("user_id", F.col("data.product_id").alias("product_id"))
            .agg(F.sum(sign).alias("quantity"), F.max("ts").alias("last_change")))
    return _start_table(cart, out_path, checkpoint, trigger)


def read_live_cart(spark: SparkSession, out_path: str) -> DataFrame:
    latest = newest(spark.read.parquet(out_path), ["user_id", "product_id"])
    return (latest.filter(F.col("quantity") > 0)
            .select("user_id", "product_id", F.col("quantity").cast("bigint"), "last_change"))


# Late payments ------------------------------------------------------------------

def start_late_payment_alerts(orders: DataFrame, payments: DataFrame, out_path: str, checkpoint: str,
                              minutes: int = 60, early: str = "30 days", delay: str = "1 hour",
                              trigger: dict | None = None) -> StreamingQuery:
    """One alert for every order that no approved payment settles within ``minutes``.

    Each order is joined with its payments up to the deadline, however they
    ended. An order is decided when both streams have passed its deadline by
    ``delay``, the time by which rows may come out of order, so either stream may
    run ahead and a payment after the deadline changes nothing. Payments count
    from ``early`` before the order on; older ones are forgotten, and so are
    payments without an order."""
    placed = (orders.withColumn("order_time", F.col("order_date").cast("timestamp"))
              .withWatermark("order_time", delay)
              .select("order_time", "order_id", "user_id", "order_date", "total_amount", "status"))
    paid = (payments.withColumn("paid_time", F.col("transaction_date").cast("timestamp"))
            .withWatermark("paid_time", delay)
            .select("paid_time", F.col("order_id").alias("paid_order"), "payment_status"))
    in_time = F.expr(f"order_id = paid_order AND paid_time <= order_time + INTERVAL {int(minutes)} MINUTES "
                     f"AND paid_time >= order_time - INTERVAL {early}")
    # A filter of cancelled orders would move in front of the watermark, which
    # every order should carry on; an aggregate keeps it here.
    alerts = (placed.join(paid, in_time, "left_outer").groupBy(*placed.drop("status").columns)
              .agg(F.count("paid_time").alias("attempts"), F.count_if(
                  (F.col("payment_status") == "approved") | (F.col("status") == "cancelled")).alias("settled"))
              .where("settled = 0")
              .select("order_id", "user_id", "order_date", "total_amount",
                      (F.col("order_date") + F.expr(f"INTERVAL {int(minutes)} MINUTES")).alias("deadline"), "attempts"))
    return _start_table(alerts, out_path, checkpoint, trigger, "append")


def read_late_payment_alerts(spark: SparkSession, out_path: str) -> DataFrame:
    return newest(spark.read.parquet(out_path), ["order_id"]).drop("batch_id")


# Live inventory -----------------------------------------------------------------

def start_live_inventory(lines: DataFrame, orders: DataFrame, products: DataFrame,
                         out_path: str, checkpoint: str, since: str = "2025-12-01 00:00:00",
                         trigger: dict | None = None) -> StreamingQuery:
    """Units ordered per product from streamed order lines joined to the
    static orders (recent, not cancelled) and products."""
    recent = (orders.filter((F.col("order_date") >= F.to_timestamp_ntz(F.lit(since)))
                            & ~F.coalesce(F.col("status") == "cancelled", F.lit(False)))
              .select("order_id"))
    known = products.select("product_id")
    ordered = (lines.filter((F.col("quantity") > 0) & F.col("product_id").isNotNull())
               .join(recent, "order_id").join(known, "product_id")
               .groupBy("product_id").agg(F.sum("quantity").alias("ordered_units")))
    return _start_table(ordered, out_path, checkpoint, trigger)


def read_live_inventory(spark: SparkSession, out_path: str, products: DataFrame) -> DataFrame:
    latest = newest(spark.read.parquet(out_path), ["product_id"])
    stock = products.select("product_id", "stock_quantity")
    j = stock.join(latest, "product_id", "left")
    units = F.coalesce(F.col("ordered_units"), F.lit(0)).cast("bigint")
    return j.select("product_id", units.alias("ordered_units"),
                    (F.col("stock_quantity") - units).cast("bigint").alias("remaining"),
                    ((F.col("stock_quantity") - units) < 0).alias("oversold"))


# Bought-together refresh --------------------------------------------------------

BOUGHT_WITH_KEY = ["product_id", "other_product_id"]

def start_refresh_bought_with(lines: DataFrame, out_path: str, checkpoint: str,
                              trigger: dict | None = None) -> StreamingQuery:
    """Each batch's pair counts become that batch's increment of the edge
    table. All lines of one order arrive in one batch, so per-batch counts of
    distinct orders add up to the counts over all orders."""

    def add(batch: DataFrame, batch_id: int) -> None:
        append_batch(frequently_bought_with_edges(batch), batch_id, out_path)

    create_table(lines.sparkSession, out_path, frequently_bought_with_edges(
        lines.sparkSession.createDataFrame([], lines.schema)).schema)
    return _start(lines, checkpoint, trigger, add, "append")


def read_bought_with(spark: SparkSession, out_path: str) -> DataFrame:
    return (every_batch(spark.read.parquet(out_path), BOUGHT_WITH_KEY).groupBy(*BOUGHT_WITH_KEY)
            .agg(F.sum("co_purchase_count").cast("bigint").alias("co_purchase_count")))


# Sessions -----------------------------------------------------------------------

def start_sessionize(stream: DataFrame, out_path: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Per-user sessions with a 24-hour inactivity gap across devices, kept in
    keyed state; late events may merge sessions."""
    events = (event_time(stream).filter(F.col("user_id").isNotNull())
              .select("user_id", "event_id", "device_type", "event_time",
                      F.unix_micros("event_time").alias("t_us")))
    sessions = events.withColumn("user_group", st.user_group()).groupBy("user_group").transformWithState(
        st.UserSessions(), st.SESSION_OUTPUT, "update", "eventTime")
    with _state_in_rocksdb(stream.sparkSession):
        return _start_table(sessions, out_path, checkpoint, trigger)


def read_sessions(spark: SparkSession, out_path: str) -> DataFrame:
    latest = newest(spark.read.parquet(out_path), ["user_id", "session_start_us"])
    return (latest.filter(~F.col("deleted"))
            .select("user_id",
                    _to_ntz(F.timestamp_micros("session_start_us")).alias("session_start"),
                    _to_ntz(F.timestamp_micros("session_end_us")).alias("session_end"),
                    F.col("event_count").cast("bigint"), F.col("device_count").cast("bigint"),
                    "last_device"))


def start_recent_views(stream: DataFrame, out_path: str, checkpoint: str, k: int = 5,
                       trigger: dict | None = None) -> StreamingQuery:
    """Per-user recency-ordered set of the last k distinct viewed products.

    A replay changes no latest view, so replays need not be dropped."""
    viewed = F.when(F.col("event_type") == "page_view", F.col("data.product_id"))
    events = (stream.select("user_id", viewed.alias("product_id"),
                            F.unix_micros(F.col("ts").cast("timestamp")).alias("t_us"))
              .mapInArrow(st.signed_in_views, "user_id long, product_id long, t_us long")
              .withColumn("event_time", F.timestamp_micros("t_us"))
              .withWatermark("event_time", EVENT_DELAY))
    views = events.withColumn("user_group", st.user_group()).groupBy("user_group").transformWithState(
        st.RecentViews(k), st.RECENT_OUTPUT, "update", "eventTime")
    with _state_in_rocksdb(stream.sparkSession):
        return _start_table(views, out_path, checkpoint, trigger)


def read_recent_views(spark: SparkSession, out_path: str, ttl_days: int = 7) -> DataFrame:
    """Each user's latest list, keeping views newer than the stream's latest
    event time minus ``ttl_days``."""
    rows = newest_sets(spark.read.parquet(out_path), ["user_id"])
    latest = rows.agg(F.max("last_viewed_us").alias("t_max"))
    kept = (attach_one_row(rows.filter(F.col("product_id").isNotNull()
                                       & F.col("user_id").isNotNull()), latest)
            .filter(F.col("last_viewed_us") > F.col("t_max") - F.lit(ttl_days * st.DAY_US)))
    return kept.select("user_id", F.col("rank").cast("int"), "product_id",
                       _to_ntz(F.timestamp_micros("last_viewed_us")).alias("last_viewed"))
