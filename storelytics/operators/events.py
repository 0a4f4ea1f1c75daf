"""Clickstream questions over ``user_events``.

Replayed events are copies that share an event_id and differ only in
received_at. Every operator that counts events first keeps the distinct rows
of (event_id, the fields it uses): replays collapse, while a reused event_id
carrying different content stays a separate event instead of silently
replacing one. Filters and projections come before that step, so the shuffle
carries only the needed columns of the needed event type, and the distinct is
combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelytics.functions.columns import (
    DEFAULT_AS_OF,
    days_ago,
    div_half_up,
    months_ago,
    ts_lit,
)
from storelytics.functions.text import normalize_search_term


def distinct_events(events: DataFrame, condition: Column | None = None,
                    columns: tuple[str, ...] | None = None) -> DataFrame:
    """Distinct events matching ``condition``, projected to the chosen columns
    (``product_id``, ``category``, ``search_term``, ``results_count`` come from
    ``data``); event_id is always kept, received_at never."""
    flat = {
        "product_id": F.col("data.product_id"),
        "category": F.col("data.category"),
        "search_term": F.col("data.search_term"),
        "results_count": F.col("data.results_count"),
        "time_spent_seconds": F.col("data.time_spent_seconds"),
        "page_url": F.col("data.page_url"),
        "element": F.col("data.element"),
    }
    df = events if condition is None else events.filter(condition)
    cols = columns or ("event_id", "user_id", "event_type", "ts", "product_id")
    if "event_id" not in cols:
        cols = ("event_id",) + tuple(cols)
    return df.select(*[flat[c].alias(c) if c in flat else F.col(c) for c in cols]).distinct()


def is_page_view() -> Column:
    """A page_view event that names a product."""
    return (F.col("event_type") == "page_view") & F.col("data.product_id").isNotNull()


def page_views(events: DataFrame, *extra: str) -> DataFrame:
    """Distinct page_view events with a product."""
    return distinct_events(events, is_page_view(),
                           ("event_id", "user_id", "ts", "product_id") + extra)


def page_view_rows(events: DataFrame) -> DataFrame:
    """Page-view rows with a product, projected but not deduplicated, for
    aggregates that count distinct event ids and users themselves."""
    return events.filter(is_page_view()).select(
        "event_id", "user_id", "ts", F.col("data.product_id").alias("product_id"))


def recently_viewed(events: DataFrame, user: int = 1, as_of: str = DEFAULT_AS_OF,
                    months: int = 6, k: int = 5, days: int | None = None) -> DataFrame:
    """A user's k most recently viewed distinct products since ``as_of`` minus
    ``months`` calendar months, or minus ``days`` if given, with the last view
    time and the category on that view (the greatest if several views share the
    time)."""
    since = months_ago(as_of, months) if days is None else days_ago(as_of, days)
    views = events.filter((F.col("user_id") == user) & (F.col("event_type") == "page_view")
                          & F.col("data.product_id").isNotNull()
                          & (F.col("ts") >= since))
    latest = (views.groupBy(F.col("data.product_id").alias("product_id"))
              .agg(F.max(F.struct("ts", F.col("data.category").alias("category"))).alias("m")))
    return (latest.select("product_id", F.col("m.ts").alias("last_viewed"),
                          F.col("m.category").alias("category"))
            .orderBy(F.col("last_viewed").desc(), "product_id").limit(k))


def product_popularity(events: DataFrame, limit: int | None = None) -> DataFrame:
    """Per product: page views (distinct event_ids) and exact distinct viewers,
    most viewed first."""
    out = (page_view_rows(events).groupBy("product_id")
           .agg(F.count_distinct("event_id").alias("view_count"),
                F.count_distinct("user_id").alias("unique_viewer_count"))
           .orderBy(F.col("view_count").desc(), "product_id"))
    return out.limit(limit) if limit else out


def daypart(ts: Column | str) -> Column:
    """morning [6,12), afternoon [12,18), evening [18,22), night otherwise."""
    h = F.hour(F.col(ts) if isinstance(ts, str) else ts)
    return (F.when((h >= 6) & (h < 12), "morning").when((h >= 12) & (h < 18), "afternoon")
            .when((h >= 18) & (h < 22), "evening").otherwise("night"))


def _user_searches(events: DataFrame, user: int) -> DataFrame:
    cond = ((F.col("user_id") == user) & (F.col("event_type") == "search")
            & F.col("data.search_term").isNotNull())
    return distinct_events(events, cond, ("event_id", "ts", "search_term"))


def search_terms_by_daypart(events: DataFrame, user: int = 1) -> DataFrame:
    """A user's searches per exact term and time of day: count and last time."""
    return (_user_searches(events, user)
            .groupBy("search_term", daypart("ts").alias("time_of_day"))
            .agg(F.count(F.lit(1)).alias("frequency"), F.max("ts").alias("last_searched"))
            .orderBy(F.col("frequency").desc(), "search_term", "time_of_day"))


def search_term_frequency(events: DataFrame, user: int = 1) -> DataFrame:
    """How often a user searched each exact term."""
    return (_user_searches(events, user).groupBy("search_term")
            .agg(F.count(F.lit(1)).alias("frequency"))
            .orderBy(F.col("frequency").desc(), "search_term"))


def normalized_search_counts(events: DataFrame, *group: str) -> DataFrame:
    """Distinct search events grouped by normalised term (plus ``group``
    columns), with searches, zero-result searches, and distinct users.

    Raw terms are first aggregated per (raw term, user, group); only those
    aggregates go through the Python normaliser, then they are re-aggregated by
    the normalised term."""
    cond = (F.col("event_type") == "search") & F.col("data.search_term").isNotNull()
    searches = distinct_events(events, cond,
                               ("event_id", "user_id", "ts", "search_term", "results_count"))
    extra = [F.col(c) for c in group]
    if "hour_start" in group:
        searches = searches.withColumn("hour_start", F.date_trunc("hour", "ts"))
    raw = (searches.groupBy("search_term", "user_id", *extra)
           .agg(F.count(F.lit(1)).alias("n"),
                F.count_if(F.col("results_count") == 0).alias("zero")))
    terms = raw.withColumn("term", normalize_search_term("search_term")).filter(
        F.col("term").isNotNull())
    return (terms.groupBy("term", *extra)
            .agg(F.sum("n").cast("bigint").alias("searches"),
                 F.sum("zero").cast("bigint").alias("zero_result"),
                 F.count_distinct("user_id").cast("bigint").alias("searchers")))


def search_without_results(events: DataFrame) -> DataFrame:
    """Normalised search terms with at least one zero-result search: all
    searches, zero-result ones, their share (4 decimals) and distinct users."""
    c = normalized_search_counts(events).filter(F.col("zero_result") > 0)
    return c.select("term", "searches", "zero_result",
                    div_half_up(F.col("zero_result"), F.col("searches"), 4, 10).alias("zero_share"),
                    "searchers")


def user_activity_profile(events: DataFrame) -> DataFrame:
    """Per user: events, events by type, distinct sessions and devices, and the
    first and last event time."""
    ev = distinct_events(events, F.col("user_id").isNotNull(),
                         ("event_id", "user_id", "event_type", "ts", "session_id",
                          "device_type"))
    t = F.col("event_type")
    return ev.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.count_if(t == "page_view").cast("bigint").alias("page_views"),
        F.count_if(t == "search").cast("bigint").alias("searches"),
        F.count_if(t == "add_to_cart").cast("bigint").alias("add_to_carts"),
        F.count_if(t == "remove_from_cart").cast("bigint").alias("removes"),
        F.count_distinct("session_id").cast("bigint").alias("sessions"),
        F.count_distinct("device_type").cast("bigint").alias("devices"),
        F.min("ts").alias("first_event"),
        F.max("ts").alias("last_event"))


def late_event_profile(events: DataFrame) -> DataFrame:
    """Arrival delay (received_at - ts) per arrival day and lateness band,
    replays included, to choose streaming watermarks."""
    delay_us = F.unix_micros(F.col("received_at").cast("timestamp")) - F.unix_micros(
        F.col("ts").cast("timestamp"))
    band = (F.when(delay_us < 60_000_000, "under_1m").when(delay_us < 3_600_000_000, "1m_1h")
            .when(delay_us < 86_400_000_000, "1h_24h").otherwise("over_24h"))
    d = events.select(F.to_date("received_at").alias("day"), band.alias("band"),
                      delay_us.alias("delay_us"))
    agg = d.groupBy("day", "band").agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                                       F.max("delay_us").alias("max_us"))
    # Whole seconds truncated toward zero (the quotient of a long division).
    secs = F.when(F.col("max_us") >= 0, F.floor(F.col("max_us") / 1_000_000)).otherwise(
        -F.floor(-F.col("max_us") / 1_000_000))
    return agg.select("day", "band", "rows", secs.cast("bigint").alias("max_delay_seconds"))


def daily_page_views(events: DataFrame) -> DataFrame:
    """Page views and distinct viewers per calendar day and product."""
    return (page_view_rows(events).groupBy(F.to_date("ts").alias("view_date"), "product_id")
            .agg(F.count_distinct("event_id").cast("bigint").alias("views"),
                 F.count_distinct("user_id").cast("bigint").alias("viewers")))


def daily_viewers(stored: DataFrame) -> DataFrame:
    """Parts of the daily page views, from events that are stored once each.

    One row per day, product and user with the views, so parts are never larger
    than the events. Parts of different events can be put together at any time, see
    ``merge_daily_viewers``; views without a user share one row."""
    return (stored.filter((F.col("event_type") == "page_view") & F.col("product_id").isNotNull())
            .groupBy(F.to_date("ts").alias("view_date"), "product_id", "user_id")
            .agg(F.count(F.lit(1)).alias("views")))


def merge_daily_viewers(parts: DataFrame) -> DataFrame:
    """Page views and distinct viewers per day and product, exactly as
    ``daily_page_views`` counts them over all events of the parts."""
    viewers = parts.groupBy("view_date", "product_id", "user_id").agg(F.sum("views").alias("views"))
    return (viewers.groupBy("view_date", "product_id")
            .agg(F.sum("views").cast("bigint").alias("views"), F.count("user_id").cast("bigint").alias("viewers")))


def conversion_funnel_daily(events: DataFrame, carts: DataFrame) -> DataFrame:
    """Per day: distinct users who viewed, who added to cart, and who converted
    a cart (by the cart's converted_at day)."""
    ev = (events.filter(F.col("user_id").isNotNull()
                        & F.col("event_type").isin("page_view", "add_to_cart"))
          .select(F.to_date("ts").alias("day"), F.col("event_type").alias("kind"), "user_id"))
    conv = (carts.filter(F.col("converted_to_order").eqNullSafe(True)
                         & F.col("user_id").isNotNull() & F.col("converted_at").isNotNull())
            .select(F.to_date("converted_at").alias("day"), F.lit("converted").alias("kind"),
                    "user_id"))
    both = ev.unionByName(conv).distinct()
    return (both.groupBy("day")
            .agg(F.count_if(F.col("kind") == "page_view").cast("bigint").alias("viewers"),
                 F.count_if(F.col("kind") == "add_to_cart").cast("bigint").alias("adders"),
                 F.count_if(F.col("kind") == "converted").cast("bigint").alias("converters")))


def expire_events(events: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 365) -> DataFrame:
    """Rows younger than the retention period: ts > as_of - days, unchanged."""
    return events.filter(F.col("ts") > ts_lit(as_of) - F.expr(f"INTERVAL {int(days)} DAYS"))


def enrich_events(events: DataFrame, products: DataFrame, categories: DataFrame,
                  sessions: DataFrame) -> DataFrame:
    """Every event with its product's current category, its session's device
    and, for page views, the product page URL."""
    product_cat = (products.select("product_id", "category_id")
                   .join(categories.select("category_id", "category_name"), "category_id")
                   .select(F.col("product_id").alias("p_id"),
                           F.col("category_name").alias("category")))
    devices = sessions.select(F.col("session_id").alias("s_id"),
                              F.col("device_type").alias("session_device"))
    ev = events.select("event_id", "received_at", "event_type", "session_id",
                       F.col("data.product_id").alias("product_id"))
    j = (ev.join(product_cat, ev["product_id"] == product_cat["p_id"], "left")
         .join(devices, ev["session_id"] == devices["s_id"], "left"))
    url = F.when((F.col("event_type") == "page_view") & F.col("category").isNotNull()
                 & F.col("product_id").isNotNull(),
                 F.concat(F.lit("/products/"), F.col("category"), F.lit("/"),
                          F.col("product_id").cast("string")))
    return j.select("event_id", "received_at", "product_id", "category", "session_device",
                    url.alias("page_url"))


def browsing_paths(events: DataFrame, product_id: int | None = None) -> DataFrame:
    """Counts of next-view transitions (a viewed directly before b by a user).

    Skew-safe: instead of one window over each user's whole history (one task
    for the busiest user), views are windowed per (user, hour). Pairs that
    cross an hour boundary come from a second, tiny window over per-hour first
    and last views, whose row count per user is bounded by the hours in the
    time span, not by the number of events."""
    v = (page_views(events).filter(F.col("user_id").isNotNull())
         .withColumn("bucket", F.date_trunc("hour", "ts")))
    order = F.struct("ts", "event_id", "product_id")
    w = Window.partitionBy("user_id", "bucket").orderBy("ts", "event_id", "product_id")
    inside = (v.withColumn("to_product_id", F.lead("product_id").over(w))
              .filter(F.col("to_product_id").isNotNull())
              .select(F.col("product_id").alias("from_product_id"), "to_product_id"))
    ends = (v.groupBy("user_id", "bucket")
            .agg(F.min_by("product_id", order).alias("first_p"),
                 F.max_by("product_id", order).alias("last_p")))
    w2 = Window.partitionBy("user_id").orderBy("bucket")
    across = (ends.withColumn("to_product_id", F.lead("first_p").over(w2))
              .filter(F.col("to_product_id").isNotNull())
              .select(F.col("last_p").alias("from_product_id"), "to_product_id"))
    out = (inside.unionByName(across).groupBy("from_product_id", "to_product_id")
           .agg(F.count(F.lit(1)).cast("bigint").alias("transitions")))
    if product_id is not None:
        out = out.filter(F.col("from_product_id") == product_id)
    return out
