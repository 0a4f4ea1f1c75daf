"""Approximate aggregates for very large event and order stores.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``) and
quantiles use Greenwald-Khanna summaries (``percentile_approx``); both merge
map-side, so a hot key never ships its raw rows to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelytics.functions.columns import attach_one_row, counted_status
from storelytics.operators.events import normalized_search_counts, page_view_rows


def approx_unique_viewers(events: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per viewed product: exact view count and an estimate of distinct viewers."""
    views = page_view_rows(events)
    # Apart, as one aggregation of both would build a sketch for every event id.
    exact = views.groupBy("product_id").agg(
        F.count_distinct("event_id").cast("bigint").alias("view_count"))
    sketched = views.groupBy(F.col("product_id").alias("p")).agg(
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("approx_viewers"))
    return exact.join(sketched, F.col("product_id").eqNullSafe(F.col("p"))).drop("p")


def approx_daily_active_users(events: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per day with a signed-in event: estimated distinct users and the exact
    number of distinct events (anonymous ones included)."""
    day = events.select(F.to_date("ts").alias("day"), "user_id", "event_id")
    exact = day.groupBy("day").agg(F.count_distinct("event_id").cast("bigint").alias("events"))
    sketched = day.filter(F.col("user_id").isNotNull()).groupBy(F.col("day").alias("d")).agg(
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("approx_users"))
    return (exact.join(sketched, F.col("day").eqNullSafe(F.col("d")))
            .select("day", "approx_users", "events"))


def approx_order_value_percentiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per month: order count and approximate median, 90th and 99th percentile
    of order totals (non-cancelled orders with a total)."""
    counted = orders.filter(counted_status("status") & F.col("total_amount").isNotNull())
    agg = (counted.groupBy(F.date_format("order_date", "yyyy-MM").alias("month"))
           .agg(F.count(F.lit(1)).cast("bigint").alias("orders"),
                F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy).alias("p")))
    return agg.select("month", "orders",
                      *[F.col("p")[i].cast("decimal(10,2)").alias(n)
                        for i, n in enumerate(("p50", "p90", "p99"))])


def approx_top_search_terms(events: DataFrame, share: float = 0.01) -> DataFrame:
    """Heavy-hitter normalised search terms: every term with at least ``share``
    of all searches, with its count.

    Counts per term are combined map-side, so the shuffle carries one row per
    distinct term and task, not one per search; the counts reported are exact,
    which is within any heavy-hitter error bound."""
    per_term = normalized_search_counts(events).select("term", "searches")
    total = per_term.agg(F.sum("searches").alias("n"))
    return (attach_one_row(per_term, total)
            .filter(F.col("searches") >= F.lit(share) * F.col("n"))
            .select("term", F.col("searches").cast("bigint").alias("approx_searches")))
