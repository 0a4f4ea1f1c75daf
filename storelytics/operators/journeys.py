"""What people looked at one after the other, and before they bought."""

from __future__ import annotations

import math

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelytics.operators.events import is_page_view


def purchase_journeys(events: DataFrame, orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Per bought order line: the buyer's views of that product before the order.

    Returns the number of views, the first and last time with their devices, and
    whether the device changed in between (both known and different). Of views at
    one moment the smallest known device counts. Replays of an event count once;
    lines without a user or product are left out.

    Views and lines of a (user, product) are put in one order of time, so no view
    is paired with every later line. The running totals are taken within days and
    then carried over from day to day, which splits a pair with very many views."""
    pair = ["user_id", "product_id"]
    views = (events.filter(is_page_view() & F.col("user_id").isNotNull()).drop("received_at").distinct()
             .groupBy("user_id", F.col("data.product_id").alias("product_id"), F.col("ts").alias("at"))
             .agg(F.count(F.lit(1)).alias("n"), F.min("device_type").alias("device"))
             .select(*pair, "at", "n", F.struct("at", "device").alias("view"),
                     F.lit(None).cast("bigint").alias("order_item_id"),
                     F.lit(None).cast("bigint").alias("order_id")))
    lines = (order_items.filter(F.col("product_id").isNotNull())
             .select("order_item_id", "order_id", "product_id")
             .join(orders.filter(F.col("user_id").isNotNull())
                   .select("order_id", "user_id", F.col("order_date").alias("at")), "order_id"))
    moments = (views.unionByName(lines, allowMissingColumns=True)
               .withColumn("day", F.to_date("at")))

    # A line comes before the views of its own moment: only earlier ones count.
    so_far = (Window.partitionBy(*pair, "day").orderBy("at", F.col("view").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    in_day = (moments.withColumn("day_n", F.sum("n").over(so_far))
              .withColumn("day_first", F.min("view").over(so_far))
              .withColumn("day_last", F.max("view").over(so_far))
              .filter(F.col("order_item_id").isNotNull()))
    earlier = Window.partitionBy(*pair).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = (moments.groupBy(*pair, "day")
              .agg(F.sum("n").alias("n"), F.min("view").alias("first"), F.max("view").alias("last"))
              .select(*pair, "day", F.sum("n").over(earlier).alias("earlier_n"),
                      F.min("first").over(earlier).alias("earlier_first"),
                      F.max("last").over(earlier).alias("earlier_last")))
    first, last = F.coalesce("earlier_first", "day_first"), F.coalesce("day_last", "earlier_last")
    return (in_day.join(before, [*pair, "day"], "left")
            .select("order_item_id", "order_id", *pair,
                    (F.coalesce("earlier_n", F.lit(0)) + F.coalesce("day_n", F.lit(0))).alias("views"),
                    first["at"].alias("first_view"), last["at"].alias("last_view"),
                    first["device"].alias("first_device"), last["device"].alias("last_device"))
            .withColumn("device_changed", F.coalesce(F.col("first_device") != F.col("last_device"),
                                                     F.lit(False))))


def frequent_view_sequences(events: DataFrame, max_length: int = 3, min_users: int = 10,
                            min_share: float = 0.01) -> DataFrame:
    """Sequences of 2 to ``max_length`` products that many users view in this order.

    A user follows a sequence if each of its products was viewed later than the one
    before; other views may lie between, and a product may return. Sequences that
    at least ``min_users`` users, and ``min_share`` of all users with a view,
    follow are returned: path, length and users. Replays of an event change nothing.

    Only products that enough users viewed can be part of a sequence, so the
    others are dropped before each user's views are put in a row. Views at one
    moment form one step, of which a sequence takes one product."""
    views = (events.filter(is_page_view() & F.col("user_id").isNotNull())
             .select("user_id", F.col("data.product_id").alias("product_id"), "ts").distinct())
    users = views.select("user_id").distinct().count()
    least = max(min_users, math.ceil(min_share * users - 1e-9), 1)
    if users < least:
        return views.select(F.array("product_id").alias("path"), F.lit(0).alias("length"),
                            F.lit(0).cast("long").alias("users")).limit(0)
    popular = (views.select("user_id", "product_id").distinct().groupBy("product_id").count()
               .where(F.col("count") >= least).select("product_id"))
    steps = (views.join(popular, "product_id").groupBy("user_id", "ts")
             .agg(F.sort_array(F.collect_set("product_id")).alias("products")))
    rows = steps.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("ts", "products"))).alias("steps"))
    # Half a user less, so that rounding the share back to a number loses no sequence.
    found = PrefixSpan(minSupport=(least - 0.5) / max(1, rows.count()), maxPatternLength=max_length,
                       sequenceCol="sequence").findFrequentSequentialPatterns(
        rows.select(F.col("steps.products").alias("sequence")))
    single = F.forall("sequence", lambda step: F.size(step) == 1)
    return (found.where(single & (F.size("sequence") > 1) & (F.col("freq") >= least))
            .select(F.flatten("sequence").alias("path"), F.size("sequence").alias("length"),
                    F.col("freq").alias("users")))
