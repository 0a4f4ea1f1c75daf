"""Order, payment and return questions: history, recency, gaps, revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelytics.functions.columns import (
    DEFAULT_AS_OF,
    broadcast_if_small,
    counted_status,
    div_half_up,
    matches_ci_ai,
    ts_lit,
)


def users_named(users: DataFrame, username: str) -> DataFrame:
    """User ids whose username equals ``username`` ignoring case and accents,
    broadcast when a size check shows they are few (the usual case), so the
    tables joined to them are filtered in place."""
    return broadcast_if_small(users.filter(matches_ci_ai("username", username)).select("user_id"))


def counted_orders(orders: DataFrame) -> DataFrame:
    """Orders that count as purchases: status present and not 'cancelled'."""
    return orders.filter(counted_status("status"))


def customer_recency(users: DataFrame, orders: DataFrame,
                     as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every user with their number of non-cancelled orders and calendar days
    since the latest one; never-buyers get 0 and NULL and sort last.

    Orders are aggregated per user before the join, so the join sees one row
    per buyer rather than one per order."""
    per_user = (counted_orders(orders).filter(F.col("user_id").isNotNull())
                .groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("total_orders"),
                     F.max("order_date").alias("last_order")))
    return (users.select("user_id", "username")
            .join(per_user, "user_id", "left")
            .select("user_id", "username",
                    F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
                    F.date_diff(F.to_date(ts_lit(as_of)), F.to_date("last_order"))
                    .cast("int").alias("days_since_last_purchase"))
            .orderBy(F.col("days_since_last_purchase").asc_nulls_last(), "user_id"))


def _gap_stats(orders: DataFrame, *keys: str) -> DataFrame:
    """Count, first and last order date of counted orders per key.

    Consecutive gaps telescope: their mean is (last - first) / (n - 1), so no
    window over each user's orders is needed."""
    return (counted_orders(orders)
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.min(F.to_date("order_date")).alias("first_day"),
                 F.max(F.to_date("order_date")).alias("last_day")))


def avg_days_between_purchases(users: DataFrame, orders: DataFrame,
                               username: str = "sarah") -> DataFrame:
    """Mean calendar days between a user's consecutive non-cancelled orders,
    rounded half-up to one decimal; one row, NULL below two orders."""
    mine = orders.join(users_named(users, username), "user_id", "left_semi")
    stats = _gap_stats(mine)
    return stats.select(
        F.when(F.col("orders") >= 2,
               div_half_up(F.date_diff("last_day", "first_day"), F.col("orders") - 1, 1, 10))
        .cast("decimal(10,1)").alias("avg_days_between_purchases"))


def repeat_purchase_gaps(orders: DataFrame) -> DataFrame:
    """Per user with at least two non-cancelled orders: the order count and the
    mean days between consecutive orders, half-up to one decimal."""
    stats = _gap_stats(orders.filter(F.col("user_id").isNotNull()), "user_id")
    return (stats.filter(F.col("orders") >= 2)
            .select("user_id", F.col("orders").cast("bigint").alias("orders"),
                    div_half_up(F.date_diff("last_day", "first_day"), F.col("orders") - 1, 1, 10)
                    .alias("avg_days")))


def order_history(users: DataFrame, orders: DataFrame, order_items: DataFrame,
                  payments: DataFrame, username: str = "sarah") -> DataFrame:
    """A user's orders with each line and each payment, newest order first.

    The user's orders are selected first and, when a size check shows they are
    few, broadcast, so the line and payment tables are scanned in place rather
    than shuffled; a user with very many orders falls back to shuffle joins."""
    mine = (orders.join(users_named(users, username), "user_id", "left_semi")
            .select("order_id", "order_date", F.col("status").alias("order_status"),
                    "shipping_option", "total_amount", "tax_amount", "shipping_fee",
                    "expected_delivery_date"))
    mine = broadcast_if_small(mine)
    keys = mine.select("order_id")
    lines = (order_items.select("order_id", "order_item_id", "product_name", "quantity",
                                "unit_price", "subtotal")
             .join(mine, "order_id"))
    pays = (payments.select("order_id", "payment_id", "payment_method", "payment_status")
            .join(keys, "order_id", "left_semi"))
    return (lines.join(pays, "order_id")
            .orderBy(F.col("order_date").desc(), "order_id", "order_item_id", "payment_id")
            .select("order_id", "order_date", "order_status", "product_name", "quantity",
                    "unit_price", "subtotal", "payment_method", "payment_status",
                    "shipping_option", "total_amount", "tax_amount", "shipping_fee",
                    "expected_delivery_date"))


def returned_items(users: DataFrame, return_lines: DataFrame, products: DataFrame,
                   username: str = "sarah") -> DataFrame:
    """A user's returned lines with refund, fee, statuses and reason, named by
    the product's current name; newest return first."""
    mine = broadcast_if_small(
        return_lines.join(users_named(users, username), "user_id", "left_semi"))
    return (mine.join(products.select("product_id", "product_name"), "product_id")
            .orderBy(F.col("return_date").desc(), "return_item_id")
            .select("return_id", "return_date", "return_status", "product_id",
                    "product_name", "quantity", "refund_amount", "restocking_fee",
                    "refund_status", "reason"))


def returned_items_by_user(users: DataFrame, return_lines: DataFrame, products: DataFrame,
                           username: str | None = None) -> DataFrame:
    """Every user's returned lines, named by the product's current name; each
    user's newest return first. ``username`` restricts them to one user."""
    buyers = users if username is None else users.filter(matches_ci_ai("username", username))
    return (return_lines.drop("product_name").join(buyers.select("user_id", "username"), "user_id")
            .join(products.select("product_id", "product_name"), "product_id")
            .orderBy("user_id", F.col("return_date").desc(), "return_item_id")
            .select("user_id", "username", "return_item_id", "return_id", "return_date",
                    "return_status", "product_id", "product_name", "quantity", "refund_amount",
                    "restocking_fee", "refund_status", "reason"))


def customer_lifetime_summary(users: DataFrame, orders: DataFrame,
                              return_lines: DataFrame) -> DataFrame:
    """Per user: completed orders, spend, refunds, net value, first and last
    purchase. Both child tables are aggregated per user before joining."""
    spend = (counted_orders(orders).filter(F.col("user_id").isNotNull())
             .groupBy("user_id")
             .agg(F.count(F.lit(1)).alias("orders"),
                  F.sum("total_amount").alias("spend"),
                  F.min("order_date").alias("first_order"),
                  F.max("order_date").alias("last_order")))
    refunds = (return_lines.filter(F.col("user_id").isNotNull())
               .groupBy("user_id").agg(F.sum("refund_amount").alias("refunds")))
    zero = F.lit(0).cast("decimal(20,2)")
    out = (users.select("user_id").join(spend, "user_id", "left").join(refunds, "user_id", "left")
           .select("user_id",
                   F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                   F.coalesce(F.col("spend").cast("decimal(20,2)"), zero).alias("spend"),
                   F.coalesce(F.col("refunds").cast("decimal(20,2)"), zero).alias("refunds"),
                   "first_order", "last_order"))
    return out.select("user_id", "orders", "spend", "refunds",
                      (F.col("spend") - F.col("refunds")).cast("decimal(21,2)").alias("net"),
                      "first_order", "last_order")


def monthly_cohort_retention(orders: DataFrame) -> DataFrame:
    """Customers grouped by the month of their first purchase, and how many of
    each cohort buy in each later month (months_since 0 is the cohort month)."""
    active = (counted_orders(orders).filter(F.col("user_id").isNotNull())
              .select("user_id", F.trunc(F.to_date("order_date"), "month").alias("month"))
              .distinct())
    cohorts = active.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    per_month = (active.join(cohorts, "user_id")
                 .withColumn("months_since",
                             (F.year("month") * 12 + F.month("month")
                              - F.year("cohort_month") * 12 - F.month("cohort_month")).cast("int"))
                 .groupBy("cohort_month", "months_since")
                 .agg(F.count(F.lit(1)).alias("active_users")))
    return (per_month.join(sizes, "cohort_month")
            .select(F.date_format("cohort_month", "yyyy-MM").alias("cohort"), "months_since",
                    F.col("active_users").cast("bigint").alias("active_users"),
                    F.col("cohort_size").cast("bigint").alias("cohort_size")))


def shipping_delay_report(orders: DataFrame) -> DataFrame:
    """Promised shipping and delivery lead times per shipping option and month."""
    day = F.to_date("order_date")
    base = (orders.filter(F.col("shipping_option").isNotNull())
            .select(F.date_format("order_date", "yyyy-MM").alias("month"), "shipping_option",
                    F.date_diff("expected_shipping_date", day).alias("ship_days"),
                    F.date_diff("expected_delivery_date", day).alias("delivery_days")))
    agg = (base.groupBy("month", "shipping_option")
           .agg(F.count(F.lit(1)).alias("orders"),
                F.sum("ship_days").alias("ship_sum"), F.count("ship_days").alias("ship_n"),
                F.sum("delivery_days").alias("delivery_sum"),
                F.count("delivery_days").alias("delivery_n"),
                F.count_if(F.col("delivery_days") > 7).alias("late_promises")))
    return agg.select("month", "shipping_option", F.col("orders").cast("bigint").alias("orders"),
                      div_half_up(F.col("ship_sum"), F.col("ship_n"), 2, 10).alias("avg_ship_days"),
                      div_half_up(F.col("delivery_sum"), F.col("delivery_n"), 2, 10)
                      .alias("avg_delivery_days"),
                      F.col("late_promises").cast("bigint").alias("late_promises"))


def return_rate_by_product(orders: DataFrame, order_items: DataFrame,
                           return_lines: DataFrame) -> DataFrame:
    """Per product: delivered units, returned units and their ratio (4 decimals)."""
    delivered_orders = orders.filter(F.col("status") == "delivered").select("order_id")
    delivered = (order_items.filter((F.col("quantity") > 0) & F.col("product_id").isNotNull())
                 .join(delivered_orders, "order_id", "left_semi")
                 .groupBy("product_id").agg(F.sum("quantity").alias("delivered_units")))
    returned = (return_lines.filter(F.col("product_id").isNotNull())
                .groupBy("product_id").agg(F.sum("quantity").alias("returned_units")))
    out = (delivered.filter(F.col("delivered_units") > 0)
           .join(returned, "product_id", "left")
           .select("product_id", F.col("delivered_units").cast("bigint").alias("delivered_units"),
                   F.coalesce("returned_units", F.lit(0)).cast("bigint").alias("returned_units")))
    return out.withColumn("return_rate",
                          div_half_up(F.col("returned_units"), F.col("delivered_units"), 4, 10))


def payment_reconciliation(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose payments do not settle them, with the first issue found:
    unpaid, paid_cancelled, multiple_approved or amount_mismatch."""
    approved = F.col("payment_status") == "approved"
    per_order = (payments.groupBy("order_id")
                 .agg(F.count(F.lit(1)).alias("payment_count"),
                      F.sum(F.when(approved, F.col("amount"))).alias("approved_sum"),
                      F.count_if(approved).alias("approved_n")))
    j = orders.select("order_id", "status", "total_amount").join(per_order, "order_id", "left")
    count = F.coalesce("payment_count", F.lit(0))
    amount = F.coalesce(F.col("approved_sum").cast("decimal(20,2)"), F.lit(0).cast("decimal(20,2)"))
    cancelled = F.coalesce(F.col("status") == "cancelled", F.lit(False))
    issue = (F.when(count == 0, "unpaid")
             .when(cancelled & (amount > 0), "paid_cancelled")
             .when(F.coalesce("approved_n", F.lit(0)) > 1, "multiple_approved")
             .when(~cancelled & (F.col("total_amount").isNull()
                                 | (amount != F.col("total_amount"))), "amount_mismatch"))
    return (j.select("order_id", "total_amount", amount.alias("approved_amount"),
                     count.cast("bigint").alias("payment_count"), issue.alias("issue"))
            .filter(F.col("issue").isNotNull()))


def lines_with_root_category(orders: DataFrame, order_items: DataFrame, products: DataFrame,
                             roots: DataFrame) -> DataFrame:
    """Counted order lines (order counted, quantity > 0, subtotal present) with
    their order month and the product's root category name (NULL if unknown).

    ``roots`` maps category_id to root_category; it is built from the category
    tree, a small dimension."""
    counted = counted_orders(orders).select("order_id", "order_date")
    lines = (order_items.filter((F.col("quantity") > 0) & F.col("subtotal").isNotNull())
             .select("order_id", "product_id", "quantity", "subtotal")
             .join(counted, "order_id"))
    product_roots = (products.select("product_id", "category_id")
                     .join(roots, "category_id", "left")
                     .select("product_id", "category_id", "root_category"))
    return (lines.join(product_roots, "product_id", "left")
            .withColumn("month", F.date_format("order_date", "yyyy-MM")))


def revenue_by_category_month(lines: DataFrame) -> DataFrame:
    """Monthly line revenue, units and distinct orders per root category, from
    ``lines_with_root_category`` output.

    Lines are first summed per (month, root, order), then those sums per
    (month, root): the order count is the number of groups, so no separate
    distinct aggregation is needed."""
    per_order = (lines.groupBy("month", "root_category", "order_id")
                 .agg(F.sum("subtotal").alias("revenue"), F.sum("quantity").alias("units")))
    return (per_order.groupBy("month", "root_category")
            .agg(F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
                 F.sum("units").cast("bigint").alias("units"),
                 F.count(F.lit(1)).cast("bigint").alias("orders")))


def top_products_by_category(lines: DataFrame, products: DataFrame, k: int = 3) -> DataFrame:
    """The k products with the highest revenue in each root category.

    ``row_number() <= k`` lets Spark insert a per-partition group limit before
    the shuffle, so no category ever ships more than k rows per task."""
    revenue = (lines.filter(F.col("root_category").isNotNull())
               .groupBy("root_category", "product_id")
               .agg(F.sum("subtotal").cast("decimal(20,2)").alias("revenue")))
    w = Window.partitionBy("root_category").orderBy(F.col("revenue").desc(), "product_id")
    top = revenue.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return (top.join(products.select("product_id", "product_name"), "product_id", "left")
            .select("root_category", F.col("rank").cast("int").alias("rank"), "product_id",
                    "product_name", "revenue"))


ROLLUP_LEVELS = {0: "category", 1: "root", 3: "month", 7: "all"}


def revenue_rollup(lines: DataFrame, categories: DataFrame) -> DataFrame:
    """Line revenue, units and distinct orders with subtotals: per month, root
    category and direct category, per month and root, per month, and overall.

    ``level`` names the subtotal ('category', 'root', 'month', 'all'), so a
    NULL that means "unknown category" is never confused with a subtotal row.
    One rollup aggregation; the category names come from the small category
    dimension."""
    names = categories.select("category_id", F.col("category_name").alias("category"))
    named = lines.join(names, "category_id", "left")
    agg = (named.rollup("month", "root_category", "category")
           .agg(F.sum("subtotal").cast("decimal(20,2)").alias("revenue"),
                F.sum("quantity").cast("bigint").alias("units"),
                F.count_distinct("order_id").cast("bigint").alias("orders"),
                F.grouping_id().alias("gid")))
    level = F.coalesce(*[F.when(F.col("gid") == g, F.lit(n)) for g, n in ROLLUP_LEVELS.items()])
    return agg.select(level.alias("level"), "month", "root_category", "category", "revenue",
                      "units", "orders")
