"""Derived tables: the store's deterministic business rules as operators.

Order lines snapshot the product's name and price; orders hold their own tax,
fee and total; payments and refunds follow from orders and lines. These
operators recompute those values from their inputs, so stored values can be
rebuilt or audited.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelytics.sources.model import SHIPPING_FEES


def price_order_lines(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Each order line re-priced from today's product table, with flags for
    lines whose stored name or price differs from today's."""
    p = products.select(F.col("product_id").alias("p_id"), F.col("product_name").alias("p_name"),
                        F.col("base_price").alias("p_price"))
    j = order_items.join(p, order_items["product_id"] == p["p_id"], "left")
    return j.select(
        "order_item_id",
        F.col("p_name").alias("product_name"),
        F.col("p_price").alias("unit_price"),
        (F.col("p_price") * F.col("quantity")).cast("decimal(20,2)").alias("subtotal"),
        (F.col("p_name") != order_items["product_name"]).alias("name_changed"),
        (F.col("p_price") != order_items["unit_price"]).alias("price_changed"))


def shipping_fee(option_col: str = "shipping_option") -> F.Column:
    """The fixed fee of a shipping option; NULL for NULL or unknown options."""
    c = F.col(option_col)
    expr = None
    for option, fee in SHIPPING_FEES.items():
        lit = F.lit(Decimal(fee)).cast("decimal(10,2)")
        expr = F.when(c == option, lit) if expr is None else expr.when(c == option, lit)
    return expr


def order_totals(orders: DataFrame, order_items: DataFrame, tax_rate: str = "0.08") -> DataFrame:
    """Per order: lines_total = sum(unit_price x quantity), tax = lines_total x
    tax_rate rounded half-up to cents, the option's fee, and their sum (NULL
    when the fee is unknown). Exact decimal arithmetic throughout."""
    lines = (order_items.groupBy("order_id")
             .agg(F.sum(F.col("unit_price") * F.col("quantity")).alias("lt")))
    rate = F.lit(Decimal(str(tax_rate)))
    zero = F.lit(0).cast("decimal(20,2)")
    j = orders.select("order_id", "shipping_option").join(lines, "order_id", "left")
    lt = F.coalesce(F.col("lt").cast("decimal(20,2)"), zero)
    out = j.select("order_id", lt.alias("lines_total"), shipping_fee().alias("shipping_fee"))
    out = out.withColumn("tax", F.round(F.col("lines_total") * rate, 2).cast("decimal(20,2)"))
    return out.select("order_id", "lines_total", "tax", "shipping_fee",
                      (F.col("lines_total") + F.col("tax") + F.col("shipping_fee"))
                      .cast("decimal(20,2)").alias("total"))


def order_reconciliation(orders: DataFrame, order_items: DataFrame,
                         tax_rate: str = "0.08") -> DataFrame:
    """Orders whose stored total, tax or fee disagrees with the recomputed
    amounts (a NULL on exactly one side disagrees)."""
    t = order_totals(orders, order_items, tax_rate)
    j = orders.select("order_id", "total_amount", "tax_amount", "shipping_fee").join(
        t.select("order_id", "total", "tax", F.col("shipping_fee").alias("fee")), "order_id")
    issues = F.array_compact(F.array(
        F.when(~F.col("shipping_fee").eqNullSafe(F.col("fee")), F.lit("fee")),
        F.when(~F.col("tax_amount").eqNullSafe(F.col("tax")), F.lit("tax")),
        F.when(~F.col("total_amount").eqNullSafe(F.col("total")), F.lit("total"))))
    return (j.select("order_id", F.col("total_amount").alias("stored_total"),
                     F.col("total").alias("computed_total"),
                     (F.col("total_amount") - F.col("total")).cast("decimal(21,2)").alias("difference"),
                     issues.alias("issues"))
            .filter(F.size("issues") > 0))


def assign_shipping(orders: DataFrame, addresses: DataFrame, ship_days: dict[str, int] | None = None,
                    delivery_days: dict[str, int] | None = None) -> DataFrame:
    """Each order with its user's latest shipping address (the one with the
    greatest address_id) and expected shipping and delivery dates: the order
    date plus per-option day offsets. The address is NULL without a user or a
    shipping address, the dates are NULL for an unknown option."""
    ship_days = ship_days or {"standard": 3, "mid_tier": 2, "expedited": 1, "overnight": 1}
    delivery_days = delivery_days or {"standard": 7, "mid_tier": 5, "expedited": 3,
                                      "overnight": 1}

    def offset(days: dict[str, int]):
        c = F.col("shipping_option")
        expr = None
        for option, d in days.items():
            expr = F.when(c == option, d) if expr is None else expr.when(c == option, d)
        return expr

    latest = (addresses.filter(F.col("address_type") == "shipping")
              .groupBy("user_id").agg(F.max("address_id").alias("shipping_address_id")))
    day = F.to_date("order_date")
    return (orders.select("order_id", "user_id", "order_date", "shipping_option")
            .join(latest, "user_id", "left")
            .select("order_id", "shipping_address_id",
                    F.date_add(day, offset(ship_days)).alias("expected_shipping_date"),
                    F.date_add(day, offset(delivery_days)).alias("expected_delivery_date")))


def derive_payments(orders: DataFrame) -> DataFrame:
    """One payment per order for its total and date: declined when cancelled,
    else approved; billing address = shipping address id + 1."""
    return orders.select(
        "order_id", F.col("total_amount").alias("amount"),
        F.col("order_date").alias("transaction_date"),
        F.when(F.col("status").eqNullSafe("cancelled"), "declined").otherwise("approved")
        .alias("payment_status"),
        (F.col("shipping_address_id") + 1).alias("billing_address_id"))


def compute_refunds(return_lines: DataFrame, order_items: DataFrame,
                    rate_col: str = "restocking_rate") -> DataFrame:
    """Restocking fee and refund per returned line: subtotal of its order line
    (unit_price x quantity, the full line returned), fee = subtotal x rate
    rounded half-up to cents, refund = subtotal - fee. ``return_lines`` carries
    the rate per line in ``rate_col``."""
    lines = order_items.select("order_item_id", "unit_price", F.col("quantity").alias("line_qty"))
    j = return_lines.select("return_item_id", "order_item_id", rate_col).join(lines, "order_item_id")
    sub = (F.col("unit_price") * F.col("line_qty")).cast("decimal(20,2)")
    fee = F.round(sub * F.col(rate_col).cast("decimal(5,4)"), 2).cast("decimal(20,2)")
    return j.select("return_item_id", sub.alias("subtotal"), fee.alias("restocking_fee"),
                    (sub - fee).cast("decimal(20,2)").alias("refund_amount"))


def sample_delivered_orders(orders: DataFrame, fraction: float = 0.08, seed: int = 42,
                            buckets: int = 4096) -> DataFrame:
    """Exactly floor(fraction x n) of the n delivered orders, reproducibly.

    Each order gets a seeded 64-bit hash, a uniform pseudo-random key; the
    sample is the orders with the smallest keys. Finding the cut without a
    global sort: a histogram of keys over ``buckets`` ranges (a fixed-size
    result) locates the bucket holding the cut; rows below it are taken
    whole, and only that one bucket is sorted to take the remainder.
    ``buckets`` is rounded down to a power of two."""
    delivered = orders.filter(F.col("status") == "delivered").select("order_id").distinct()
    key = F.xxhash64(F.lit(int(seed)), F.col("order_id"))
    # The top bits of the hash, read unsigned, give the bucket; keys in one
    # bucket share their sign bit, so ordering them by the signed key is the
    # same as ordering by the unsigned one.
    bits = max(1, int(buckets).bit_length() - 1)
    bucket = F.shiftrightunsigned(key, 64 - bits).cast("int")
    keyed = delivered.select("order_id", key.alias("k"), bucket.alias("b"))
    hist = keyed.groupBy("b").count().collect()
    n = sum(r["count"] for r in hist)
    want = int(fraction * n) if n else 0
    if fraction * n - want > 1 - 1e-9:
        want += 1
    spark = orders.sparkSession
    if want == 0:
        return spark.createDataFrame([], "order_id bigint")
    taken, cut = 0, None
    for row in sorted(hist, key=lambda r: r["b"]):
        if taken + row["count"] >= want:
            cut = row["b"]
            break
        taken += row["count"]
    below = keyed.filter(F.col("b") < cut).select("order_id")
    rest = want - taken
    edge = (keyed.filter(F.col("b") == cut).orderBy("k", "order_id").limit(rest)
            .select("order_id"))
    return below.unionByName(edge)


def build_catalog(products: DataFrame, roots: DataFrame, categories: DataFrame, documents: DataFrame,
                  attributes: DataFrame, variants: DataFrame, tags: DataFrame) -> DataFrame:
    """Nest flat rows into product documents.

    ``documents``: (document_id, product_id), any number for a product; a
    product without one gets an empty document. ``attributes``: (document_id,
    key, value_json) with each value as JSON text; ``variants``: (document_id,
    variant_no, color, size); ``tags``: (document_id, tag_no, tag). SKUs follow
    the product's root category: 'EL-{id}-{n}' for electronics, 'HD-{id}-{n}'
    for home_decor, 'FA-{id}-{size}-{first three letters of the colour}' for
    fashion and 'GN-{id}-{n}' otherwise. Returns product_id, category,
    attributes (a VARIANT object), variants array<struct<sku,color,size>> and
    tags array<string>, all empty rather than NULL without rows."""
    cat = (products.select("product_id", "category_id")
           .join(categories.select("category_id", "category_name"), "category_id", "left")
           .join(roots, "category_id", "left")
           .select("product_id", F.col("category_name").alias("category"), "root_category"))
    kv = (attributes.select("document_id", "key", F.coalesce("value_json", F.lit("null")).alias("value_json"))
          .groupBy("document_id").agg(F.sort_array(F.collect_list(F.struct("key", "value_json"))).alias("kv")))
    # to_json(struct(k)) gives {"k":"name"}; its inside is the quoted, escaped key.
    attrs = kv.select("document_id", F.concat(
        F.lit("{"),
        F.array_join(F.transform("kv", lambda e: F.concat(
            F.regexp_extract(F.to_json(F.struct(e["key"].alias("k"))), r'^\{"k":(.*)\}$', 1),
            F.lit(":"), e["value_json"])), ","),
        F.lit("}")).alias("attributes"))
    var = (variants.groupBy("document_id")
           .agg(F.sort_array(F.collect_list(F.struct("variant_no", "color", "size"))).alias("variants")))
    labels = (tags.groupBy("document_id")
              .agg(F.sort_array(F.collect_list(F.struct("tag_no", "tag")))["tag"].alias("tags")))
    pid = F.col("product_id").cast("string")
    prefix = (F.when(F.col("root_category") == "electronics", "EL-")
              .when(F.col("root_category") == "home_decor", "HD-").otherwise("GN-"))

    def sku(v):
        size, color = F.coalesce(v["size"], F.lit("")), F.coalesce(v["color"], F.lit(""))
        return (F.when(F.col("root_category") == "fashion",
                       F.concat(F.lit("FA-"), pid, F.lit("-"), size, F.lit("-"), F.substring(color, 1, 3)))
                .otherwise(F.concat(prefix, pid, F.lit("-"), v["variant_no"].cast("string"))))

    return (cat.join(documents.select("document_id", "product_id"), "product_id", "left")
            .join(attrs, "document_id", "left").join(var, "document_id", "left")
            .join(labels, "document_id", "left")
            .select("product_id", "category",
                    F.parse_json(F.coalesce("attributes", F.lit("{}"))).alias("attributes"),
                    F.coalesce(F.transform("variants", lambda v: F.struct(
                        sku(v).alias("sku"), v["color"].alias("color"), v["size"].alias("size"))),
                        F.array()).alias("variants"),
                    F.coalesce("tags", F.array().cast("array<string>")).alias("tags")))
