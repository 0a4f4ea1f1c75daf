"""Demand forecasts per product, to restock in time."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelytics.functions.columns import ts_lit

#: What a period counts against the next one, and the periods of an average
#: product that are mixed into each product's own.
DECAYS = (0.5, 0.7, 0.85, 0.95, 1.0)
MIXED_IN = (0.0, 0.5, 1.0, 2.0, 4.0)


def units_by_period(orders: DataFrame, lines: DataFrame, as_of: str, days: int) -> DataFrame:
    """Units sold per product and period of ``days`` days before ``as_of``;
    period 0 is the last one. Lines count if their quantity is above zero and
    their order is not cancelled."""
    age = F.unix_micros(ts_lit(as_of).cast("timestamp")) - F.unix_micros(F.col("order_date").cast("timestamp"))
    placed = (orders.where((F.col("order_date") < ts_lit(as_of))
                           & ~F.coalesce(F.col("status") == "cancelled", F.lit(False)))
              .select("order_id", F.floor((age - 1) / F.lit(days * 86_400_000_000)).cast("int").alias("period")))
    return (lines.where((F.col("quantity") > 0) & F.col("product_id").isNotNull())
            .join(placed, "order_id").groupBy("product_id", "period").agg(F.sum("quantity").alias("units")))


def demand_forecast(products: DataFrame, orders: DataFrame, lines: DataFrame,
                    as_of: str = "2025-12-04 00:00:00", days: int = 28) -> DataFrame:
    """Units of every product expected to be sold in the ``days`` days from ``as_of`` on.

    A product's rate is the mean of its earlier periods, the latest ones counting
    most, drawn towards the average product, which steadies products that sell
    rarely, and scaled by how the latest period of the whole store compares with
    such a mean. How fast periods fade and how far rates are drawn is learned: the
    pair is taken that would have forecast the last period before ``as_of`` best.

    Returns product_id, forecast_units, stock_quantity and shortfall, what the
    stock lacks. Without earlier orders, all forecasts are 0."""
    sold = units_by_period(orders, lines, as_of, days)
    # Whole periods only: the oldest one may begin before the first order.
    periods = sold.agg(F.coalesce(F.max("period"), F.lit(0))).first()[0]

    def levels(first: int) -> list[Column]:
        """Units from period ``first`` on, faded, one column for every decay."""
        within = F.col("period").between(first, max(first, periods - 1))
        return [F.sum(F.when(within, F.col("units") * F.pow(F.lit(decay), F.col("period") - first)).otherwise(0.0))
                .alias(f"level_{first}_{n}") for n, decay in enumerate(DECAYS)]

    history = sold.groupBy("product_id").agg(
        *[F.sum(F.when(F.col("period") == k, F.col("units")).otherwise(0)).alias(f"units_{k}") for k in (0, 1)],
        *levels(0), *levels(1))
    names = [c for c in history.columns if c != "product_id"]
    rows = products.select("product_id", "stock_quantity").join(history, "product_id", "left").fillna(0, names).persist()
    try:
        whole = rows.agg(F.count("*").alias("products"), *[F.sum(c).alias(c) for c in names]).first()

        def forecast(first: int, n: int, mixed: float) -> Column:
            weight = sum(DECAYS[n] ** k for k in range(max(1, periods - first)))
            level = whole[f"level_{first}_{n}"] or 0.0
            if not level:
                return F.lit(0.0)
            trend = whole[f"units_{first}"] * weight / level
            mean = level / weight / whole["products"]
            return (F.col(f"level_{first}_{n}") + mixed * mean) * (trend / (weight + mixed))

        pairs = list(product(range(len(DECAYS)), MIXED_IN))
        errors = rows.agg(*[F.sum(F.abs(forecast(1, *pair) - F.col("units_0"))) for pair in pairs]).first()
        best = min(range(len(pairs)), key=lambda i: errors[i] or 0.0)
        expected = forecast(0, *pairs[best])
    finally:
        rows.unpersist()
    return rows.select(
        "product_id", expected.alias("forecast_units"), "stock_quantity",
        F.greatest(expected - F.coalesce("stock_quantity", F.lit(0)), F.lit(0.0)).alias("shortfall"))
