"""Learned models: cart conversion and product recommendations (Spark ML)."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelytics.operators.carts import cart_lines
from storelytics.operators.events import page_views
from storelytics.operators.factors import best_products
from storelytics.runtime import ensure_checkpoint_dir

NUMERIC_FEATURES = ("is_guest", "has_session", "lines", "units", "log_value", "hour", "weekday",
                    "prior_orders", "log_prior_orders")


def prior_order_counts(carts: DataFrame, orders: DataFrame) -> DataFrame:
    """Per cart: the number of its user's orders placed strictly before the
    cart was created (0 for guests).

    Skew-safe running count: orders and carts of a user are windowed per
    (user, day), and whole earlier days are added from a per-day total whose
    window has at most one row per active day of the user."""
    o = (orders.filter(F.col("user_id").isNotNull() & F.col("order_date").isNotNull())
         .select("user_id", F.col("order_date").alias("t"), F.lit(1).alias("is_order"),
                 F.lit(None).cast("bigint").alias("cart_id")))
    c = (carts.filter(F.col("user_id").isNotNull())
         .select("user_id", F.col("created_at").alias("t"), F.lit(0).alias("is_order"), "cart_id"))
    rows = o.unionByName(c).withColumn("day", F.to_date("t"))
    w_day = (Window.partitionBy("user_id", "day").orderBy("t", "is_order")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    within = rows.withColumn("in_day", F.sum("is_order").over(w_day)).filter(F.col("is_order") == 0)
    per_day = rows.groupBy("user_id", "day").agg(F.sum("is_order").alias("day_orders"))
    w_prev = (Window.partitionBy("user_id").orderBy("day")
              .rowsBetween(Window.unboundedPreceding, -1))
    before = per_day.withColumn("earlier", F.coalesce(F.sum("day_orders").over(w_prev), F.lit(0)))
    counted = (within.join(before.select("user_id", "day", "earlier"), ["user_id", "day"])
               .select("cart_id", (F.col("earlier") + F.col("in_day")).cast("long")
                       .alias("prior_orders")))
    return (carts.select("cart_id").join(counted, "cart_id", "left")
            .select("cart_id", F.coalesce("prior_orders", F.lit(0)).alias("prior_orders")))


def cart_features(carts: DataFrame, cart_items: DataFrame, products: DataFrame,
                  orders: DataFrame) -> DataFrame:
    """Features known when a cart is created: device, guest and session flags,
    basket size and value at today's prices, time of day and week, and the
    user's earlier orders. The label is converted_to_order."""
    basket = (cart_lines(cart_items, products).groupBy("cart_id")
              .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"),
                   F.sum("value").cast("double").alias("value")))
    prior = prior_order_counts(carts, orders)
    return (carts.select("cart_id", "user_id", "session_id", "device_type", "created_at",
                         "converted_to_order")
            .join(basket, "cart_id", "left").join(prior, "cart_id", "left")
            .select("cart_id", "created_at",
                    F.coalesce("device_type", F.lit("unknown")).alias("device"),
                    F.col("user_id").isNull().cast("double").alias("is_guest"),
                    F.col("session_id").isNotNull().cast("double").alias("has_session"),
                    F.coalesce("lines", F.lit(0)).cast("double").alias("lines"),
                    F.coalesce("units", F.lit(0)).cast("double").alias("units"),
                    F.log1p(F.greatest(F.coalesce("value", F.lit(0.0)), F.lit(0.0))).alias("log_value"),
                    F.hour("created_at").cast("double").alias("hour"),
                    F.dayofweek("created_at").cast("double").alias("weekday"),
                    F.col("prior_orders").cast("double").alias("prior_orders"),
                    F.log1p(F.col("prior_orders").cast("double")).alias("log_prior_orders"),
                    F.col("converted_to_order").cast("double").alias("label")))


def conversion_pipeline() -> Pipeline:
    """Device one-hot plus scaled numeric features into a logistic regression."""
    return Pipeline(stages=[
        StringIndexer(inputCol="device", outputCol="device_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["device_idx"], outputCols=["device_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=list(NUMERIC_FEATURES), outputCol="numeric"),
        StandardScaler(inputCol="numeric", outputCol="numeric_scaled"),
        VectorAssembler(inputCols=["device_vec", "numeric_scaled"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001),
    ])


def fit_conversion_model(features: DataFrame, split_at: str, model_path: str) -> PipelineModel:
    """Fit on labelled carts created before ``split_at`` and save the model."""
    train = features.filter(F.col("label").isNotNull()
                            & (F.col("created_at") < F.to_timestamp_ntz(F.lit(split_at))))
    model = conversion_pipeline().fit(train)
    model.write().save(model_path)
    return model


def score_carts(model: PipelineModel, features: DataFrame, split_at: str) -> DataFrame:
    """Conversion probability for labelled carts created on or after ``split_at``."""
    held_out = features.filter(F.col("label").isNotNull()
                               & (F.col("created_at") >= F.to_timestamp_ntz(F.lit(split_at))))
    return (model.transform(held_out)
            .select("cart_id", vector_to_array("probability")[1].alias("probability"),
                    "label"))


def interaction_strength(events: DataFrame, purchased: DataFrame,
                         purchase_weight: float = 1.0) -> DataFrame:
    """Implicit feedback per (user, product): weighted purchase lines plus views."""
    views = (page_views(events).filter(F.col("user_id").isNotNull())
             .groupBy("user_id", "product_id").agg(F.count(F.lit(1)).alias("views")))
    return (purchased.select("user_id", "product_id", F.col("count").alias("lines"))
            .join(views, ["user_id", "product_id"], "full_outer")
            .select("user_id", "product_id",
                    (F.lit(purchase_weight) * F.coalesce("lines", F.lit(0))
                     + F.coalesce("views", F.lit(0))).cast("float").alias("strength")))


def recommend_products(strength: DataFrame, products: DataFrame, k: int = 10, rank: int = 16,
                       max_iter: int = 10, reg: float = 0.05, alpha: float = 1.0,
                       seed: int = 7) -> DataFrame:
    """Top-k products per user from implicit-feedback ALS.

    ALS factorises the user-product strength matrix in blocks distributed by
    user and by product; ``best_products`` then finds each user's k highest
    scores over all products."""
    ensure_checkpoint_dir(strength.sparkSession)
    als = ALS(userCol="uid", itemCol="pid", ratingCol="strength", implicitPrefs=True, rank=rank,
              maxIter=max_iter, regParam=reg, alpha=alpha, seed=seed, coldStartStrategy="drop",
              nonnegative=True)
    # ALS needs int ids; under ANSI mode a larger id fails the cast rather
    # than being dropped.
    model = als.fit(strength.select(F.col("user_id").cast("int").alias("uid"),
                               F.col("product_id").cast("int").alias("pid"), "strength"))
    recs = best_products(model.userFactors, model.itemFactors, k)
    seen = strength.select("user_id", "product_id", F.lit(True).alias("seen"))
    return (recs.select(F.col("user_id").cast("bigint"), "rank", F.col("product_id").cast("bigint"),
                        F.col("score").cast("double"))
            .join(products.select("product_id", "product_name"), "product_id", "left")
            .join(seen, ["user_id", "product_id"], "left")
            .select("user_id", "rank", "product_id", "product_name", "score",
                    F.coalesce("seen", F.lit(False)).alias("already_seen")))
