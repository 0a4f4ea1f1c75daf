"""The purchase graph as DataFrames: nodes, edges, traversals and ranking.

A node label is a DataFrame and an edge type is a DataFrame of key pairs; a
graph pattern is a join chain. Two-hop counts ("buyers of X also bought Y")
are computed from per-user weights, linear in the number of edges, instead of
enumerating every path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelytics.functions.columns import attach_one_row, broadcast_if_small, matches_ci_ai
from storelytics.operators.components import connected_components
from storelytics.operators.events import page_views
from storelytics.runtime import materialize


def purchase_edges(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """One PURCHASED edge per (user, product); count = number of order lines.
    All statuses count; NULL users and products are left out."""
    lines = order_items.filter(F.col("product_id").isNotNull()).select("order_id", "product_id")
    buyers = orders.filter(F.col("user_id").isNotNull()).select("order_id", "user_id")
    return (lines.join(buyers, "order_id").groupBy("user_id", "product_id")
            .agg(F.count(F.lit(1)).cast("bigint").alias("count")))


def frequently_bought_with_edges(order_items: DataFrame) -> DataFrame:
    """Directed product pairs with the number of distinct orders holding both.

    Lines are reduced to distinct (order, product) first; the self-join on
    order_id is the definition of the pair table. Adaptive execution splits
    oversized order partitions on both sides of the join."""
    basket = (order_items.filter(F.col("product_id").isNotNull())
              .select("order_id", "product_id").distinct())
    other = basket.select("order_id", F.col("product_id").alias("other_product_id"))
    return (basket.join(other, "order_id")
            .filter(F.col("product_id") != F.col("other_product_id"))
            .groupBy("product_id", "other_product_id")
            .agg(F.count(F.lit(1)).cast("bigint").alias("co_purchase_count")))


def _top_k(scores: DataFrame, score: str, products: DataFrame, k: int,
           name_alias: str = "product_name") -> DataFrame:
    top = scores.filter(F.col(score) > 0).orderBy(F.col(score).desc(), "product_id").limit(k)
    names = products.select("product_id", F.col("product_name").alias(name_alias))
    return (top.join(names, "product_id", "left")
            .select("product_id", name_alias, F.col(score).cast("bigint").alias(score))
            .orderBy(F.col(score).desc(), "product_id"))


def co_purchased(products: DataFrame, categories: DataFrame, purchased: DataFrame,
                 category: str = "electronics", name_contains: str = "Headphone",
                 k: int = 3, fallback: bool = True) -> DataFrame:
    """Products most often bought by buyers of target products, counted over
    (target, buyer) paths; a buyer of two targets counts twice and targets can
    be results.

    Targets are the category's direct products whose name contains
    ``name_contains`` (case-sensitive), or, when none does and ``fallback``
    holds, all of its products. With t(u) the number of targets user u bought,
    score(o) = sum over buyers u of o of (t(u) - [o is a target]), which equals
    the path count without materialising paths. The "does any name match" flag
    is a one-row aggregate attached to each candidate, so no action runs while
    the plan is built."""
    cats = categories.filter(matches_ci_ai("category_name", category)).select("category_id")
    in_cat = (products.join(cats, "category_id", "left_semi")
              .select("product_id",
                      F.col("product_name").contains(name_contains).alias("name_match")))
    any_match = in_cat.agg(F.coalesce(F.max(F.col("name_match").cast("int")), F.lit(0))
                           .alias("any_match"))
    targets = (attach_one_row(in_cat, any_match)
               .filter(F.col("name_match")
                       | ((F.col("any_match") == 0) & F.lit(bool(fallback))))
               .select("product_id", F.lit(1).alias("is_target")))
    flagged = (purchased.select("user_id", "product_id").distinct()
               .join(targets, "product_id", "left")
               .select("user_id", "product_id",
                       F.coalesce("is_target", F.lit(0)).alias("is_target")))
    per_user = (flagged.groupBy("user_id").agg(F.sum("is_target").alias("t"))
                .filter(F.col("t") > 0))
    scores = (flagged.join(per_user, "user_id")
              .groupBy("product_id")
              .agg(F.sum(F.col("t") - F.col("is_target")).alias("co_purchase_count")))
    return _top_k(scores, "co_purchase_count", products, k)


def top_bought_with(products: DataFrame, fbw_edges: DataFrame,
                    name_contains: str = "Headphone", k: int = 3) -> DataFrame:
    """The k heaviest bought-together edges leaving products whose current name
    contains ``name_contains``, with both products' names."""
    matching = products.filter(F.col("product_name").contains(name_contains)).select(
        "product_id", "product_name")
    edges = fbw_edges.join(matching, "product_id")
    top = edges.orderBy(F.col("co_purchase_count").desc(), "product_id",
                        "other_product_id").limit(k)
    others = products.select(F.col("product_id").alias("other_product_id"),
                             F.col("product_name").alias("other_name"))
    return (top.join(others, "other_product_id", "left")
            .select("product_id", "product_name", "other_product_id", "other_name",
                    "co_purchase_count")
            .orderBy(F.col("co_purchase_count").desc(), "product_id", "other_product_id"))


def viewed_edges(events: DataFrame) -> DataFrame:
    """VIEWED edges: distinct page_view events with a user and a product."""
    return page_views(events).filter(F.col("user_id").isNotNull())


def viewed_then_purchased(events: DataFrame, purchased: DataFrame, products: DataFrame,
                          product_id: int = 101, k: int = 5) -> DataFrame:
    """What the viewers of a product bought: strength(o) = sum over users of
    (views of X) x [bought o], X excluded, top k."""
    views_of_x = broadcast_if_small(
        viewed_edges(events).filter(F.col("product_id") == product_id)
        .groupBy("user_id").agg(F.count(F.lit(1)).alias("vx")))
    pairs = purchased.select("user_id", "product_id").distinct()
    scores = (pairs.filter(F.col("product_id") != product_id)
              .join(views_of_x, "user_id")
              .groupBy("product_id").agg(F.sum("vx").alias("strength")))
    return _top_k(scores, "strength", products, k)


def also_viewed(events: DataFrame, products: DataFrame, product_id: int = 101,
                k: int = 10) -> DataFrame:
    """What else the viewers of a product viewed: viewers(o) = sum over users
    of (views of X) x (views of o), X excluded, top k."""
    views = viewed_edges(events)
    views_of_x = broadcast_if_small(
        views.filter(F.col("product_id") == product_id)
        .groupBy("user_id").agg(F.count(F.lit(1)).alias("vx")))
    per_user = (views.filter(F.col("product_id") != product_id)
                .join(views_of_x.select("user_id"), "user_id", "left_semi")
                .groupBy("user_id", "product_id").agg(F.count(F.lit(1)).alias("vo")))
    scores = (per_user.join(views_of_x, "user_id")
              .groupBy("product_id").agg(F.sum(F.col("vx") * F.col("vo")).alias("viewers")))
    return _top_k(scores, "viewers", products, k)


def graph_nodes(users: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """User, Product and Category nodes in one table (label, node_key, name,
    email, price); one Category node per distinct name."""
    price_t = "decimal(10,2)"
    u = users.select(F.lit("User").alias("label"), F.col("user_id").cast("string").alias("node_key"),
                     F.col("username").alias("name"), "email",
                     F.lit(None).cast(price_t).alias("price"))
    p = products.select(F.lit("Product").alias("label"),
                        F.col("product_id").cast("string").alias("node_key"),
                        F.col("product_name").alias("name"), F.lit(None).cast("string").alias("email"),
                        F.col("base_price").cast(price_t).alias("price"))
    c = (categories.filter(F.col("category_name").isNotNull())
         .select(F.lit("Category").alias("label"), F.col("category_name").alias("node_key"),
                 F.col("category_name").alias("name"), F.lit(None).cast("string").alias("email"),
                 F.lit(None).cast(price_t).alias("price"))
         .dropDuplicates(["node_key"]))
    return u.unionByName(p).unionByName(c)


def belongs_to_edges(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product -> direct category edges (unknown categories give no edge)."""
    return (products.select("product_id", "category_id")
            .join(categories.select("category_id", "category_name"), "category_id")
            .select("product_id", "category_name"))


def interaction_edges(events: DataFrame) -> DataFrame:
    """One VIEWED, ADDED_TO_CART or SEARCHED edge per event_id with a user.

    The edge is keyed by event_id, so when an id occurs more than once the
    first copy to arrive (smallest received_at) is the edge."""
    rel = (F.when(F.col("event_type") == "page_view", "VIEWED")
           .when(F.col("event_type") == "add_to_cart", "ADDED_TO_CART")
           .when(F.col("event_type") == "search", "SEARCHED"))
    ev = (events.filter(F.col("user_id").isNotNull()
                        & F.col("event_type").isin("page_view", "add_to_cart", "search"))
          .select("event_id", "received_at", rel.alias("rel"), "user_id",
                  F.col("data.product_id").alias("product_id"), "ts", "device_type",
                  F.col("data.search_term").alias("search_term")))
    fields = ["rel", "user_id", "product_id", "ts", "device_type", "search_term"]
    first = (ev.groupBy("event_id")
             .agg(F.min_by(F.struct(*fields), F.struct("received_at", *fields)).alias("e"))
             .select("event_id", *[F.col(f"e.{c}").alias(c) for c in fields]))
    return first.select("event_id", "rel", "user_id", "product_id", "ts",
                        F.when(F.col("rel") == "VIEWED", F.col("device_type")).alias("device_type"),
                        F.when(F.col("rel") == "SEARCHED", F.col("search_term")).alias("search_term"))


def order_edges(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """PLACED (user -> order), CONTAINS (order -> product) and per-line
    PURCHASED (user -> product) edges, all statuses."""
    o = orders.select("order_id", "user_id", F.col("order_date").alias("ts"))
    placed = o.filter(F.col("user_id").isNotNull()).select(
        F.lit("PLACED").alias("rel"), "user_id", "order_id",
        F.lit(None).cast("bigint").alias("order_item_id"),
        F.lit(None).cast("bigint").alias("product_id"),
        F.lit(None).cast("int").alias("quantity"), "ts")
    lines = (order_items.filter(F.col("product_id").isNotNull())
             .select("order_id", "order_item_id", "product_id", "quantity")
             .join(o, "order_id"))
    contains = lines.select(F.lit("CONTAINS").alias("rel"),
                            F.lit(None).cast("bigint").alias("user_id"), "order_id",
                            "order_item_id", "product_id", "quantity",
                            F.lit(None).cast("timestamp_ntz").alias("ts"))
    bought = lines.filter(F.col("user_id").isNotNull()).select(
        F.lit("PURCHASED").alias("rel"), "user_id", "order_id", "order_item_id", "product_id",
        "quantity", "ts")
    return placed.unionByName(contains).unionByName(bought)


def induced_subgraph(edges: DataFrame, n_users: int = 200, n_products: int = 1000,
                     max_edges: int = 5000) -> DataFrame:
    """Purchase edges among the ``n_users`` smallest user ids and the
    ``n_products`` smallest product ids, ordered and cut at ``max_edges``.
    The cuts are the operator's parameters (a bounded sample graph)."""
    users = edges.select("user_id").distinct().orderBy("user_id").limit(n_users)
    prods = edges.select("product_id").distinct().orderBy("product_id").limit(n_products)
    return (edges.join(users, "user_id", "left_semi").join(prods, "product_id", "left_semi")
            .orderBy("user_id", "product_id").limit(max_edges)
            .select("user_id", "product_id", "count"))


def product_rank(fbw_edges: DataFrame, damping: float = 0.85, tol: float = 1e-6,
                 max_iter: int = 200) -> DataFrame:
    """Weighted PageRank over the bought-together graph.

    Each node passes ``damping`` of its rank to its out-neighbours in
    proportion to edge weight and every node gets (1 - damping) / N; rank mass
    held by a node without out-edges is spread evenly. Iterates until the
    largest relative change falls below ``tol`` (the remaining error is about
    damping / (1 - damping) times that). Edge weights are normalised once and
    cached. Each round reads the previous ranks twice, so an uncut plan would
    double every round; the rank table is therefore written to the shared
    folder every round. Raises ``RuntimeError`` if the ranks have not settled
    after ``max_iter`` rounds."""
    e = fbw_edges.select(F.col("product_id").alias("src"), F.col("other_product_id").alias("dst"),
                         F.col("co_purchase_count").cast("double").alias("w"))
    out_w = e.groupBy("src").agg(F.sum("w").alias("out_w"))
    edges = (e.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
             .repartition("src").persist())
    nodes = (e.select(F.col("src").alias("id")).unionByName(e.select(F.col("dst").alias("id")))
             .distinct().persist())
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("id").alias("product_id"), F.lit(0.0).alias("rank"))
    ranks = nodes.select("id", F.lit(1.0 / n).alias("rank"))
    has_out = out_w.select(F.col("src").alias("id"))
    # Rank held by nodes without out-edges is spread evenly; the bought-together
    # graph is symmetric, so usually there are none and the term is skipped.
    sinks = nodes.join(has_out, "id", "left_anti").persist()
    with_sinks = sinks.limit(1).count() > 0
    for _ in range(max_iter):
        # Merge joins: broadcasts would send the ranks through the driver in every round.
        contrib = (edges.join(ranks.withColumnRenamed("id", "src").hint("merge"), "src")
                   .groupBy(F.col("dst").alias("id"))
                   .agg(F.sum(F.col("p") * F.col("rank")).alias("c")))
        spread = F.lit(0.0)
        if with_sinks:
            mass = sinks.join(ranks, "id").agg(F.coalesce(F.sum("rank"), F.lit(0.0)).alias("m"))
            spread = mass.select("m").scalar() / F.lit(n)
        step = materialize(nodes.join(contrib.hint("merge"), "id", "left")
                .select("id", (F.lit((1 - damping) / n)
                               + F.lit(damping) * (F.coalesce("c", F.lit(0.0)) + spread))
                        .alias("rank"))
                .join(ranks.withColumnRenamed("rank", "old").hint("merge"), "id"), "product-rank")
        delta = step.agg(F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank"))).first()[0]
        ranks = step.select("id", "rank")
        if delta is not None and delta < tol:
            break
    else:
        raise RuntimeError(f"product ranks did not settle within {max_iter} rounds")
    sinks.unpersist()
    edges.unpersist()
    nodes.unpersist()
    return ranks.select(F.col("id").alias("product_id"), "rank")


def purchase_components(purchased: DataFrame) -> DataFrame:
    """Connected components of the bipartite user-product purchase graph;
    component_id is the smallest product id in the component.

    Products order before users, so the smallest node of a component is its
    smallest product (see ``connected_components``)."""
    product = F.struct(F.lit(0).alias("user"), F.col("product_id").alias("id"))
    user = F.struct(F.lit(1).alias("user"), F.col("user_id").alias("id"))
    groups = connected_components(purchased.select(product.alias("src"), user.alias("dst")))
    return groups.select(F.when(F.col("node.user") == 1, "user").otherwise("product").alias("node_type"),
                         F.col("node.id").alias("node_id"), F.col("component.id").alias("component_id"))
