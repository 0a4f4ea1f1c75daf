"""Purchase-graph jobs: edges, traversals, ranking and the graph load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelytics.operators import graph
from storelytics.runtime import run_dir
from storelytics.sources.store import StoreTables

_PAIRS_CTE = """
pairs AS (
  SELECT DISTINCT o.user_id, i.product_id FROM order_items i
  JOIN store_orders o ON o.order_id = i.order_id
  WHERE o.user_id IS NOT NULL AND i.product_id IS NOT NULL)"""

_VIEWS_CTE = """
views AS (
  SELECT DISTINCT event_id, user_id, ts, data.product_id AS product_id FROM user_events
  WHERE event_type = 'page_view' AND user_id IS NOT NULL AND data.product_id IS NOT NULL)"""


def _purchased(t: StoreTables) -> DataFrame:
    return graph.purchase_edges(t.store_orders, t.order_items)


def purchase_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """PURCHASED edges: order lines per (user, product)."""
    return _purchased(StoreTables(spark, base_dir))


PURCHASE_EDGES_SQL = """
SELECT o.user_id, i.product_id, count(*) AS count FROM order_items i
JOIN store_orders o ON o.order_id = i.order_id
WHERE o.user_id IS NOT NULL AND i.product_id IS NOT NULL
GROUP BY 1, 2
"""


def frequently_bought_with_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Directed product pairs with the number of orders holding both."""
    return graph.frequently_bought_with_edges(StoreTables(spark, base_dir).order_items)


FREQUENTLY_BOUGHT_WITH_EDGES_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE product_id IS NOT NULL)
SELECT a.product_id, c.product_id AS other_product_id, count(*) AS co_purchase_count
FROM b a JOIN b c ON c.order_id = a.order_id AND c.product_id <> a.product_id
GROUP BY 1, 2
"""


def top_bought_with(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 3 heaviest bought-together edges leaving products named 'Headphone'."""
    t = StoreTables(spark, base_dir)
    return graph.top_bought_with(t.products, graph.frequently_bought_with_edges(t.order_items))


TOP_BOUGHT_WITH_SQL = f"""
WITH e AS ({FREQUENTLY_BOUGHT_WITH_EDGES_SQL}),
m AS (
  SELECT e.*, p.product_name FROM e JOIN products p ON p.product_id = e.product_id
  WHERE contains(p.product_name, 'Headphone')
  ORDER BY co_purchase_count DESC, e.product_id, e.other_product_id LIMIT 3)
SELECT m.product_id, m.product_name, m.other_product_id, q.product_name AS other_name,
       m.co_purchase_count
FROM m LEFT JOIN products q ON q.product_id = m.other_product_id
ORDER BY m.co_purchase_count DESC, m.product_id, m.other_product_id
"""


def viewed_then_purchased(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 5 products most bought by viewers of product 101, weighted by views."""
    t = StoreTables(spark, base_dir)
    return graph.viewed_then_purchased(t.user_events, _purchased(t), t.products, 101, 5)


VIEWED_THEN_PURCHASED_SQL = f"""
WITH {_PAIRS_CTE}, {_VIEWS_CTE},
vx AS (SELECT user_id, count(*) AS n FROM views WHERE product_id = 101 GROUP BY user_id),
s AS (
  SELECT p.product_id, sum(vx.n) AS strength FROM pairs p JOIN vx ON vx.user_id = p.user_id
  WHERE p.product_id <> 101 GROUP BY p.product_id HAVING sum(vx.n) > 0
  ORDER BY strength DESC, p.product_id LIMIT 5)
SELECT s.product_id, pr.product_name, CAST(s.strength AS BIGINT) AS strength
FROM s LEFT JOIN products pr ON pr.product_id = s.product_id
ORDER BY s.strength DESC, s.product_id
"""


def also_viewed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10 products most viewed by viewers of product 101, over view pairs."""
    t = StoreTables(spark, base_dir)
    return graph.also_viewed(t.user_events, t.products, 101, 10)


ALSO_VIEWED_SQL = f"""
WITH {_VIEWS_CTE},
vx AS (SELECT user_id, count(*) AS n FROM views WHERE product_id = 101 GROUP BY user_id),
vo AS (SELECT user_id, product_id, count(*) AS n FROM views WHERE product_id <> 101
       GROUP BY user_id, product_id),
s AS (
  SELECT vo.product_id, sum(vx.n * vo.n) AS viewers FROM vo JOIN vx ON vx.user_id = vo.user_id
  GROUP BY vo.product_id HAVING sum(vx.n * vo.n) > 0
  ORDER BY viewers DESC, vo.product_id LIMIT 10)
SELECT s.product_id, pr.product_name, CAST(s.viewers AS BIGINT) AS viewers
FROM s LEFT JOIN products pr ON pr.product_id = s.product_id
ORDER BY s.viewers DESC, s.product_id
"""


def graph_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """User, Product and Category nodes in one table."""
    t = StoreTables(spark, base_dir)
    return graph.graph_nodes(t.users, t.products, t.categories)


GRAPH_NODES_SQL = """
SELECT 'User' AS label, CAST(user_id AS VARCHAR) AS node_key, username AS name, email,
       CAST(NULL AS DECIMAL(10,2)) AS price FROM users
UNION ALL
SELECT 'Product', CAST(product_id AS VARCHAR), product_name, NULL, base_price FROM products
UNION ALL
SELECT DISTINCT 'Category', category_name, category_name, NULL, NULL FROM categories
WHERE category_name IS NOT NULL
"""


def belongs_to_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product-to-category edges."""
    t = StoreTables(spark, base_dir)
    return graph.belongs_to_edges(t.products, t.categories)


BELONGS_TO_EDGES_SQL = """
SELECT p.product_id, c.category_name FROM products p
JOIN categories c ON c.category_id = p.category_id
"""


def interaction_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """VIEWED, ADDED_TO_CART and SEARCHED edges, one per event."""
    return graph.interaction_edges(StoreTables(spark, base_dir).user_events)


INTERACTION_EDGES_SQL = """
WITH e AS (
  SELECT event_id, received_at,
         CASE event_type WHEN 'page_view' THEN 'VIEWED' WHEN 'add_to_cart' THEN 'ADDED_TO_CART'
                         ELSE 'SEARCHED' END AS rel,
         user_id, data.product_id AS product_id, ts, device_type, data.search_term AS search_term
  FROM user_events
  WHERE user_id IS NOT NULL AND event_type IN ('page_view', 'add_to_cart', 'search'))
SELECT DISTINCT ON (event_id) event_id, rel, user_id, product_id, ts,
       CASE WHEN rel = 'VIEWED' THEN device_type END AS device_type,
       CASE WHEN rel = 'SEARCHED' THEN search_term END AS search_term
FROM e
ORDER BY event_id, received_at, rel NULLS FIRST, user_id NULLS FIRST, product_id NULLS FIRST,
         ts NULLS FIRST, device_type NULLS FIRST, search_term NULLS FIRST
"""


def order_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """PLACED, CONTAINS and per-line PURCHASED edges."""
    t = StoreTables(spark, base_dir)
    return graph.order_edges(t.store_orders, t.order_items)


ORDER_EDGES_SQL = """
SELECT 'PLACED' AS rel, user_id, order_id, CAST(NULL AS BIGINT) AS order_item_id,
       CAST(NULL AS BIGINT) AS product_id, CAST(NULL AS INTEGER) AS quantity, order_date AS ts
FROM store_orders WHERE user_id IS NOT NULL
UNION ALL
SELECT 'CONTAINS', NULL, i.order_id, i.order_item_id, i.product_id, i.quantity, NULL
FROM order_items i JOIN store_orders o ON o.order_id = i.order_id WHERE i.product_id IS NOT NULL
UNION ALL
SELECT 'PURCHASED', o.user_id, i.order_id, i.order_item_id, i.product_id, i.quantity, o.order_date
FROM order_items i JOIN store_orders o ON o.order_id = i.order_id
WHERE i.product_id IS NOT NULL AND o.user_id IS NOT NULL
"""


def induced_subgraph(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchase edges among the 200 smallest user ids and 1,000 smallest product ids, first
    5,000."""
    return graph.induced_subgraph(_purchased(StoreTables(spark, base_dir)))


INDUCED_SUBGRAPH_SQL = f"""
WITH e AS ({PURCHASE_EDGES_SQL}),
u AS (SELECT DISTINCT user_id FROM e ORDER BY user_id LIMIT 200),
p AS (SELECT DISTINCT product_id FROM e ORDER BY product_id LIMIT 1000)
SELECT e.user_id, e.product_id, e.count FROM e
WHERE e.user_id IN (SELECT user_id FROM u) AND e.product_id IN (SELECT product_id FROM p)
ORDER BY e.user_id, e.product_id LIMIT 5000
"""


def product_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weighted PageRank of products in the bought-together graph."""
    t = StoreTables(spark, base_dir)
    return graph.product_rank(graph.frequently_bought_with_edges(t.order_items))


def purchase_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Connected groups of users and products linked by purchases."""
    return graph.purchase_components(_purchased(StoreTables(spark, base_dir)))


def load_purchase_graph(spark: SparkSession, base_dir: str) -> DataFrame:
    """Project the store into node and edge tables under a fresh folder in the
    shared folder, and report the count of each element kind as written."""
    t = StoreTables(spark, base_dir)
    out = run_dir(spark, "purchase_graph")
    nodes = graph.graph_nodes(t.users, t.products, t.categories)
    parts = {
        "User": nodes.filter(F.col("label") == "User"),
        "Product": nodes.filter(F.col("label") == "Product"),
        "Category": nodes.filter(F.col("label") == "Category"),
        "BELONGS_TO": graph.belongs_to_edges(t.products, t.categories),
        "PURCHASED": _purchased(t),
    }
    counts = []
    for kind, df in parts.items():
        path = f"{out}/{kind.lower()}"
        df.write.mode("errorifexists").parquet(path)
        counts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("cnt"))
                      .select(F.lit(kind).alias("kind"), "cnt"))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


LOAD_PURCHASE_GRAPH_SQL = f"""
SELECT 'User' AS kind, count(*) AS cnt FROM users
UNION ALL SELECT 'Product', count(*) FROM products
UNION ALL SELECT 'Category', count(DISTINCT category_name) FROM categories
UNION ALL SELECT 'BELONGS_TO', count(*) FROM products p JOIN categories c
  ON c.category_id = p.category_id
UNION ALL SELECT 'PURCHASED', count(*) FROM ({PURCHASE_EDGES_SQL})
"""
