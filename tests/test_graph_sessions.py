"""Graph, session and derived-table jobs against the SQL statement of their answer at scale 0.01."""

from __future__ import annotations

import pytest

from storelytics.plans import derived as d
from storelytics.plans import graphs as g
from storelytics.plans import sessions as s
from tests.compare import assert_same_rows, duck_rows, spark_rows

CASES = [
    (g.purchase_edges, g.PURCHASE_EDGES_SQL, False),
    (g.frequently_bought_with_edges, g.FREQUENTLY_BOUGHT_WITH_EDGES_SQL, False),
    (g.top_bought_with, g.TOP_BOUGHT_WITH_SQL, True),
    (g.viewed_then_purchased, g.VIEWED_THEN_PURCHASED_SQL, True),
    (g.also_viewed, g.ALSO_VIEWED_SQL, True),
    (g.graph_nodes, g.GRAPH_NODES_SQL, False),
    (g.belongs_to_edges, g.BELONGS_TO_EDGES_SQL, False),
    (g.interaction_edges, g.INTERACTION_EDGES_SQL, False),
    (g.order_edges, g.ORDER_EDGES_SQL, False),
    (g.induced_subgraph, g.INDUCED_SUBGRAPH_SQL, True),
    (g.load_purchase_graph, g.LOAD_PURCHASE_GRAPH_SQL, False),
    (s.cross_device_users, s.CROSS_DEVICE_USERS_SQL, True),
    (s.warm_session_cache, s.WARM_SESSION_CACHE_SQL, False),
    (s.lookup_sessions, s.LOOKUP_SESSIONS_SQL, False),
    (s.session_lineage, s.SESSION_LINEAGE_SQL, False),
    (s.session_state, s.SESSION_STATE_SQL, False),
    (s.session_state_from_buckets, s.SESSION_STATE_SQL, False),
    (d.price_order_lines, d.PRICE_ORDER_LINES_SQL, False),
    (d.derive_payments, d.DERIVE_PAYMENTS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, sf_dir, job, sql, ordered):
    actual = spark_rows(job(spark, sf_dir))
    expected = duck_rows(duck, sql)
    assert expected, "the SQL statement returned no rows; the comparison would prove nothing"
    assert_same_rows(actual, expected, ordered=ordered, context=job.__name__)
