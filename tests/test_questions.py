"""The business questions against the SQL statement of their answer at scale 0.01."""

from __future__ import annotations

import pytest

from storelytics.plans import questions as q
from tests.compare import assert_same_rows, duck_rows, spark_rows

# (job, SQL statement of its answer, whether the row order is part of the answer)
CASES = [
    (q.customer_recency, q.CUSTOMER_RECENCY_SQL, True),
    (q.products_in_category, q.PRODUCTS_IN_CATEGORY_SQL, False),
    (q.catalog_attributes, q.CATALOG_ATTRIBUTES_SQL, False),
    (q.products_with_attributes, q.PRODUCTS_WITH_ATTRIBUTES_SQL, False),
    (q.recently_viewed, q.RECENTLY_VIEWED_SQL, True),
    (q.low_stock, q.LOW_STOCK_SQL, True),
    (q.catalog_by_variant, q.CATALOG_BY_VARIANT_SQL, False),
    (q.products_by_variant, q.PRODUCTS_BY_VARIANT_SQL, False),
    (q.product_popularity, q.PRODUCT_POPULARITY_SQL, True),
    (q.search_terms_by_daypart, q.SEARCH_TERMS_BY_DAYPART_SQL, True),
    (q.search_term_frequency, q.SEARCH_TERM_FREQUENCY_SQL, True),
    (q.cart_summary, q.CART_SUMMARY_SQL, True),
    (q.order_history, q.ORDER_HISTORY_SQL, True),
    (q.avg_days_between_purchases, q.AVG_DAYS_BETWEEN_PURCHASES_SQL, True),
    (q.cart_abandonment, q.CART_ABANDONMENT_SQL, True),
    (q.co_purchased, q.CO_PURCHASED_SQL, True),
    (q.returned_items_by_user, q.RETURNED_ITEMS_BY_USER_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, sf_dir, job, sql, ordered):
    actual = spark_rows(job(spark, sf_dir))
    expected = duck_rows(duck, sql)
    assert expected, "the SQL statement returned no rows; the comparison would prove nothing"
    assert_same_rows(actual, expected, ordered=ordered, context=job.__name__)


def test_returned_items_for_a_user_with_returns(spark, duck, sf_dir):
    from storelytics.operators.orders import returned_items
    from storelytics.sources.store import StoreTables

    name = duck.execute(
        "SELECT u.username FROM users u JOIN return_lines r ON r.user_id = u.user_id "
        "GROUP BY u.username ORDER BY count(*) DESC, u.username LIMIT 1").fetchall()[0][0]
    t = StoreTables(spark, sf_dir)
    actual = spark_rows(returned_items(t.users, t.return_lines, t.products, name))
    sql = q.RETURNED_ITEMS_SQL.replace("'sarah'", "lower(strip_accents($$%s$$))" % name)
    expected = duck_rows(duck, sql)
    assert expected
    assert_same_rows(actual, expected, ordered=True, context="returned_items")
