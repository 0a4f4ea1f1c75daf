"""Reporting jobs against the SQL statement of their answer at scale 0.01."""

from __future__ import annotations

import pytest

from storelytics.plans import analytics as a
from tests.compare import assert_same_rows, duck_rows, spark_rows

CASES = [
    (a.category_paths, a.CATEGORY_PATHS_SQL, False),
    (a.revenue_by_category_month, a.REVENUE_BY_CATEGORY_MONTH_SQL, False),
    (a.top_products_by_category, a.TOP_PRODUCTS_BY_CATEGORY_SQL, False),
    (a.revenue_rollup, a.REVENUE_ROLLUP_SQL, False),
    (a.customer_lifetime_summary, a.CUSTOMER_LIFETIME_SUMMARY_SQL, False),
    (a.return_rate_by_product, a.RETURN_RATE_BY_PRODUCT_SQL, False),
    (a.conversion_funnel_daily, a.CONVERSION_FUNNEL_DAILY_SQL, False),
    (a.abandoned_cart_products, a.ABANDONED_CART_PRODUCTS_SQL, True),
    (a.device_conversion, a.DEVICE_CONVERSION_SQL, False),
    (a.monthly_cohort_retention, a.MONTHLY_COHORT_RETENTION_SQL, False),
    (a.repeat_purchase_gaps, a.REPEAT_PURCHASE_GAPS_SQL, False),
    (a.shipping_delay_report, a.SHIPPING_DELAY_REPORT_SQL, False),
    (a.payment_reconciliation, a.PAYMENT_RECONCILIATION_SQL, False),
    (a.order_totals, a.ORDER_TOTALS_SQL, False),
    (a.order_reconciliation, a.ORDER_RECONCILIATION_SQL, False),
    (a.user_activity_profile, a.USER_ACTIVITY_PROFILE_SQL, False),
    (a.late_event_profile, a.LATE_EVENT_PROFILE_SQL, False),
    (a.daily_page_views, a.DAILY_PAGE_VIEWS_SQL, False),
    (a.enrich_events, a.ENRICH_EVENTS_SQL, False),
    (a.browsing_paths, a.BROWSING_PATHS_SQL, False),
    (a.expire_events, a.EXPIRE_EVENTS_SQL, False),
    (a.purchase_journeys, a.PURCHASE_JOURNEYS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, sf_dir, job, sql, ordered):
    actual = spark_rows(job(spark, sf_dir))
    expected = duck_rows(duck, sql)
    assert expected, "the SQL statement returned no rows; the comparison would prove nothing"
    assert_same_rows(actual, expected, ordered=ordered, context=job.__name__)


def test_expire_events_job_with_short_retention(spark, duck, sf_dir):
    kept = spark_rows(a.expire_events(spark, sf_dir, days=90))
    expected = duck_rows(duck, a.EXPIRE_EVENTS_SQL.replace("365", "90"))
    assert_same_rows(kept, expected, context="expire_events job (90)")


def test_expire_events_short_retention(spark, duck, sf_dir):
    from storelytics.operators.events import expire_events
    from storelytics.sources.store import StoreTables

    t = StoreTables(spark, sf_dir)
    kept90 = spark_rows(expire_events(t.user_events, days=90))
    expected = duck_rows(duck, a.EXPIRE_EVENTS_SQL.replace("365", "90"))
    assert 0 < len(expected) < duck.execute("SELECT count(*) FROM user_events").fetchall()[0][0]
    assert_same_rows(kept90, expected, context="expire_events(90)")
    # A longer retention keeps a superset.
    assert len(spark_rows(expire_events(t.user_events, days=120))) >= len(kept90)
