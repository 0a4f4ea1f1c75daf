"""Streaming jobs on tiny made-up event streams, fed file by file with a
restart from the checkpoint between files."""

from __future__ import annotations

import datetime as dt

import pytest

from storelytics.operators.events import daily_viewers
from storelytics.sources.model import SCHEMAS, schema
from storelytics.streaming import jobs

T = dt.datetime


def _event(eid, user, etype, ts, received, product=None, device="mobile"):
    return (eid, user, etype, ts, received, None, device,
            (product, None, None, None, None, None, None))


def _run(spark, tmp_path, batches, start, read):
    src, out, ck = (str(tmp_path / n) for n in ("in", "out", "ck"))
    for rows in batches:
        (spark.createDataFrame(rows, SCHEMAS["user_events"]).coalesce(1)
         .write.mode("append").parquet(src))
        stream = spark.readStream.schema(schema("user_events")).parquet(src)
        q = start(stream, out, ck)
        q.awaitTermination()
        assert q.exception() is None
    return read(spark, out)


def test_late_event_merges_sessions_and_exact_gap_stays(spark, tmp_path):
    day = dt.timedelta(hours=24)
    t0 = T(2025, 9, 1, 8)
    first = [_event(1, 7, "click", t0, t0),
             _event(2, 7, "click", t0 + day, t0 + day, device="laptop"),   # exactly 24 h later
             _event(3, 7, "click", t0 + 3 * day, t0 + 3 * day)]             # a new session
    # Arrives late and bridges the two sessions; plus a replay of event 1.
    late = [_event(4, 7, "page_view", t0 + 2 * day, t0 + 3 * day + dt.timedelta(hours=1), 9,
                   device="tablet"),
            _event(1, 7, "click", t0, t0 + dt.timedelta(minutes=20))]
    rows = _run(spark, tmp_path, [first, late], jobs.start_sessionize, jobs.read_sessions)
    got = [tuple(r) for r in rows.collect()]
    assert got == [(7, t0, t0 + 4 * day, 4, 3, "mobile")]


def test_live_cart_remove_before_add(spark, tmp_path):
    t0 = T(2025, 10, 1, 12)
    batch1 = [_event(1, 5, "remove_from_cart", t0 + dt.timedelta(minutes=5), t0, 3),
              _event(2, 5, "add_to_cart", t0, t0, 4)]
    batch2 = [_event(3, 5, "add_to_cart", t0, t0 + dt.timedelta(minutes=9), 3),
              _event(4, 5, "add_to_cart", t0 + dt.timedelta(minutes=1), t0 + dt.timedelta(minutes=9), 4),
              _event(2, 5, "add_to_cart", t0, t0 + dt.timedelta(minutes=10), 4)]  # a replay
    rows = _run(spark, tmp_path, [batch1, batch2], jobs.start_live_cart, jobs.read_live_cart)
    got = sorted(tuple(r) for r in rows.collect())
    assert got == [(5, 4, 2, t0 + dt.timedelta(minutes=1))]


def test_recent_views_expire_by_the_latest_event_of_anyone(spark, tmp_path):
    t0, day = T(2025, 10, 1, 12), dt.timedelta(days=1)
    views = [_event(1, 5, "page_view", t0, t0, 3), _event(2, 5, "page_view", t0 + 3 * day, t0 + 3 * day, 4),
             _event(3, 5, "page_view", t0 + 2 * day, t0 + 3 * day, 4), _event(4, 5, "click", t0, t0, 8)]
    # An anonymous click, eight days on, is all that the second batch brings.
    later = [_event(5, None, "click", t0 + 8 * day, t0 + 8 * day)]
    rows = _run(spark, tmp_path, [views, later], jobs.start_recent_views, jobs.read_recent_views)
    assert [tuple(r) for r in rows.collect()] == [(5, 1, 4, t0 + 3 * day)]


def test_copies_are_one_event_whatever_their_times(spark, tmp_path):
    """The first copy to arrive is stored, also if a later one has another time, user or type."""
    t0, day = T(2025, 8, 1, 12), dt.timedelta(days=1)
    batches = [[_event(1, 5, "click", t0, t0 + 3 * day)],
               [_event(1, 6, "search", t0 + 4 * day, t0 + 6 * day), _event(2, 5, "click", t0, t0 + 6 * day, 8),
                _event(2, 5, "click", t0 + day, t0 + 5 * day, 9)],
               [_event(2, 7, "click", t0, t0 + 8 * day), _event(3, None, "click", t0, t0 + 8 * day)]]
    rows = _run(spark, tmp_path, batches, jobs.start_ingest_events, jobs.read_ingested_events)
    assert sorted((r.event_id, r.user_id, r.received_at, r.product_id) for r in rows.collect()) == [
        (1, 5, t0 + 3 * day, None), (2, 5, t0 + 5 * day, 9), (3, None, t0 + 8 * day, None)]


def test_repeated_batch_is_not_stored_twice(spark, tmp_path):
    """A second query without the first one's checkpoint reads all files again."""
    rows = [_event(n, 5, "click", T(2025, 8, 1 + n), T(2025, 8, 1 + n)) for n in range(9)]
    _run(spark, tmp_path, [rows], jobs.start_ingest_events, jobs.read_ingested_events)
    stream = spark.readStream.schema(schema("user_events")).parquet(str(tmp_path / "in"))
    jobs.start_ingest_events(stream, str(tmp_path / "out"), str(tmp_path / "new")).awaitTermination()
    assert jobs.read_ingested_events(spark, str(tmp_path / "out")).count() == 9


def test_daily_views_grow_with_the_event_store(spark, tmp_path):
    """A viewer of two batches counts once; views without a user count as views only."""
    t0, day = T(2025, 8, 1, 12), dt.timedelta(days=1)
    store, out, ck = (str(tmp_path / n) for n in ("out", "daily", "daily-ck"))
    batches = [[_event(1, 5, "page_view", t0, t0, 3), _event(2, 40_000, "page_view", t0, t0, 3),
                _event(3, None, "page_view", t0, t0, 3), _event(4, 5, "page_view", t0, t0), _event(5, 5, "click", t0, t0, 3)],
               [_event(6, 5, "page_view", t0, t0 + day, 3), _event(7, 6, "page_view", t0, t0 + day, 3),
                _event(1, 9, "page_view", t0, t0 + day, 3), _event(8, None, "page_view", t0 + day, t0 + day, 4)]]
    for rows in [[], *batches]:
        _run(spark, tmp_path, [rows], jobs.start_ingest_events, jobs.read_ingested_events)
        jobs.start_daily_page_views(jobs.stored_events_stream(spark, store), out, ck).awaitTermination()
    first = (t0.date(), 3, 5, 3)
    assert sorted(map(tuple, jobs.read_daily_page_views(spark, out).collect())) == [first, ((t0 + day).date(), 4, 1, 0)]
    assert [tuple(r) for r in jobs.read_daily_page_views(spark, out, last_day=t0.date()).collect()] == [first]


def test_daily_viewers_are_no_larger_than_their_events(spark):
    """Few viewers for each of many products, as in any large store."""
    views = [(n, n * 40_000, "page_view", T(2025, 8, 1, 12), n) for n in range(200)]
    stored = spark.createDataFrame(views, "event_id long, user_id long, event_type string, ts timestamp_ntz, product_id long")
    assert sum(len(str(tuple(part))) for part in daily_viewers(stored).collect()) < 100 * len(views)


@pytest.mark.parametrize("start, read", [
    (jobs.start_ingest_events, jobs.read_ingested_events), (jobs.start_page_view_counts, jobs.read_page_view_counts),
    (jobs.start_live_search_trends, jobs.read_live_search_trends), (jobs.start_live_cart, jobs.read_live_cart),
    (jobs.start_sessionize, jobs.read_sessions), (jobs.start_recent_views, jobs.read_recent_views)])
def test_streams_without_events(spark, tmp_path, start, read):
    assert _run(spark, tmp_path, [[]], start, read).count() == 0


@pytest.mark.parametrize("first", ["orders", "payments", "both"])
def test_late_payments_whichever_stream_is_ahead(spark, tmp_path, first):
    """Orders every day at noon; the last orders and payments only carry the clock on."""
    t0, day, minute = T(2025, 3, 1, 12), dt.timedelta(days=1), dt.timedelta(minutes=1)
    orders = [(n, 7, t0 + n * day, status) for n, status in
              enumerate(["pending", None, "cancelled", "shipped", "shipped", "shipped"])] + [(99, 7, t0 + 99 * day, "shipped")]
    payments = [(0, "approved", t0 + 60 * minute), (1, "declined", t0 + day + 3 * minute),
                (1, "approved", t0 + day + 61 * minute), (3, "approved", t0 + 3 * day - minute),
                (4, "pending", t0 + 4 * day), (4, None, t0 + 4 * day + minute), (42, "approved", t0 + 9 * day),
                (77, "approved", t0 + 99 * day)]
    order_schema = "order_id long, user_id long, order_date timestamp_ntz, status string, total_amount decimal(10,2)"
    payment_schema = "order_id long, payment_status string, transaction_date timestamp_ntz"
    order_rows = [(*o, None) for o in orders]
    steps = {"orders": [(order_rows, []), ([], payments)], "payments": [([], payments), (order_rows, [])],
             "both": [(order_rows[:3], payments[:2]), (order_rows[3:6], payments[2:7]), (order_rows[6:], payments[7:])]}
    tick = ([(100, 7, t0 + 190 * day, "shipped", None)], [(77, "approved", t0 + 190 * day)])
    for batches in [*steps[first], tick]:
        streams = []
        for name, rows, columns in zip(("orders", "payments"), batches, (order_schema, payment_schema), strict=True):
            table = spark.createDataFrame(rows, columns)
            table.coalesce(1).write.mode("append").parquet(str(tmp_path / name))
            streams.append(spark.readStream.schema(table.schema).parquet(str(tmp_path / name)))
        jobs.start_late_payment_alerts(*streams, str(tmp_path / "out"), str(tmp_path / "ck")).awaitTermination()
    alerts = jobs.read_late_payment_alerts(spark, str(tmp_path / "out")).collect()
    assert sorted((a.order_id, a.deadline, a.attempts) for a in alerts) == [
        (1, t0 + day + 60 * minute, 1), (4, t0 + 4 * day + 60 * minute, 2), (5, t0 + 5 * day + 60 * minute, 0),
        (99, t0 + 99 * day + 60 * minute, 0)]
