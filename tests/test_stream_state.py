"""Per-user state of streaming jobs: joined sessions, and entries that go once the watermark passes them."""

from __future__ import annotations

import datetime as dt
import random
from types import SimpleNamespace

import pytest
from pyspark.sql import Row

from storelytics.sources.model import SCHEMAS
from storelytics.streaming import jobs
from storelytics.streaming.state import DAY_US, SESSION_GAP_US, RecentViews, Session, UserSessions, add_to_sessions


def test_sessions_do_not_depend_on_the_order_of_events():
    rng = random.Random(5)
    for _ in range(200):
        events = [(rng.randrange(20) * SESSION_GAP_US // 2, rng.choice([None, 1, 2]), rng.choice([None, "a", "b"]))
                  for _ in range(rng.randrange(1, 15))]
        sessions: list[Session] = []
        for t, event_id, device in events:
            add_to_sessions(sessions, Session(t, t, 1, event_id, device, frozenset({device} - {None})))
        expected: list[list] = []
        for e in sorted(events, key=lambda e: (e[0], e[1] or 0, e[2] or "")):
            if expected and e[0] - expected[-1][-1][0] <= SESSION_GAP_US:
                expected[-1].append(e)
            else:
                expected.append([e])
        assert sessions == [Session(s[0][0], s[-1][0], len(s), s[-1][1], s[-1][2],
                                    frozenset(e[2] for e in s) - {None}) for s in expected]


def test_outdated_views_leave_the_state(spark, tmp_path):
    """The watermark, 73 hours behind the latest event, passes the views of day 0
    and 2 by a week once day 13 has come."""
    t0, day = dt.datetime(2025, 9, 1, 8), dt.timedelta(days=1)
    source, checkpoint = str(tmp_path / "in"), str(tmp_path / "checkpoint")
    left = []
    for views in ([(7, 0, 1), (7, 2, 2), (7, 9, 3), (8, 0, 1)], [(9, 13, 4)]):
        rows = [(n, user, "page_view", t0 + d * day, t0 + d * day, None, "mobile", (product, *[None] * 6))
                for n, (user, d, product) in enumerate(views)]
        spark.createDataFrame(rows, SCHEMAS["user_events"]).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(SCHEMAS["user_events"]).parquet(source)
        jobs.start_recent_views(stream, str(tmp_path / "out"), checkpoint).awaitTermination()
        state = spark.read.format("statestore").option("stateVarName", "views").load(checkpoint)
        left.append(sorted((v.user_id, v.product_id) for r in state.collect() for v in r.value.views))
    assert left == [[(7, 1), (7, 2), (7, 3), (8, 1)], [(7, 3), (9, 4)]]


@pytest.mark.parametrize("processor", [UserSessions(), RecentViews(5)], ids=["sessions", "views"])
def test_exchanges_with_the_state_do_not_grow_with_the_users(processor):
    """Two batches of events of 300 users in one group read and write its state once each."""
    calls, stored = [], {}

    def value_state(name, _):
        def update(value):
            calls.append("update")
            stored[name] = value
        return SimpleNamespace(get=lambda: calls.append("get") or stored.get(name), update=update,
                               clear=lambda: calls.append("clear") or stored.pop(name, None))

    processor.init(SimpleNamespace(getValueState=value_state, registerTimer=lambda _: calls.append("timer")))
    times = SimpleNamespace(getCurrentWatermarkInMs=lambda: 0)
    for day in (1, 9):
        rows = [Row(user_id=n % 300, product_id=n, event_id=n, device_type="mobile", t_us=day * DAY_US + n) for n in range(900)]
        sent = list(processor.handleInputRows((1,), iter(rows), times))
        assert {r.user_id for r in sent} == set(range(300))
    assert calls == ["get", "update", "timer", "get", "update"]
