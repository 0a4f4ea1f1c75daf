"""Frequent view sequences against all sequences of small made-up clickstreams."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import product

from storelytics.operators.journeys import frequent_view_sequences
from storelytics.sources.model import SCHEMAS


def test_sequences_match_enumeration(spark):
    rng = random.Random(3)
    start = dt.datetime(2025, 9, 1)
    rows, views = [], {}
    for n in range(400):
        user, item = rng.choice([None, *range(12), 1, 1, 1]), rng.choice([None, 1, 1, 2, 2, 3, 4, 5, 6, 7, 8, 9])
        at = start + dt.timedelta(hours=rng.randrange(60))
        kind = rng.choice(["page_view"] * 4 + ["click"])
        row = (n, user, kind, at, at, None, "mobile", (item, *[None] * 6))
        rows += [row, (*row[:4], at + dt.timedelta(days=1), *row[5:])] if n % 7 == 0 else [row]  # some replays
        if kind == "page_view" and None not in (user, item):
            views.setdefault(user, []).append((at, item))

    def follows(seen, path):
        reached = dt.datetime.min
        for item in path:
            reached = min((t for t, i in seen if i == item and t > reached), default=None)
            if reached is None:
                return False
        return True

    users = Counter(path for seen in views.values() for n in (2, 3)
                    for path in product(range(1, 10), repeat=n) if follows(seen, path))
    events = spark.createDataFrame(rows, SCHEMAS["user_events"])
    for min_users, share in ((4, 0.01), (1, 0.5)):
        found = frequent_view_sequences(events, min_users=min_users, min_share=share).collect()
        least = max(min_users, share * len(views))
        assert {tuple(r.path): r.users for r in found} == {p: n for p, n in users.items() if n >= least}
        assert all(r.length == len(r.path) for r in found) and len(found) > 20
    assert frequent_view_sequences(events.limit(0)).count() == 0
