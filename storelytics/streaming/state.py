"""Per-user state of streaming jobs: sessions and recent views.

Users are dealt to ``USER_GROUPS`` groups, and the state of a group is one value, read
and written once a batch. Each exchange with the state store takes about as long as
hundreds of events, so entries of single users would cost far more than the events.
While a group has entries, one timer is set; when the watermark reaches it, outdated
entries go and the timer moves to the next one.

Times are microseconds since the epoch (UTC wall clock)."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

DAY_US = 86_400_000_000
SESSION_GAP_US = DAY_US
RECENT_TTL_US = 7 * DAY_US

#: Kept for good by a query's checkpoint. Many times the cores of a large cluster, and
#: few enough that a group of ten million users' state is still a small value.
USER_GROUPS = 1024


def user_group(user_id: str = "user_id") -> Column:
    """The group whose state holds a user; NULL without a user."""
    return F.when(F.col(user_id).isNotNull(), F.pmod(F.hash(user_id), F.lit(USER_GROUPS)))


def _timer_ms(time_us: int) -> int:
    """The first millisecond after ``time_us``."""
    return time_us // 1000 + 1


def column_values(rows: Iterator[Row], *names: str) -> Iterator[tuple]:
    """The named columns of rows, several times faster than by each row's attributes."""
    pick = None
    for row in rows:
        pick = pick or itemgetter(*map(row.__fields__.index, names))
        yield pick(tuple(row))


class Session(NamedTuple):
    """Events of one user without a gap longer than ``SESSION_GAP_US``; ``event_id``
    and ``device`` are those of the latest event."""

    start: int
    last: int
    events: int
    event_id: int | None
    device: str | None
    devices: frozenset[str]

    @property
    def end(self) -> int:
        return self.last + SESSION_GAP_US

    def latest(self) -> tuple:
        """Orders sessions by their latest event: time, event_id, device, NULL lowest."""
        return (self.last, self.event_id is not None, self.event_id or 0, self.device is not None, self.device or "")

    def join(self, other: Session) -> Session:
        later = max(self, other, key=Session.latest)
        return Session(min(self.start, other.start), later.last, self.events + other.events,
                       later.event_id, later.device, self.devices | other.devices)


def add_to_sessions(sessions: list[Session], added: Session) -> None:
    """Add a session to a user's sessions, which are in order of time, and join those
    that it touches."""
    low = bisect_left(sessions, added.start, key=lambda s: s.end)
    high = bisect_right(sessions, added.end, key=lambda s: s.start)
    for near in sessions[low:high]:
        added = added.join(near)
    sessions[low:high] = [added]


def sessions_of(events: list[tuple]) -> Iterator[tuple[int, Session]]:
    """The sessions that events (user_id, t_us, event_id, device) form by themselves, with their users."""
    events.sort(key=itemgetter(0, 1))
    for user_id, found in groupby(events, itemgetter(0)):
        session: list[tuple] = []
        for event in found:
            if session and event[1] - session[-1][1] > SESSION_GAP_US:
                yield user_id, _session(session)
                session = []
            session.append(event)
        yield user_id, _session(session)


def _session(events: list[tuple]) -> Session:
    """One session of events in order of time."""
    last = events[-1][1]
    latest = max((Session(last, last, 1, event_id, device, frozenset()) for _, t, event_id, device in events if t == last),
                 key=Session.latest)
    return Session(events[0][1], last, len(events), latest.event_id, latest.device,
                   frozenset(e[3] for e in events if e[3] is not None))


SESSION_OUTPUT = ("user_id long, session_start_us long, session_end_us long, event_count long, "
                  "device_count long, last_device string, deleted boolean")


class UserSessions(StatefulProcessor):
    """Cross-device sessions of each user with a 24-hour inactivity gap.

    The state holds the sessions that can still change: the watermark has not passed
    their end. Every session that changes is sent out, and so is a deletion for every
    session that another one absorbs, so a table of the newest rows has exactly the
    final sessions."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.open = handle.getValueState("open_sessions", "sessions array<struct<user_id: long, start: long, "
                                         "last: long, events: long, event_id: long, device: string, "
                                         "devices: array<string>>>")

    def _stored(self) -> dict[int, list[Session]]:
        """The sessions of each user in order of time."""
        stored: dict[int, list[Session]] = {}
        for user_id, *value, devices in (self.open.get() or ([],))[0]:
            stored.setdefault(user_id, []).append(Session(*value, frozenset(devices)))
        return stored

    def _store(self, sessions: dict[int, list[Session]], watermark_us: int) -> int | None:
        """Keep the sessions that are still open; the earliest end of them."""
        still_open = [(user_id, s) for user_id, found in sessions.items() for s in found if s.end >= watermark_us]
        if not still_open:
            self.open.clear()
            return None
        self.open.update(([(user_id, s.start, s.last, s.events, s.event_id, s.device, sorted(s.devices))
                           for user_id, s in still_open],))
        return min(s.end for _, s in still_open)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        stored = self._stored()
        sessions = {user_id: list(found) for user_id, found in stored.items()}
        users = set()
        events = column_values(rows, "user_id", "t_us", "event_id", "device_type")
        while part := list(islice(events, 100_000)):
            for user_id, session in sessions_of(part):
                users.add(user_id)
                add_to_sessions(sessions.setdefault(user_id, []), session)
        first_end = self._store(sessions, timerValues.getCurrentWatermarkInMs() * 1000)
        if first_end is not None and not stored:
            self.handle.registerTimer(_timer_ms(first_end))
        for user_id in users:
            before, now = stored.get(user_id, []), sessions[user_id]
            starts = {s.start for s in now}
            for s in [*(s for s in before if s.start not in starts), *set(now).difference(before)]:
                yield Row(user_id=user_id, session_start_us=s.start, session_end_us=s.end, event_count=s.events,
                          device_count=len(s.devices), last_device=s.device, deleted=s.start not in starts)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        first_end = self._store(self._stored(), timerValues.getCurrentWatermarkInMs() * 1000)
        if first_end is not None:
            self.handle.registerTimer(_timer_ms(first_end))
        return iter([])


def signed_in_views(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Product views of signed-in users, and for each batch of events one row
    without a user that holds the latest time of them all."""
    for batch in batches:
        latest = pc.max(batch.column("t_us"))
        if latest.is_valid:
            yield batch.filter(pc.and_(pc.and_(
                pc.is_valid(batch.column("user_id")), pc.is_valid(batch.column("product_id"))),
                pc.is_valid(batch.column("t_us"))))
            yield pa.record_batch([pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()),
                                   pa.array([latest.as_py()], pa.int64())],
                                  names=["user_id", "product_id", "t_us"])


RECENT_OUTPUT = "user_id long, rank int, product_id long, last_viewed_us long"


class RecentViews(StatefulProcessor):
    """Each user's ``k`` most recently viewed products.

    A product outside them can only return with a newer view, which carries its own
    time, so nothing else is kept. Every change sends out the user's whole list, or a
    row without a product once the last view has expired. The rows without a user (see
    ``signed_in_views``) become one row that holds the latest time of all events."""

    def __init__(self, k: int) -> None:
        self.k = k

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.views = handle.getValueState("views", "views array<struct<user_id: long, product_id: long, t_us: long>>")
        self.clock = handle.getValueState("latest_event", "t_us long")

    def _stored(self) -> dict[int, dict[int, int]]:
        """The time of the latest view for each user and product."""
        stored: dict[int, dict[int, int]] = {}
        for user_id, product, t in (self.views.get() or ([],))[0]:
            stored.setdefault(user_id, {})[product] = t
        return stored

    def _store(self, views: dict[int, dict[int, int]]) -> None:
        self.views.update(([(user_id, product, t) for user_id, seen in views.items() for product, t in seen.items()],))

    def _set_timer(self, views: dict[int, dict[int, int]]) -> None:
        self.handle.registerTimer(_timer_ms(min(min(seen.values()) for seen in views.values()) + RECENT_TTL_US))

    def _latest(self, views: dict[int, int]) -> dict[int, int]:
        """The ``k`` latest views, the latest first."""
        return dict(sorted(views.items(), key=lambda v: (-v[1], v[0]))[:self.k])

    def _ranked(self, user_id: int, views: dict[int, int]) -> Iterator[Row]:
        for rank, product in enumerate(self._latest(views) or [None], 1):
            yield Row(user_id=user_id, rank=rank, product_id=product, last_viewed_us=views.get(product))

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        if key[0] is None:
            latest = max(r.t_us for r in rows)
            if self.clock.exists():
                latest = max(latest, self.clock.get()[0])
            self.clock.update((latest,))
            yield Row(user_id=None, rank=None, product_id=None, last_viewed_us=latest)
            return
        stored = self._stored()
        views: dict[int, dict[int, int]] = {}
        for user_id, product, t in column_values(rows, "user_id", "product_id", "t_us"):
            if user_id not in views:
                views[user_id] = dict(stored.get(user_id, {}))
            seen = views[user_id]
            seen[product] = max(t, seen.get(product, t))
            if len(seen) > 10 * self.k:
                views[user_id] = self._latest(seen)
        views = {user_id: self._latest(seen) for user_id, seen in views.items()}
        changed = {user_id: seen for user_id, seen in views.items() if seen != stored.get(user_id)}
        if not changed:
            return
        self._store(stored | changed)
        if not stored:
            self._set_timer(changed)
        for user_id, seen in changed.items():
            yield from self._ranked(user_id, seen)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        now_us = timerValues.getCurrentWatermarkInMs() * 1000
        stored = self._stored()
        views = {user_id: {p: t for p, t in seen.items() if t + RECENT_TTL_US >= now_us}
                 for user_id, seen in stored.items()}
        left = {user_id: seen for user_id, seen in views.items() if seen}
        if left:
            self._store(left)
            self._set_timer(left)
        else:
            self.views.clear()
        for user_id, seen in views.items():
            if seen != stored[user_id]:
                yield from self._ranked(user_id, seen)
