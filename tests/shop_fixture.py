"""A small hand-made shop: six orders, their lines, steps, records and history.

Every value is invented for the tests; dates are in 2025 and "now" is 03-10 12:00.
"""

from __future__ import annotations

import datetime as dt

from ordermill.sources.schemas import SCHEMAS
from ordermill.sources.tables import from_frames

AS_OF = "2025-03-10 12:00:00"


def ts(s):
    return None if s is None else dt.datetime.fromisoformat(f"2025-{s}")


def d(s):
    return None if s is None else dt.date.fromisoformat(f"2025-{s}")


ROWS = {
    "customers": [(1, "Acme"), (2, "Борис")],
    "catalog": [(1, "product", "Shaft"), (2, "product", "Shaft"), (3, "product", "Flange"),
                (11, "material", "Steel")],
    "workshops": [(1, "Turning"), (2, "Milling"), (3, "Idle")],
    "operations": [(1, "Turn", 30), (2, "Mill", None)],
    "equipment": [(1, "Lathe", 1), (2, "Spare", None)],
    "users": [(1, "boss", "h1", "Ann", "ADMIN", ts("01-01 00:00")),
              (2, "mgr", "h2", None, "MANAGER", ts("01-02 00:00"))],
    "shop_orders": [
        (1, 1, "Acme", "10001", "a@example.com", "Токарная", None, "IN_PROGRESS", 2, d("03-05"), ts("03-01 09:00"), None),
        (2, 2, "Борис", "10002", None, "", "50% prepaid", "PLANNED", 1, d("03-05"), ts("03-01 23:30"), None),
        (3, 1, "Acme", "10001", None, "", "50 parts", "DONE", 3, d("03-03"), ts("03-02 00:00"), ts("03-03 12:00")),
        (4, 2, "Борис", "10002", None, "", None, "CANCELED", 3, d("03-06"), ts("03-04 08:00"), None),
        (5, None, "Web", "10003", None, "", None, "NEW", None, d("03-06"), ts("03-04 09:00"), None),
        (6, 1, "Acme", "10001", None, "", None, "NEW", 1, d("03-10"), ts("03-04 10:00"), None),
    ],
    "order_items": [(1, 1, 1, 11, 10, None), (2, 1, 2, None, 5, None), (3, 2, 3, 11, 2, None),
                    (4, 4, 3, 11, 1, None)],
    "route_steps": [
        (1, 1, 1, 1, 1, "DONE", 20, None, ts("03-02 10:00")),
        (2, 1, 2, 1, 1, "PLANNED", None, None, ts("03-10 10:51")),
        (3, 1, 3, 2, 2, "IN_PROGRESS", 31, None, ts("03-10 12:00")),
        (4, 2, 1, 2, None, "PLANNED", None, None, None),
        (5, 3, 1, 1, 1, "DONE", 15, None, None),
        (6, 4, 1, 2, 2, "PLANNED", 45, None, ts("03-09 12:00")),
    ],
    "operation_logs": [
        (1, 1, 1, 1, ts("03-02 09:00"), ts("03-02 09:20:30"), "DONE", None),
        (2, 3, 1, None, ts("03-10 11:00"), None, "IN_PROGRESS", None),
        (3, 5, None, 2, ts("03-03 09:00"), ts("03-03 09:10"), "IN_PROGRESS", None),
    ],
    "order_status_history": [(1, "NEW", ts("03-01 09:00"), None, None),
                             (1, "IN_PROGRESS", ts("03-02 09:00"), 1, "go")],
    "api_requests": [],
}


def frame(spark, name, rows=None):
    return spark.createDataFrame(ROWS[name] if rows is None else rows, SCHEMAS[name])


def shop(spark, **overrides):
    """The fixture as a table bundle; `overrides` replace tables by rows."""
    frames = {name: frame(spark, name, overrides.get(name)) for name in ROWS}
    return from_frames(spark, **frames)


def request(seq, route, body=None, order_id=None, user_id=None, actor_id=None, at=None):
    """One request-log row (made up for the tests)."""
    received = at or dt.datetime(2025, 3, 11, 8, 0) + dt.timedelta(minutes=seq)
    return (seq, received, route, actor_id, order_id, user_id, body)
