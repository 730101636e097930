"""Bursts of order forms from one phone, against a plain search. All requests are made up."""

import datetime as dt
import json
import random
import re

from ordermill.streaming.bursts import request_bursts_now, start_request_bursts
from ordermill.streaming.common import read_stream, run

from tests.shop_fixture import frame, request, ts
from tests.test_streams import staged_source


def _requests(rng):
    phones = ["8 (900) 123-45-67", "+7 900 1234567", "12-345", "1234", None, 5551234, "", "555 1234"]
    for seq in range(1200):
        # Half of all requests come from one phone, many of them around midnight.
        phone = phones[0] if seq % 2 else rng.choice(phones)
        minutes = rng.choice([rng.randrange(6000), 1440 * rng.randint(1, 3) + rng.randint(-30, 30)])
        at = ts("03-01 00:00") + dt.timedelta(minutes=minutes, microseconds=rng.choice([0, 0, 1]))
        body = rng.choice([json.dumps({"tel": phone}), json.dumps({"tel": phone}), "[1]"]) if seq % 50 else None
        yield request(seq, rng.choice(["POST /send", "POST /send", "DELETE /orders/:id"]), body, at=at)


def _bursts(requests):
    calls = {}
    for _, at, route, *_, body in requests:
        sent = json.loads(body) if body else None
        digits = re.sub("[^0-9]", "", str(sent.get("tel") or "")) if isinstance(sent, dict) else ""
        digits = "7" + digits[1:] if len(digits) == 11 and digits[0] == "8" else digits
        if route == "POST /send" and len(digits) >= 5:
            calls.setdefault(digits, []).append(at)
    for phone, times in calls.items():
        run_ = []
        for at in [*sorted(times), None]:
            if run_ and (at is None or at - run_[-1] > dt.timedelta(minutes=10)):
                if len(run_) > 1:
                    yield phone, run_[0], run_[-1], len(run_)
                run_ = []
            run_.append(at)


def test_late_files_and_restart(spark, scratch):
    log = list(_requests(random.Random(2)))
    src, deliver = staged_source(spark, scratch, frame(spark, "api_requests", log), 4)
    for parts in ((0, 1), (2, 3)):
        for part in parts:
            deliver(part)
        run(start_request_bursts(read_stream(spark, src, "api_requests", 1), f"{scratch}/out", f"{scratch}/ckpt"), 120)
    assert sorted(map(tuple, request_bursts_now(spark, f"{scratch}/out").collect())) == sorted(_bursts(log))
