"""Deletions soon after a status change, against a plain search. All requests are made up."""

import datetime as dt
import json
import random

from ordermill.streaming.common import read_stream, run
from ordermill.streaming.deletions import deletion_alerts, start_deletion_watch

from tests.shop_fixture import frame, request, ts
from tests.test_streams import staged_source

BODIES = {json.dumps({"status": "DONE"}): "DONE", json.dumps({"status": "new"}): "new", "{}": None, "[1]": None}


def test_late_files_and_restart(spark, scratch):
    rng, log = random.Random(4), []
    for seq in range(900):
        deletes = rng.random() < 0.2
        number = rng.choice([1, 1, *range(2, 150), None])
        at = ts("03-01 00:00") + dt.timedelta(hours=seq * 4 + rng.randint(-6, 6))
        route = "DELETE /orders/:id" if deletes else "PATCH /orders/:id/status"
        log.append(request(seq, route, None if deletes else rng.choice(list(BODIES)), order_id=number, actor_id=rng.choice([None, 1, 2]), at=at))
    orders = frame(spark, "shop_orders", [(i, None, None, None, None, "", None, "NEW", None, None, None, None) for i in range(1, 120)])

    want = []
    for number in range(1, 120):
        own = [r for r in log if r[4] == number]
        gone = next((r for r in own if r[2].startswith("DELETE")), None)
        before = [r for r in own if gone and r[0] < gone[0] and BODIES.get(r[6])]
        if before and gone[1] - before[-1][1] <= dt.timedelta(days=30):
            last = before[-1]
            want.append((number, gone[0], gone[1], gone[3], last[0], last[1], last[3], BODIES[last[6]]))

    src, deliver = staged_source(spark, scratch, frame(spark, "api_requests", log), 4)
    assert deletion_alerts(spark, orders, f"{scratch}/out").count() == 0
    for parts in ((0, 1), (2, 3)):
        for part in parts:
            deliver(part)
        run(start_deletion_watch(read_stream(spark, src, "api_requests", 1), f"{scratch}/out", f"{scratch}/ckpt"), 120)
    assert len(want) > 10
    assert sorted(map(repr, map(tuple, deletion_alerts(spark, orders, f"{scratch}/out").collect()))) == sorted(map(repr, want))
