"""Batches applied to the stored orders table, against one request at a time. All requests are made up."""

import os
import random

import pytest
from pyspark.sql import functions as F

from ordermill.operators import commands as C
from ordermill.plans.order_store import OrderStore, merge_request_log

from tests.replay_model import ODEL, ORDER_FORM, STATUS, replay
from tests.shop_fixture import frame, request, ts


def _orders(ids):
    return [(i, None, f"n{i}", None, None, "", None, "NEW", None, None, ts("03-01 09:00"), None) for i in ids]


def _log(rng, n, ids):
    forms = ['{"name": "Ann", "tel": "1"}', '{"name": "Ann"}', "[1]", None]
    changes = ['{"status": "DONE"}', '{"status": "PLANNED"}', '{"status": ""}', "{", None]
    for seq in range(1, n + 1):
        route = rng.choice([ORDER_FORM, STATUS, STATUS, STATUS, ODEL, "GET /orders"])
        body = rng.choice(forms if route == ORDER_FORM else changes)
        yield request(seq, route, body, order_id=None if route == ORDER_FORM else rng.choice(ids))


def _files(folder):
    found = [os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.startswith("part-")]
    return {f: os.stat(f).st_mtime_ns for f in found}


@pytest.mark.parametrize("batches", [1, 5])
def test_equals_one_request_at_a_time(spark, scratch, batches):
    rng = random.Random(batches)
    ids = [*range(1, 120), 5000, 5001]
    # Ids above 5002 name orders that requests create, some of them before they exist.
    log = list(_log(rng, 300, [*ids[:60], None, 4000, 5002, *range(5003, 5200, 7)]))
    orders, api = _orders(ids), frame(spark, "api_requests", log)
    store = OrderStore.create(frame(spark, "shop_orders", orders), f"{scratch}/store", 5002, bucket_ids=16)
    edges = [i * 300 // batches for i in range(batches + 1)]
    for a, b in zip(edges, edges[1:]):
        assert store.apply(api.where(F.col("seq").between(a + 1, b)), f"{a}")
    outcomes, left, _, new_ids = replay(log, {o[0]: ("NEW", None) for o in orders}, {}, 5002, 0)
    last = {}
    for seq, _, route, _, order, *_ in log:
        if outcomes[seq] == "ok" and route != ODEL:
            last[new_ids.get(seq, order)] = seq
    got = {r.id: (r.status, r.updated_at, r.last_seq) for r in store.read().collect()}
    assert got == {i: (*values, last.get(i)) for i, values in left.items()}
    assert store.read().count() == len(got)


def test_files_without_changes_stay_and_repeats_change_nothing(spark, scratch):
    store = OrderStore.create(frame(spark, "shop_orders", _orders(range(100))), f"{scratch}/store", 1000, bucket_ids=10)
    before, paths = _files(scratch), store.buckets()
    api = frame(spark, "api_requests", [
        request(1, STATUS, '{"status": "DONE"}', order_id=15), request(2, STATUS, "{}", order_id=25), request(3, ODEL, order_id=777),
    ])
    assert store.apply(api, "a")
    assert {b for b, path in store.buckets().items() if path != paths[b]} == {1}
    assert before.items() <= _files(scratch).items()
    after = _files(scratch)
    assert not store.apply(api, "a") and _files(scratch) == after
    assert OrderStore(spark, f"{scratch}/store").read().where("last_seq = 1 and status = 'DONE'").count() == 1
    # A bucket whose orders are all deleted has no folder any more.
    assert store.apply(frame(spark, "api_requests", [request(9 + i, ODEL, order_id=i) for i in range(10)]), "b")
    assert set(store.buckets()) == set(range(1, 10)) and store.read().count() == 90


def test_stop_midway(spark, scratch, monkeypatch):
    store = OrderStore.create(frame(spark, "shop_orders", _orders(range(20))), f"{scratch}/store", 1000, bucket_ids=10)
    api = frame(spark, "api_requests", [request(1, ODEL, order_id=3), request(2, ORDER_FORM, '{"name": "A", "tel": "2"}')])
    from ordermill.plans import order_store

    def stopped(df, path, **options):
        if "/versions/" in path:
            raise KeyboardInterrupt
        return write_once(df, path, **options)

    write_once = order_store.fs.write_once
    with monkeypatch.context() as patch:
        patch.setattr(order_store.fs, "write_once", stopped)
        with pytest.raises(KeyboardInterrupt):
            store.apply(api, "a")
    assert store.read().count() == 20
    assert store.apply(api, "a") and store.read().count() == 20
    assert sorted(r.id for r in store.read().where("id = 3 or id > 100").collect()) == [1002]


def test_stored_shop_equals_replay(spark, scratch, data_dir):
    from ordermill.sources.tables import load_tables

    t = load_tables(spark, f"{data_dir}/sf0.001")
    final = C.command_log_replay(C.parse_request_log(t.api_requests).checkpoint(), t.shop_orders, t.users)[1]
    merged = merge_request_log(t.shop_orders, t.api_requests, f"{scratch}/store", 3, bucket_ids=50).read().drop("last_seq")
    assert sorted(map(str, merged.collect())) == sorted(map(str, final.select(*merged.columns).collect()))


def test_no_orders_and_no_requests(spark, scratch):
    store = merge_request_log(frame(spark, "shop_orders", []), frame(spark, "api_requests", []), f"{scratch}/store", 3)
    assert store.read().collect() == []
