"""The order status at the start of work, against a plain search through the history."""

import datetime as dt
import random

from pyspark.sql import functions as F

from ordermill.functions.asof import as_of_join
from ordermill.operators.history import log_order_status

from tests.shop_fixture import shop, ts


def _plain(logs, steps, lines, history):
    order_of_line = {i: o for i, o, *_ in lines}
    order_of_step = {s[0]: order_of_line.get(s[1]) for s in steps}
    for log, step, _, _, started, *_ in logs:
        order = order_of_step.get(step)
        times = [h[2] for h in history if h[0] == order and started is not None and h[2] <= started]
        since = max(times, default=None)
        found = sorted({h[1] for h in history if h[0] == order and h[2] == since})
        yield log, order, started, found[0] if len(found) == 1 else None, since, len(found) > 1


def test_matches_plain_search(spark):
    rng = random.Random(11)
    moment = lambda: ts("03-01 00:00") + dt.timedelta(minutes=rng.randrange(200))
    lines = [(i, rng.choice([1, 1, 1, 2, 3, 4]), 1, None, 1, None) for i in range(30)]
    steps = [(i, rng.randrange(33), 1, 1, None, "DONE", None, None, None) for i in range(100)]
    history = [(rng.choice([1, 1, 1, 2, 3, 99]), rng.choice(["NEW", "DONE", "done"]), moment(), None, None) for _ in range(150)]
    history += history[:40]  # repeated rows
    logs = [(i, rng.randrange(103), None, None, rng.choice([None, *[moment()] * 9]), None, None, None) for i in range(2500)]
    t = shop(spark, order_items=lines, route_steps=steps, order_status_history=history, operation_logs=logs)
    got = sorted(map(tuple, log_order_status(t).collect()), key=lambda r: r[0])
    ambiguous = [r[-1] for r in got]
    assert got == list(_plain(logs, steps, lines, history)) and any(ambiguous)


def test_large_key_lies_in_many_tasks(spark):
    rows = spark.range(20_000).selectExpr("id", "1L as k", "id div 7 as at")
    changes = spark.range(0, 20_000, 50).selectExpr("1L as k", "id div 7 as since", "id as value").dropDuplicates(["since"])
    found = as_of_join(rows, changes, "k", "at", "since", "latest", partitions=16)
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        largest = found.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    finally:
        spark.conf.set(setting, "true")
    assert largest < 10_000
    since = sorted(r.since for r in changes.collect())
    for r in found.where("id % 997 = 0").collect():
        assert r.latest.since == max(s for s in since if s <= r["at"])
    assert found.count() == 20_000


def test_empty_tables(spark):
    assert log_order_status(shop(spark, operation_logs=[])).collect() == []
    got = log_order_status(shop(spark, order_status_history=[])).collect()
    assert len(got) == 3 and all(r.order_status is None and r.ambiguous is False for r in got)


def test_missing_and_repeated_values_in_narrow_rows(spark):
    rng = random.Random(12)
    rows = 2 * [(i, rng.choice([None, 1, 1, 1, 2, 3]), rng.choice([None, rng.randrange(60)])) for i in range(400)]
    held = {(k, since): f"{k} {since}" for k in (None, 1, 2, 4) for since in (None, *range(5, 60, 9))}
    changes = spark.createDataFrame([(*at, value) for at, value in held.items()], "k long, since long, value string")
    found = as_of_join(spark.createDataFrame(rows, "id long, k long, at long"), changes, "k", "at", "since", "latest", partitions=7)

    def expected(k, at):
        times = [s for key, s in held if None not in (k, at, s) and key == k and s <= at]
        return (max(times), held[k, max(times)]) if times else None

    got = [(r.id, r.k, r["at"], r.latest and tuple(r.latest)) for r in found.collect()]
    assert sorted(got, key=repr) == sorted(((i, k, at, expected(k, at)) for i, k, at in rows), key=repr)
    # What is put in order holds each key and time once.
    leaf = found._jdf.queryExecution().optimizedPlan().collectLeaves().apply(0).output()
    assert {leaf.apply(i).name() for i in range(leaf.size())} <= {"id", "k", "at", "latest", "_part"}
