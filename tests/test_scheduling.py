"""The production schedule keeps its promises on made-up and stored shops."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ordermill.functions.positions import with_running_total
from ordermill.operators.scheduling import production_schedule
from ordermill.sources.tables import load_tables

from tests.shop_fixture import ROWS, shop, ts

START = dt.datetime(2026, 7, 1)


def _expected_steps(t):
    """Steps to plan: id -> (order, line, step number, workshop, minutes)."""
    rows = {name: [r.asDict() for r in getattr(t, name).collect()] for name in ("shop_orders", "order_items", "route_steps", "operations", "equipment")}
    active = {o["id"] for o in rows["shop_orders"] if o["status"] in ("PLANNED", "IN_PROGRESS")}
    lines = {i["id"]: i["order_id"] for i in rows["order_items"] if i["order_id"] in active}
    usual = {o["id"]: o["default_minutes"] for o in rows["operations"]}
    steps = {}
    for s in rows["route_steps"]:
        if s["status"] not in (None, "DONE") and s["operation_id"] in usual and s["order_item_id"] in lines:
            minutes = next((m for m in (s["planned_minutes"], usual[s["operation_id"]]) if m is not None), 0)
            steps[s["id"]] = (lines[s["order_item_id"]], s["order_item_id"], s["step_no"], s["workshop_id"], max(minutes, 0))
    machines = defaultdict(set)
    for e in rows["equipment"]:
        machines[e["workshop_id"]].add(e["id"])
    machines.pop(None, None)
    return steps, machines


def _check(t):
    steps, machines = _expected_steps(t)
    found = {r.route_step_id: r for r in production_schedule(t, START).collect()}
    assert found.keys() == steps.keys()
    minute, busy, by_line, order_ends = dt.timedelta(minutes=1), defaultdict(list), defaultdict(list), defaultdict(lambda: START)
    for i, (order, line, number, workshop, minutes) in steps.items():
        r = found[i]
        assert (r.order_id, r.order_item_id, r.minutes) == (order, line, minutes)
        assert r.start_at >= START and r.finish_at == r.start_at + minutes * minute
        assert r.equipment_id in machines[workshop] if machines.get(workshop) else r.equipment_id is None
        by_line[line].append((number, r.start_at, r.finish_at))
        order_ends[order] = max(order_ends[order], r.finish_at)
        if r.equipment_id is not None:
            busy[r.equipment_id].append((r.start_at, r.finish_at))
    assert all(r.order_finish_at == order_ends[r.order_id] for r in found.values())
    for spans in busy.values():
        spans.sort()
        assert all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))
    work, longest = defaultdict(int), defaultdict(int)
    for line, rows in by_line.items():
        assert all(a[2] <= b[1] for a in rows for b in rows if a[0] < b[0])
    for order, line, number, workshop, minutes in steps.values():
        place = sorted({r[0] for r in by_line[line]}).index(number), workshop
        work[place] += minutes
        longest[place] = max(longest[place], minutes)
    lengths = defaultdict(float)
    for (wave, workshop), minutes in work.items():
        share = minutes / len(machines[workshop]) if machines.get(workshop) else 0
        lengths[wave] = max(lengths[wave], share + longest[wave, workshop])
    assert max((r.finish_at for r in found.values()), default=START) <= START + sum(lengths.values()) * minute
    return found


@pytest.mark.parametrize("seed", range(3))
def test_random_shops(spark, seed):
    rng = random.Random(seed)
    orders = [(i, None, None, None, None, "", None, rng.choice(["PLANNED", "IN_PROGRESS", "DONE", "NEW", None]), rng.choice([None, 1, 2, 3]), None, ts("03-01 09:00"), None) for i in range(60)]
    lines = [(i, rng.randrange(65), 1, None, 1, None) for i in range(150)]
    # Steps share numbers, miss their line or operation, and have no, zero or negative minutes.
    steps = [
        (i, rng.randrange(155), rng.randint(-1, 4), rng.choice([1, 1, 1, 2, 3]), rng.choice([None, 1, 1, 1, 2, 3, 9]),
         rng.choice(["PLANNED", "PLANNED", "IN_PROGRESS", "DONE", "done", None]), rng.choice([None, 0, 0, -5, 7, 30, 400]), None, None)
        for i in range(900)
    ]
    machines = [(i, f"m{i}", rng.choice([1, 1, 2, None])) for i in range(8)]
    assert _check(shop(spark, shop_orders=orders, order_items=lines, route_steps=steps, equipment=machines))


def test_stored_shop(spark, data_dir):
    assert _check(load_tables(spark, f"{data_dir}/sf0.01"))


def test_nothing_to_plan(spark):
    assert not _check(shop(spark, shop_orders=[], route_steps=ROWS["route_steps"]))


def test_running_total_of_a_large_group(spark):
    rng = random.Random(7)
    rows = [(rng.choice([1, 1, 1, 1, 2, 3]), i, rng.randint(0, 9)) for i in range(3000)]
    df = spark.createDataFrame(rows, "g long, i long, v long").repartition(5)
    got = with_running_total(df, ["g"], [df.i.desc()], "v", "total", partitions=9)
    sums, expected = defaultdict(int), {}
    for g, i, v in sorted(rows, key=lambda r: -r[1]):
        expected[i] = sums[g]
        sums[g] += v
    assert {r.i: r.total for r in got.collect()} == expected


def test_running_totals_by_ranges_and_by_given_parts(spark):
    rng = random.Random(8)
    rows = [(rng.choice([1, 1, 1, 2]), i, rng.choice([None, 1, 5])) for i in range(900)]
    df = spark.createDataFrame(rows, "g long, i long, v long").withColumn("one", F.lit(1)).repartition(5)
    expected = []
    for group in (1, 2):
        values = [(i, v or 0) for g, i, v in rows if g == group]
        expected += [(i, sum(v for _, v in values[:k]), k, sum(v for _, v in values), len(values)) for k, (i, _) in enumerate(values)]
    for part in (None, F.expr("i div 70")):
        got = with_running_total(df, ["g"], [F.col("i")], ["v", "one"], ["sum", "k"], part=part)
        assert sorted(map(tuple, got.select("i", "sum", "k", "sum_all", "k_all").collect())) == sorted(expected)
