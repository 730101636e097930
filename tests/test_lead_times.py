"""Lead times and machine slowdowns against plain Python versions, on made-up rows."""

import datetime as dt
import random
import statistics

import pytest

from ordermill.operators.lead_times import machine_slowdowns, order_time_breakdown

from tests.shop_fixture import shop, ts

START = ts("03-01 00:00")


def _minute(n):
    return None if n is None else START + dt.timedelta(minutes=n)


def test_time_breakdown(spark):
    rng = random.Random(1)
    orders = [(i, None, None, None, None, "", None, "NEW", None, None, _minute(rng.choice([0, 100, 300, None])), None) for i in range(60)]
    history = [(rng.randrange(70), rng.choice(["DONE", "DONE", "done"]), _minute(rng.choice([100, 900, 2000, None])), None, None) for _ in range(90)]
    lines = [(i, i % 65, None, None, 1, None) for i in range(100)]
    steps = [(i, rng.randrange(110), 1, None, None, None, None, None, None) for i in range(200)]
    logs = []
    for i in range(400):
        begin = rng.randrange(-200, 2200)
        logs.append((i, rng.randrange(210), None, None, _minute(begin), _minute(rng.choice([None, begin - 5, begin + 1, begin + 90, begin + 400])), None, None))
    got = order_time_breakdown(shop(spark, shop_orders=orders, order_status_history=history, order_items=lines, route_steps=steps, operation_logs=logs))

    def at(moment):
        return int((moment - START).total_seconds() // 60)

    order_of_line, line_of_step, want = {r[0]: r[1] for r in lines}, {r[0]: r[1] for r in steps}, {}
    for number, *_, created, _ in orders:
        ends = [r[2] for r in history if r[:2] == (number, "DONE") and r[2]]
        if created and ends and min(ends) > created:
            busy, first, last = set(), at(created), at(min(ends))
            for _, step, _, _, begin, end, *_ in logs:
                if end and order_of_line.get(line_of_step.get(step)) == number:
                    busy |= set(range(max(at(begin), first), min(at(end), last)))
            queue = min(busy, default=last) - first
            want[number] = tuple(m / 60 for m in (last - first, queue, len(busy), last - first - queue - len(busy)))
    found = {r.order_id: tuple(r)[3:] for r in got.collect()}
    assert found.keys() == want.keys() and len(want) > 10
    assert all(found[i] == pytest.approx(want[i]) for i in want)


def test_slowdowns(spark):
    rng, logs = random.Random(2), []
    steps = [(i, 1, 1, None, None, None, minutes, None, None) for i, minutes in enumerate([10, 30, 60, 0, None])]
    for machine, n in ((1, 400), (2, 150), (3, 39), (4, 60), (None, 50), (5, 45)):
        for place in range(n):
            step = rng.choice([0, 1, 2, 2, 3, 4, 9]) if machine in (1, 2) else 2
            slow = 1.0 if machine == 4 else rng.uniform(0.8, 1.2) + (0.7 if place > 0.6 * n else 0)
            begin = START + dt.timedelta(hours=place // 2)  # two records start together
            end = begin + dt.timedelta(minutes=round(slow * ([10, 30, 60][step] if step < 3 else 5), 3))
            logs.append((len(logs), step, machine, None, begin, rng.choice([end] * 9 + [None, begin]) if machine != 5 else end, None, None))
    rng.shuffle(logs)
    want = {}
    for machine in (1, 2, 3, 4, 5):
        own = sorted((r[4], r[0], (r[5] - r[4]).total_seconds() / 60 / steps[r[1]][6]) for r in logs if r[2] == machine and r[1] < 3 and r[5] and r[5] > r[4])
        ratios, n = [r[2] for r in own], len(own)
        if len(set(ratios)) > 1:
            s = statistics.pstdev(ratios)
            splits = []
            for k in range(20, n - 19):
                a, b = statistics.fmean(ratios[:k]), statistics.fmean(ratios[k:])
                splits.append(((b - a) / s * (k * (n - k) / n) ** 0.5, -k, own[k][0], a, b))
            if splits and max(splits)[0] > 0:
                score, _, moment, a, b = max(splits)
                want[machine] = (moment, a, b, score)
    found = {r.equipment_id: tuple(r)[1:] for r in machine_slowdowns(shop(spark, route_steps=steps, operation_logs=logs)).collect()}
    assert found.keys() == want.keys() == {1, 2, 5}
    for machine, row in want.items():
        assert found[machine][0] == row[0] and found[machine][1:] == pytest.approx(row[1:])


def test_slowdown_of_repeated_and_incomplete_records(spark):
    def record(place, minutes, machine=1, step=1):
        begin = START + dt.timedelta(days=place)  # over several months
        return place, step, machine, None, begin, None if minutes is None else begin + dt.timedelta(minutes=minutes), None, None

    logs = 2 * [record(place, 10 if place < 40 else 20) for place in range(80)]
    logs += [record(100, 99, machine=None), record(101, None), record(102, 99, step=None), record(103, 99, step=7), (104, 1, 1, None, None, None, None, None)]
    steps = [(1, 1, 1, None, None, None, 10, None, None), (2, 1, 2, None, None, None, None, None, None)]
    found = machine_slowdowns(shop(spark, route_steps=steps, operation_logs=logs))
    assert [tuple(r) for r in found.collect()] == [(1, START + dt.timedelta(days=40), 1.0, 2.0, pytest.approx(2 * 40**0.5))]
    # The records meet their steps once, before they are put in order.
    assert "planned_minutes" not in found._jdf.queryExecution().toString()
    assert machine_slowdowns(shop(spark, operation_logs=[])).collect() == []
