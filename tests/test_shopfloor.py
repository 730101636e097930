"""Interval analytics on operation records, checked against brute force."""

import datetime as dt
import random

from ordermill.operators import history as H
from ordermill.operators import shopfloor as SF
from ordermill.sources.schemas import SCHEMAS

T0 = dt.datetime(2025, 1, 1)


def random_logs(seed, n=120):
    """Invented operation records on three machines, some odd."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        start = T0 + dt.timedelta(minutes=rnd.randrange(0, 3 * 24 * 60, 7))
        length = dt.timedelta(minutes=rnd.choice([0, 5, 30, 90, 600, 2000, -10]))
        fin = start + length
        if rnd.random() < 0.05:
            fin = None
        eq = rnd.choice([1, 2, 3, None])
        rows.append((i, i % 5, eq, rnd.choice([1, 2, None]), start, fin,
                     rnd.choice(["DONE", "REWORK", "IN_PROGRESS", None]), None))
    return rows


def valid(rows):
    return [r for r in rows if r[2] is not None and r[5] is not None and r[5] > r[4]]


def brute_busy(rows):
    out = {}
    for r in valid(rows):
        day = r[4].date()
        while dt.datetime.combine(day, dt.time()) < r[5]:
            ds = dt.datetime.combine(day, dt.time())
            s, e = max(r[4], ds), min(r[5], ds + dt.timedelta(days=1))
            if e > s:
                out.setdefault((r[2], day), []).append((s, e))
            day += dt.timedelta(days=1)
    result = {}
    for key, ivs in out.items():
        ivs.sort()
        total, cur_s, cur_e = dt.timedelta(0), None, None
        for s, e in ivs:
            if cur_e is None or s > cur_e:
                if cur_e is not None:
                    total += cur_e - cur_s
                cur_s, cur_e = s, e
            else:
                cur_e = max(cur_e, e)
        total += cur_e - cur_s
        result[key] = (round(total.total_seconds() / 60, 6), len(ivs))
    return result


def brute_peak(rows):
    result = {}
    for eq in {r[2] for r in valid(rows)}:
        ivs = [(r[4], r[5]) for r in valid(rows) if r[2] == eq]
        best, best_at = 0, None
        for s, _ in sorted(ivs):
            n = sum(1 for a, b in ivs if a <= s < b)
            if n > best:
                best, best_at = n, s
        result[eq] = (best, best_at)
    return result


def test_busy_minutes_match_brute_force(spark):
    for seed in range(3):
        rows = random_logs(seed)
        logs = spark.createDataFrame(rows, SCHEMAS["operation_logs"])
        got = {(r.equipment_id, r.day): (round(r.busy_minutes, 6), r.logs)
               for r in SF.equipment_daily_busy_minutes(logs).collect()}
        assert got == brute_busy(rows)
        assert all(v[0] <= 1440 for v in got.values())


def test_operator_busy_minutes_match_brute_force(spark):
    rows = random_logs(7)
    logs = spark.createDataFrame(rows, SCHEMAS["operation_logs"])
    got = {(r.operator_id, r.day): (round(r.busy_minutes, 6), r.logs) for r in SF.operator_daily_busy_minutes(logs).collect()}
    assert got == brute_busy([(*r[:2], r[3], *r[3:]) for r in rows])


def test_peak_concurrency_matches_brute_force(spark):
    for seed in range(3):
        rows = random_logs(10 + seed)
        logs = spark.createDataFrame(rows, SCHEMAS["operation_logs"])
        got = {r.equipment_id: (r.peak, r.peak_at) for r in SF.equipment_peak_concurrency(logs).collect()}
        assert got == brute_peak(rows)


def test_idle_gaps_match_brute_force(spark):
    for seed in range(2):
        rows = random_logs(20 + seed)
        logs = spark.createDataFrame(rows, SCHEMAS["operation_logs"])
        got = {(r.equipment_id, r.day): (r.runs, round(r.idle_minutes, 6), r.longest_gap_minutes)
               for r in SF.equipment_idle_gaps(logs).collect()}
        busy = brute_busy(rows)
        assert set(got) == set(busy)
        for key, (runs, idle, longest) in got.items():
            day_start = dt.datetime.combine(key[1], dt.time())
            pieces = sorted(
                (max(r[4], day_start), min(r[5], day_start + dt.timedelta(days=1)))
                for r in valid(rows) if r[2] == key[0] and r[4] < day_start + dt.timedelta(days=1) and r[5] > day_start
            )
            merged = []
            for s, e in pieces:
                if merged and s <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], e)
                else:
                    merged.append([s, e])
            gaps = [(b[0] - a[1]).total_seconds() / 60 for a, b in zip(merged, merged[1:])]
            assert runs == len(merged)
            assert idle == round(sum(gaps), 6)
            assert longest == (max(gaps) if gaps else None)


def test_hot_machine(spark):
    """One machine holds over a third of all records (invented data)."""
    rows = random_logs(42, 200)
    rows = [r if i % 5 else (r[0], r[1], 9, *r[3:]) for i, r in enumerate(rows)]
    rows += [(1000 + i, 0, 9, 1, T0 + dt.timedelta(minutes=13 * i), T0 + dt.timedelta(minutes=13 * i + 40), "DONE", None)
             for i in range(120)]
    logs = spark.createDataFrame(rows, SCHEMAS["operation_logs"])
    busy = {(r.equipment_id, r.day): (round(r.busy_minutes, 6), r.logs)
            for r in SF.equipment_daily_busy_minutes(logs).collect()}
    assert busy == brute_busy(rows)
    peak = {r.equipment_id: (r.peak, r.peak_at) for r in SF.equipment_peak_concurrency(logs).collect()}
    assert peak == brute_peak(rows)


def test_touching_intervals_do_not_overlap(spark):
    rows = [(1, 1, 5, 1, T0, T0 + dt.timedelta(hours=1), "DONE", None),
            (2, 1, 5, 1, T0 + dt.timedelta(hours=1), T0 + dt.timedelta(hours=2), "DONE", None),
            (3, 1, 5, 1, T0 + dt.timedelta(hours=23), T0 + dt.timedelta(hours=25), "DONE", None)]
    logs = spark.createDataFrame(rows, SCHEMAS["operation_logs"])
    assert [tuple(r) for r in SF.equipment_peak_concurrency(logs).collect()] == [(5, 1, T0)]
    busy = sorted(tuple(r) for r in SF.equipment_daily_busy_minutes(logs).collect())
    assert busy == [(5, T0.date(), 180.0, 3), (5, (T0 + dt.timedelta(days=1)).date(), 60.0, 1)]


def test_operator_workload_and_plan_vs_actual(spark):
    rows = random_logs(5, 60)
    logs = spark.createDataFrame(rows, SCHEMAS["operation_logs"])
    users = spark.createDataFrame([(1, "u1", "h", "One", "ADMIN", T0)], SCHEMAS["users"])
    got = {r.operator_id: r for r in SF.operator_workload(logs, users).collect()}
    for op in (1, 2):
        mine = [r for r in rows if r[3] == op]
        minutes = sum((r[5] - r[4]).total_seconds() / 60 for r in mine if r[5] is not None and r[5] > r[4])
        assert got[op].logs == len(mine)
        assert got[op].done_logs == sum(r[6] == "DONE" for r in mine)
        assert abs(got[op].worked_minutes - minutes) < 1e-6
    assert got[1].full_name == "One" and got[2].full_name is None
    steps = spark.createDataFrame([(s, 1, 1, 1, 1, "DONE", p, None, None) for s, p in ((0, 0), (1, 60), (2, None))],
                                  SCHEMAS["route_steps"])
    res = {r.route_step_id: r for r in SF.step_plan_vs_actual(steps, logs).collect()}
    assert 2 not in res and res[0].deviation_ratio is None


def test_status_history_analytics(spark):
    hist = spark.createDataFrame([
        (1, "NEW", T0, None, None), (1, "NEW", T0, None, None),
        (1, "PLANNED", T0 + dt.timedelta(hours=1), 2, "x"), (1, "DONE", T0 + dt.timedelta(hours=1), 2, None),
        (2, "NEW", T0, None, None), (2, "NEW", T0 + dt.timedelta(hours=2), None, None),
        (3, "DONE", T0 + dt.timedelta(days=5), None, None),
    ], SCHEMAS["order_status_history"])
    dedup = {(r.order_id, r.status, r.changed_at): r.copies for r in H.status_history_dedup(hist).collect()}
    assert dedup[(1, "NEW", T0)] == 2 and len(dedup) == 6
    trans = {(r.from_status, r.to_status): (r.transitions, r.orders) for r in H.status_transition_counts(hist).collect()}
    assert trans == {(None, "NEW"): (2, 2), ("NEW", "DONE"): (1, 1), ("DONE", "PLANNED"): (1, 1),
                     ("NEW", "NEW"): (1, 1), (None, "DONE"): (1, 1)}
    dwell = {r.status: tuple(r)[1:] for r in H.status_dwell_hours(hist).collect()}
    assert dwell == {"NEW": (2, 2, 3.0, 1.5, 2.0), "DONE": (1, 1, 0.0, 0.0, 0.0)}
    asof = {r.order_id: tuple(r)[1:] for r in H.order_status_as_of(hist, T0 + dt.timedelta(hours=1)).collect()}
    assert asof == {1: (None, T0 + dt.timedelta(hours=1), True), 2: ("NEW", T0, False)}
