"""The production reports on the hand-made shop, rows in order."""

import itertools

import pytest
from pyspark.sql import functions as F

from ordermill.operators import dashboard as D
from ordermill.operators import reports as R

from tests.shop_fixture import AS_OF, ROWS, d, shop, ts


def ids(df, col="id"):
    return [r[col] for r in df.collect()]


def test_order_list_drops_orders_without_customer(spark):
    assert ids(R.order_list(shop(spark))) == [1, 2, 3, 4, 6]


def test_left_joins_keep_missing_lookups(spark):
    t = shop(spark)
    contents = R.order_contents(t).collect()
    assert [(r.order_id, r.product, r.material) for r in contents] == [
        (1, "Shaft", "Steel"), (1, "Shaft", None), (2, "Flange", "Steel"), (4, "Flange", "Steel")]
    route = R.production_route(t).collect()
    assert len(route) == 6 and route[3].workshop is None
    assert len(R.operation_history(t).collect()) == 3


def test_open_steps_running_first(spark):
    assert ids(R.open_steps(shop(spark)), "route_step_id") == [3, 4, 2, 6]


def test_status_history_keeps_unknown_author(spark):
    rows = R.status_history(shop(spark)).collect()
    assert [r.changed_by for r in rows] == [None, "Ann"]


def test_overdue_orders_and_priority(spark):
    t = shop(spark)
    late = R.overdue_orders(t, AS_OF).collect()
    assert [(r.id, r.days_overdue) for r in late] == [(1, 5), (2, 5)]
    by_prio = R.overdue_orders_by_priority(t, AS_OF).collect()
    assert [(r.id, r.priority) for r in by_prio] == [(2, 1), (1, 2)]


def test_equipment_load_idle_machine_counts_one(spark):
    rows = [tuple(r) for r in R.equipment_load(shop(spark)).collect()]
    assert rows == [(1, "Lathe", "Turning", 1, 2), (2, "Spare", None, 0, 1)]


def test_operation_durations_ignore_log_status(spark):
    assert [tuple(r) for r in R.operation_durations(shop(spark)).collect()] == [("Turn", 15.25, 2)]


def test_workshop_summary_null_group_last(spark):
    rows = [tuple(r) for r in R.workshop_summary(shop(spark)).collect()]
    assert rows == [("Milling", 1, 1, 0), ("Turning", 1, 0, 2), (None, 1, 0, 0)]


def test_top_products_merge_namesakes(spark):
    rows = [tuple(r) for r in R.top_products(shop(spark)).collect()]
    assert rows == [("Shaft", 15, 1), ("Flange", 3, 2)]


def test_overdue_steps_rounding(spark):
    rows = R.overdue_steps(shop(spark), AS_OF).collect()
    assert [(r.order_id, r.hours_overdue) for r in rows] == [(4, 24.0), (1, 1.2)]
    assert rows[0].checked_at == ts("03-10 12:00")


def test_wip_cost_by_order(spark):
    rows = [tuple(r) for r in R.wip_cost_by_order(shop(spark)).collect()]
    assert rows == [(2, None, None, 1500, None), (1, 61, 1.02, 1500, 1525)]


def test_wip_cost_by_workshop_drops_zero_group(spark):
    rows = [tuple(r) for r in R.wip_cost_by_workshop(shop(spark)).collect()]
    assert rows == [("Milling", 76, 1.27, 1500, 1900), ("Turning", 30, 0.5, 1500, 750)]


def test_order_stats_summary_and_refresh(spark, scratch):
    t = shop(spark)
    path = f"{scratch}/summary"
    D.refresh_order_stats(t.shop_orders, path)
    rows = [tuple(r) for r in D.order_stats(spark, path).collect()]
    assert rows == [
        (d("03-01"), "IN_PROGRESS", 1), (d("03-01"), "PLANNED", 1), (d("03-02"), "DONE", 1),
        (d("03-04"), "CANCELED", 1), (d("03-04"), "NEW", 2)]
    # A second refresh replaces what readers see.
    D.refresh_order_stats(t.shop_orders.where("id <> 3"), path)
    assert sum(r.orders_count for r in D.order_stats(spark, path).collect()) == 5


def test_rounding_half_away_from_zero_for_negative_minutes(spark):
    t = shop(spark, route_steps=[(1, 1, 1, 1, 1, "PLANNED", -61, None, None)])
    rows = [tuple(r) for r in R.wip_cost_by_order(t).collect()]
    assert rows == [(1, -61, -1.02, 1500, -1525)]


def test_empty_tables_give_no_report_rows(spark):
    t = shop(spark, shop_orders=[], order_items=[], route_steps=[], operation_logs=[])
    for df in (R.order_list(t), R.production_route(t), R.wip_cost_by_order(t), R.overdue_steps(t, AS_OF)):
        assert df.count() == 0


@pytest.mark.parametrize("broadcast", [True, False])
def test_route_reports_with_repeated_and_missing_directory_rows(spark, broadcast):
    """A repeated id gives one row per name; the order holds whether names are broadcast or not."""
    rows = {
        "catalog": [(1, "product", "Shaft"), (1, "product", "Axle"), (2, "product", None)],
        "operations": [(1, "Turn", 30), (2, "Mill", 5), (2, "Cut", 5)], "workshops": [(1, "Hall"), (1, "Yard")],
        "equipment": [(1, "Lathe", 1), (1, "Drill", 1)], "users": [],
        "order_items": [(i, 1 + i % 4, 1 + i % 3, None, 1, None) for i in range(20)],
        "route_steps": [(i, i % 22, i % 5, 1 + i % 3, (None, 1, 9)[i % 3], "DONE", i, None, None) for i in range(90)],
        "operation_logs": [(i, i % 95, (None, 1, 9)[i % 3], 1, None, None, "DONE", str(i)) for i in range(150)],
    }
    names = lambda table, key, at=-1: [r[at] for r in rows[table] if r[0] == key]
    orders = {r[0] for r in ROWS["shop_orders"]}
    route, history = [], []
    for step, line, number, operation, workshop, status, minutes, *_ in rows["route_steps"]:
        for order, product in [r[1:3] for r in rows["order_items"] if r[0] == line and r[1] in orders]:
            for found in itertools.product(names("catalog", product), names("operations", operation, 1), names("workshops", workshop) or [None]):
                route.append((order, line, found[0], number, *found[1:], status, minutes, None, None))
                for log, of, machine, *_, note in rows["operation_logs"]:
                    if of == step:
                        history += [(order, found[0], number, found[1], m, None, None, None, "DONE", note) for m in names("equipment", machine, 1) or [None]]
    t = shop(spark, **rows)
    if broadcast:
        t = t.override(**{name: F.broadcast(getattr(t, name)) for name in ("catalog", "operations", "workshops", "equipment", "users")})
    got_route, got_history = ([tuple(r) for r in report(t).collect()] for report in (R.production_route, R.operation_history))
    assert sorted(got_route, key=repr) == sorted(route, key=repr) and sorted(got_history, key=repr) == sorted(history, key=repr)
    assert [(r[0], r[1], r[3]) for r in got_route] == sorted((r[0], r[1], r[3]) for r in route)
    place = lambda r: (r[0], r[1] is None, r[1] or "", r[2], int(r[-1]))
    assert [place(r) for r in got_history] == sorted(map(place, history))
