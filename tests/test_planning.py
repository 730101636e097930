"""Planning, history and integrity reports on small made-up rows worked out by hand."""

from ordermill.operators import history as H
from ordermill.operators import planning as P
from ordermill.operators import shopfloor as SF

from tests.shop_fixture import AS_OF, ROWS, d, frame, shop, ts


def rows(df, key=0):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: (r[key] is not None, r[key]))


def order(number, services, status):
    row = list(ROWS["shop_orders"][0])
    row[0], row[5], row[7] = number, services, status
    return tuple(row)


def test_current_step_prefers_the_running_one(spark):
    assert rows(P.order_current_step(shop(spark))) == [
        (1, 3, 1, "Shaft", 3, "Mill", "Milling", "IN_PROGRESS"),
        (4, 6, 4, "Flange", 1, "Mill", "Milling", "PLANNED"),
    ]


def test_route_progress(spark):
    assert rows(P.order_route_progress(shop(spark))) == [
        (1, "IN_PROGRESS", 4, 1, 1, 2, 0.25), (2, "PLANNED", 1, 1, 0, 0, 1.0), (4, "CANCELED", 1, 0, 0, 1, 0.0),
    ]


def test_customer_summary_keeps_customers_without_orders(spark):
    t = shop(spark, customers=[*ROWS["customers"], (3, None)])
    assert rows(P.customer_order_summary(t, AS_OF)) == [
        (1, "Acme", 3, 2, 1, ts("03-01 09:00"), ts("03-04 10:00")),
        (2, "Борис", 2, 1, 1, ts("03-01 23:30"), ts("03-04 08:00")),
        (3, None, 0, 0, 0, None, None),
    ]


def test_services_split_on_comma_and_space_only(spark):
    orders = frame(spark, "shop_orders", [
        order(1, "A, B, A", "NEW"), order(2, "A, ", "DONE"), order(3, "A,B", None), order(4, None, "NEW"), order(5, "", "NEW"),
    ])
    assert rows(P.orders_by_service(orders)) == [("A", 2, 1), ("A,B", 1, 0), ("B", 1, 1)]


def test_daily_planned_minutes(spark):
    late = ts("03-02 23:59")
    t = shop(spark, route_steps=[
        (1, 1, 1, 1, 1, "PLANNED", 20, late, None),
        (2, 1, 2, 1, 1, "IN_PROGRESS", None, ts("03-02 08:00"), None),  # the operation's 30 minutes
        (3, 99, 1, 2, None, "PLANNED", None, late, None),               # no workshop, no minutes known
        (4, 1, 1, 1, 1, "DONE", 5, late, None),
        (5, 1, 1, 77, 1, "PLANNED", 5, late, None),
        (6, 1, 1, 1, 1, "PLANNED", 5, None, None),
        (7, 1, 1, 1, 1, None, 5, late, None),
    ])
    assert rows(P.workshop_daily_planned_minutes(t)) == [(None, d("03-02"), 1, 0), ("Turning", d("03-02"), 2, 50)]


def test_overdue_steps_by_workshop(spark):
    assert rows(P.overdue_steps_by_workshop(shop(spark), AS_OF)) == [
        ("Milling", 1, 24.0, ts("03-09 12:00")), ("Turning", 1, 1.2, ts("03-10 10:51")),
    ]


def test_integrity_report_counts_orphans(spark):
    t = shop(spark, order_items=[*ROWS["order_items"], (5, 99, 98, None, 1, None), (6, 99, 1, None, 1, None)])
    found = {r.reference: (r.child_rows, r.orphan_rows) for r in P.referential_integrity_report(t).collect()}
    assert found == {
        "order_items.order_id": (6, 2), "order_items.product_id": (6, 1), "order_items.material_id": (3, 0),
        "route_steps.order_item_id": (6, 0), "route_steps.operation_id": (6, 0), "route_steps.workshop_id": (5, 0),
        "operation_logs.route_step_id": (3, 0), "operation_logs.equipment_id": (2, 0),
        "operation_logs.operator_id": (2, 0), "equipment.workshop_id": (1, 0), "shop_orders.customer_id": (5, 0),
        "order_status_history.order_id": (2, 0), "order_status_history.changed_by": (1, 0),
    }


def test_lead_time_ends_at_the_first_done(spark):
    history = frame(spark, "order_status_history", [
        (1, "DONE", ts("03-03 09:00"), None, None), (1, "DONE", ts("03-02 21:00"), None, None),
        (2, "done", ts("03-03 09:00"), None, None), (3, "DONE", ts("03-01 12:00"), None, None),
        (99, "DONE", ts("03-03 09:00"), None, None),
    ])
    assert rows(H.order_lead_times(frame(spark, "shop_orders"), history)) == [
        (1, ts("03-01 09:00"), ts("03-02 21:00"), 36.0), (3, ts("03-02 00:00"), ts("03-01 12:00"), -12.0),
    ]


def test_delivery_promises(spark):
    history = frame(spark, "order_status_history", [
        (1, "DONE", ts("03-07 00:00"), None, None), (3, "DONE", ts("03-03 23:59"), None, None),
        (3, "DONE", ts("03-09 00:00"), None, None), (5, "DONE", ts("03-04 00:00"), None, None),
    ])
    found = H.delivery_promise_accuracy(frame(spark, "shop_orders"), frame(spark, "customers"), history)
    assert rows(found) == [(1, "Acme", 2, 1, 2, 0.5)]


def test_rework_rate(spark):
    logs = frame(spark, "operation_logs", [
        (number, step, None, None, None, None, status, None)
        for number, (step, status) in enumerate([(1, "REWORK"), (1, "DONE"), (5, None), (3, "REWORK"), (99, "REWORK")])
    ])
    found = SF.rework_rate_by_operation(logs, frame(spark, "route_steps"), frame(spark, "operations"))
    assert rows(found) == [("Mill", 1, 1, 1.0), ("Turn", 3, 1, 1 / 3)]
