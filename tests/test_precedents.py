"""Standard routes, similar orders, delivery quotes, customer identities and the archive,
on made-up rows against plain Python versions or results worked out by hand."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ordermill import jobs
from ordermill.operators import customers as CU
from ordermill.operators import precedents as PR
from ordermill.plans.archive import PARENTS, run_order_archive
from ordermill.sources.tables import load_tables

from tests.shop_fixture import ROWS, frame, shop, ts


def order(number, customer=None, phone=None, email=None, status="NEW", created="03-01 09:00", updated=None):
    return (number, customer, None, phone, email, "", None, status, None, None, ts(created), ts(updated))


def step(number, line, place, operation, minutes=None, status="DONE"):
    return (number, line, place, operation, None, status, minutes, None, None)


def test_standard_routes(spark):
    lines = [(1, 1, 1, None, 1, None), (2, 1, 2, None, 1, None), (3, 1, 1, None, 1, None), (4, 1, 3, None, 1, None),
             (5, 99, 3, None, 1, None), (6, 1, 1, None, 1, None), (7, 1, 77, None, 1, None), (8, 1, 1, None, 1, None)]
    steps = [step(2, 1, 2, 2, 10), step(1, 1, 1, 1), step(3, 2, 1, 1, 45), step(4, 2, 1, 2), step(5, 3, 1, 2, 5),
             step(6, 4, 1, None, 7), step(7, 5, 3, 2, 9), step(8, 6, 1, 1, 1), step(9, 6, 2, 1, 1, None), step(10, 7, 1, 1)]
    found = PR.product_standard_routes(shop(spark, order_items=lines, route_steps=steps)).collect()
    assert sorted(map(tuple, found)) == [
        ("Flange", 1, 2, 9.0, 1, 2),                                  # a tie: the newest line's route
        ("Shaft", 1, 1, 37.5, 2, 3), ("Shaft", 2, 2, 5.0, 2, 3),      # 30 and 45; 10 and 0 minutes
    ]


@pytest.mark.parametrize("few", [10, 2])
def test_similar_orders_match_all_pairs(spark, few):
    """Also where orders with three or more products are compared by single names."""
    rng = random.Random(3)
    catalog = [(i, "product", None if i == 13 else f"p{min(i, 11)}") for i in range(1, 14)]
    orders = [order(i, status=rng.choice(["NEW", "DONE", "DONE", "PLANNED", None])) for i in range(300)]
    lines = [(i, rng.randrange(320), rng.choice([1, 1, 2, *range(1, 15), None]), None, 1, None) for i in range(700)]
    t = shop(spark, catalog=catalog, shop_orders=orders, order_items=lines)
    names, contents = {i: n for i, _, n in catalog if n}, {}
    for _, number, product, *_ in lines:
        if product in names:
            contents.setdefault(number, set()).add(names[product])
    status, want = {o[0]: o[7] for o in orders}, []
    for a in contents:
        if status.get(a) == "NEW":
            near = [(len(contents[a] & contents[b]) / len(contents[a] | contents[b]), b) for b in contents if status.get(b) == "DONE"]
            want += [(a, rank, b, s) for rank, (s, b) in enumerate(sorted((n for n in near if n[0]), reverse=True)[:5], 1)]
    assert sorted(map(tuple, PR.similar_finished_orders(t, few=few).collect())) == sorted(want)


def test_quotes_on_later_orders(spark, data_dir):
    """Lateness costs nine times as much as an early date; quotes cost no more than one figure for all."""
    t = load_tables(spark, f"{data_dir}/sf0.1")
    quotes = jobs.delivery_date_quotes(spark, f"{data_dir}/sf0.1")
    done = t.order_status_history.where("status = 'DONE'").groupBy("order_id").agg(F.min("changed_at").alias("done_at"))
    hours = F.timestamp_diff("SECOND", F.col("created_at"), F.col("done_at")) / 3600
    earlier = t.shop_orders.join(done.where(F.col("done_at") < jobs.SPLIT), F.col("id") == F.col("order_id"))
    plain = earlier.agg(F.percentile(hours, 0.9)).first()[0]

    def cost(quote):
        late = hours - quote
        return F.avg(F.when(late > 0, 0.9 * late).otherwise(-0.1 * late))

    learned, single = quotes.join(done, "order_id").agg(cost(F.col("quoted_hours")), cost(F.lit(plain))).first()
    assert learned < 1.05 * single
    row = quotes.first()
    assert row.promised_on == (row.created_at + dt.timedelta(hours=row.quoted_hours)).date()


def test_quotes_without_completions(spark):
    rows = PR.delivery_date_quotes(shop(spark), "2025-03-03 00:00:00").collect()
    assert sorted(map(tuple, rows)) == [(i, ts(f"03-04 {h}:00"), None, None) for i, h in ((4, "08"), (5, "09"), (6, "10"))]


def test_customer_identities(spark):
    rows = [
        order(1, 7, "+7 (900) 123-45-67", None), order(2, None, "8 900 1234567", " A@x.ru\n"), order(3, None, "12-34", "a@X.ru"),
        order(4, None, "1234", "b@@x"), order(5, 7, None, None), order(6, 8, "55555", "@x"), order(7, 9, "5 55 55", None),
        order(8, None, "5.5.5.5.5", None), order(9), order(10, None, None, "@x"),
    ]
    found = sorted(map(tuple, CU.customer_identity_resolution(frame(spark, "shop_orders", rows)).collect()))
    assert found == [
        (1, 1, 7, 4), (2, 1, 7, 4), (3, 1, 7, 4), (4, 4, None, 1), (5, 1, 7, 4),
        (6, 6, 8, 3), (7, 6, 9, 3), (8, 6, None, 3), (9, 9, None, 1), (10, 10, None, 1),
    ]


def test_archive_keeps_every_row_once(spark, scratch):
    orders = [*ROWS["shop_orders"], order(7, status="DONE", created="03-04 00:00", updated="03-01 00:00"), order(None, status="DONE", created="03-01 00:00")]
    lines = [*ROWS["order_items"], (5, 3, 1, None, 1, None), (6, 99, 1, None, 1, None), (6, 99, 1, None, 1, None), (7, None, 1, None, 1, None)]
    steps = [*ROWS["route_steps"], step(7, 5, 1, 1), step(8, 6, 1, 1), step(9, None, 1, 1)]
    logs = [*ROWS["operation_logs"], (4, 7, None, None, None, None, None, None), (5, 8, None, None, None, None, None, None)]
    t = shop(spark, shop_orders=orders, order_items=lines, route_steps=steps, operation_logs=logs)
    found = {r[0]: tuple(r)[1:] for r in run_order_archive(t, "2025-03-04 00:00:00", f"{scratch}/a").collect()}
    assert found == {
        "shop_orders": (5, 3, 0), "order_items": (4, 1, 3), "order_status_history": (2, 0, 0),
        "route_steps": (6, 1, 2), "operation_logs": (3, 1, 1),
    }
    parts = {place: load_tables(spark, f"{scratch}/a/{place}") for place in ("live", "archive", "orphans")}
    for table in PARENTS:
        stored = [row for p in parts.values() for row in getattr(p, table).collect()]
        assert sorted(map(repr, stored)) == sorted(map(repr, getattr(t, table).collect()))
    again = run_order_archive(parts["live"], "2025-03-04 00:00:00", f"{scratch}/b").collect()
    assert all(r.archived_rows == r.orphan_rows == 0 for r in again)
