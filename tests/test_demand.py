"""Bundles, ranked message search and customer counts against plain Python versions, on made-up rows."""

import datetime as dt
import itertools
import math
import random
from collections import Counter

import pytest

from ordermill.operators.bundles import product_bundles
from ordermill.plans import customer_days as CD
from ordermill.plans import message_index as MI

from tests.shop_fixture import frame, shop, ts


def _order(number, customer=None, message=None, created=None):
    return (number, customer, None, None, None, "", message, "NEW", None, None, created, None)


def test_bundles(spark):
    rng = random.Random(5)
    catalog = [(i, "product", None if i == 9 else f"Ё{min(i, 7)}" if i % 2 else f"p{i}") for i in range(1, 10)]
    lines = [(i, rng.choice([*range(60), None]), rng.choice([1, 1, 2, 2, *range(1, 11), None]), None, 1, None) for i in range(260)]
    names, contents = {i: n for i, _, n in catalog if n}, {}
    for _, number, product, *_ in lines:
        if product in names and number is not None:
            contents.setdefault(number, set()).add(names[product])
    total, uses = len(contents), Counter()
    for held in contents.values():
        uses.update(s for k in range(1, len(held) + 1) for s in itertools.combinations(sorted(held), k))
    t = shop(spark, catalog=catalog, order_items=lines)
    for one_in, least in ((5000, 3), (10, math.ceil(total / 10))):
        want = {s: (n, n / (total * math.prod(uses[(x,)] / total for x in s))) for s, n in uses.items() if len(s) > 1 and n >= least}
        found = {tuple(r.products): (r.orders, r.lift) for r in product_bundles(t, one_in=one_in).collect()}
        assert found.keys() == want.keys() and len(want) > 5
        assert all(found[s] == (want[s][0], pytest.approx(want[s][1])) for s in want)


def test_no_bundles(spark):
    assert product_bundles(shop(spark, order_items=[])).count() == 0
    assert product_bundles(shop(spark)).count() == 0  # two orders only


def test_message_search(spark, scratch):
    rng = random.Random(6)
    said = ["Срочно!", "чертёж", "чертеж", "ВАЛ-12", "вал", "a_b", "½x", "—", "ΟΔΟΣ", "\t"]
    texts = {i: " ".join(rng.choices(said, k=rng.randrange(9))) if i % 9 else None for i in range(200)}
    texts[200] = "вал " * 30_000
    notes = [(i, rng.choice([*range(220), None]), 1, None, 1, rng.choice([None, "", "вал срочно", "вал"])) for i in range(150)]
    orders = [_order(i, message=m) for i, m in texts.items()]
    MI.store_message_index(frame(spark, "shop_orders", orders), frame(spark, "order_items", notes), scratch)

    def words(text):
        return "".join(c if c.isalnum() else " " for c in text or "").lower().split()

    held = {i: Counter(words(m)) for i, m in texts.items()}
    for _, number, *_, note in notes:
        if number in held:
            held[number].update(words(note))
    held = {i: c for i, c in held.items() if c}
    n, mean = len(held), sum(c.total() for c in held.values()) / len(held)
    for q in ("срочно чертёж вал ВАЛ", "Οδοσ 12", "absent", "", "x'y %"):
        want = {}
        for word in set(words(q)):
            holders = [i for i in held if held[i][word]]
            for i in holders:
                f, w = held[i][word], held[i].total()
                score = math.log(1 + (n - len(holders) + 0.5) / (len(holders) + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * w / mean)
                want[i] = want.get(i, 0) + score
        assert dict(map(tuple, MI.search_messages(spark, scratch, q).collect())) == pytest.approx(want)


def test_active_customers(spark, scratch):
    rng = random.Random(7)
    start = ts("01-01 00:00")
    made = [(rng.choice([None, 1, 1, rng.randrange(9000)]), start + dt.timedelta(days=rng.choice([0, 3, 6, 7, 29, 30, 364, 365, 800]), hours=rng.randrange(24))) for _ in range(30_000)]
    made += [(None, start + dt.timedelta(days=900)), (5, None)]
    CD.store_customer_days(frame(spark, "shop_orders", [_order(i, c, created=at) for i, (c, at) in enumerate(made)]), f"{scratch}/days")
    by_day = {}
    for customer, at in made:
        if at:
            by_day.setdefault(at.date(), set()).add(customer)

    def count(last, length):
        return len(set().union(*(c for day, c in by_day.items() if last - dt.timedelta(days=length) < day <= last)) - {None})

    found = {r.day: tuple(r)[1:] for r in CD.active_customers(spark, f"{scratch}/days").collect()}
    assert found.keys() == by_day.keys()
    for day, counts in found.items():
        for length, n in zip((7, 30, 365), counts):
            assert abs(n - count(day, length)) <= max(1, 0.03 * count(day, length))
    last = start.date() + dt.timedelta(days=30)
    got = CD.customers_between(spark, f"{scratch}/days", "2025-01-04", str(last)).first()[0]
    assert abs(got - count(last, 28)) <= 0.03 * count(last, 28)
    assert CD.customers_between(spark, f"{scratch}/days", "2020-01-01", "2020-02-01").first()[0] == 0
