"""Parsing, validation and normalisation of order-form bodies.

All bodies are invented for the tests, including broken and odd ones.
"""

import datetime as dt

from ordermill.operators import intake as I

from tests.replay_model import ORDER_FORM
from tests.shop_fixture import request

BODIES = {
    1: '{"name": "Анна", "tel": "89001234567", "email": "a@b.ru", "services": ["a", null, "b"], "message": "hi"}',
    2: '{"name": " ", "tel": "12345", "services": ["x"]}',
    3: '{"name": "\\u0410\\u043d", "tel": 89001234567, "services": "single", "extra": 1}',
    4: '{"name": 0, "tel": "", "email": false, "services": 0, "message": ""}',
    5: '{broken',
    6: '[1, 2]',
    7: None,
    8: '{"name": "Bo", "tel": "123 4", "email": "not an email", "services": []}',
    9: '{"name": "\\tX\\u00a0", "tel": "12345", "services": ["a"]}',
    10: '{"name": "😀", "tel": "  12345 ", "email": "", "services": ["a"]}',
    11: '{"name": "Bo", "tel": "12345", "email": "UP@EXAMPLE.COM", "services": null}',
    12: '  {"name": true, "tel": 1.5, "services": [1, true]}',
    13: '{"name": "first", "tel": "12345", "name": "Last", "services": ["a"]}',
}


def requests_df(spark):
    from ordermill.sources.schemas import SCHEMAS

    rows = [request(seq, ORDER_FORM, body) for seq, body in BODIES.items()]
    rows.append(request(99, "POST /users", '{"username": "x"}'))
    return I.order_form_requests(spark.createDataFrame(rows, SCHEMAS["api_requests"]))


def by_seq(df):
    return {r.seq: r for r in df.collect()}


def test_parse(spark):
    p = by_seq(I.parse_order_requests(requests_df(spark)))
    assert len(p) == 13
    assert (p[13].name, p[13].malformed) == ("Last", False)
    assert (p[1].name, p[1].services, p[1].message, p[1].malformed) == ("Анна", ["a", None, "b"], "hi", False)
    assert p[2].name == " "
    assert (p[3].name, p[3].tel, p[3].services) == ("Ан", "89001234567", ["single"])
    assert (p[4].name, p[4].tel, p[4].email, p[4].services, p[4].message) == (None, "", None, None, "")
    assert all(p[s].malformed and p[s].name is None for s in (5, 6, 7))
    assert p[8].services == []
    assert (p[12].name, p[12].tel, p[12].services) == ("true", "1.5", ["1", "true"])
    assert isinstance(p[1].received_at, dt.datetime)


def test_lenient_and_strict_outcomes(spark):
    req = requests_df(spark)
    lenient = {s: r.outcome for s, r in by_seq(I.validate_order_requests(req)).items()}
    assert lenient == {1: "ok", 2: "ok", 3: "ok", 4: "missing_field", 5: "malformed", 6: "malformed",
                       7: "malformed", 8: "ok", 9: "ok", 10: "ok", 11: "ok", 12: "ok", 13: "ok"}
    strict = {s: r.outcome for s, r in by_seq(I.validate_order_forms(req)).items()}
    assert strict == {1: "ok", 2: "bad_name", 3: "ok", 4: "bad_name", 5: "malformed", 6: "malformed",
                      7: "malformed", 8: "bad_email", 9: "bad_name", 10: "ok", 11: "no_service",
                      12: "bad_tel", 13: "ok"}


def test_normalize(spark):
    n = by_seq(I.normalize_order_requests(requests_df(spark)))
    assert set(n) == {1, 2, 3, 4, 8, 9, 10, 11, 12, 13}
    assert (n[1].services, n[1].customer_email, n[1].message) == ("a, , b", "a@b.ru", "hi")
    assert (n[3].services, n[3].customer_phone) == ("single", "89001234567")
    assert (n[4].customer_name, n[4].customer_phone, n[4].customer_email, n[4].services, n[4].message) == \
        ("0", "", None, "", None)
    assert n[8].services == "" and n[12].services == "1, true"


def test_line_break_after_address_is_rejected(spark):
    from ordermill.sources.schemas import ROUTE_ORDER_FORM

    body = '{"name": "Anna", "tel": "12345", "email": "a@b.ru%s", "services": ["x"]}'  # made up
    rows = [(1, None, ROUTE_ORDER_FORM, body % ""), (2, None, ROUTE_ORDER_FORM, body % "\\n")]
    requests = spark.createDataFrame(rows, "seq long, received_at timestamp_ntz, route string, body string")
    assert {s: r.outcome for s, r in by_seq(I.validate_order_forms(requests)).items()} == {1: "ok", 2: "bad_email"}


def test_trailing_content_is_malformed(spark):
    from ordermill.sources.schemas import SCHEMAS

    bodies = {
        1: '{"a": 1} x', 2: '{"a": 1}}', 3: '{}{}', 4: '{"a": 1}/*c*/', 5: '{"a": 1}, {"b": 2}',
        6: '{"name": "}{", "tel": "\\"}]", "x": "\\\\"}  \n', 7: '{"a": {"b": [1, {"c": "]"}]}}\t',
        8: '{"a": NaN}', 9: '{"a": "x"}]',
        10: '{"name": "' + "long text \\n " * 20000 + '", "tel": "12345"}',
        11: '{"a": [[[[[1]]]], {"b": {"c": {"d": [{}]}}}]}', 12: '{"a": [[[[[1]]]]]} {"b": 1}',
        13: '{"a": [[[[[1]]]]]}]',
    }
    rows = [request(seq, ORDER_FORM, body) for seq, body in bodies.items()]
    df = spark.createDataFrame(rows, SCHEMAS["api_requests"])
    got = {r.seq: r.malformed for r in I.parse_order_requests(df).collect()}
    assert got == {1: True, 2: True, 3: True, 4: True, 5: True, 6: False, 7: False, 8: True, 9: True, 10: False, 11: False, 12: True, 13: True}


def test_duplicates_and_route_summary(spark):
    from ordermill.sources.schemas import SCHEMAS

    t0 = dt.datetime(2025, 1, 1)
    rows = [
        request(1, ORDER_FORM, '{"a": 1}', at=t0),
        request(2, ORDER_FORM, '{"a": 1}', at=t0 + dt.timedelta(seconds=90.9)),
        request(3, ORDER_FORM, '{"a":1}', at=t0),
        request(5, ORDER_FORM, '{"a": 1}', at=t0 + dt.timedelta(seconds=30.5)),
        request(6, ORDER_FORM, None, at=t0), request(7, ORDER_FORM, None, at=t0),
        request(8, ORDER_FORM, '{broken', at=t0), request(9, ORDER_FORM, '{broken', at=t0),
    ]
    df = spark.createDataFrame(rows, SCHEMAS["api_requests"])
    dups = {r.seq: tuple(r)[1:] for r in I.duplicate_order_requests(df).collect()}
    assert dups == {2: (1, 1, 90), 5: (1, 2, -60), 9: (8, 8, 0)}
    summary = I.request_route_summary(df).first()
    assert (summary.requests, summary.malformed, summary.no_body) == (8, 2, 2)


def test_duplicates_exact_when_digests_collide(spark):
    """A deliberately weak digest (the body length) makes different bodies collide;
    the result must still equal a brute-force scan."""
    import random

    from pyspark.sql import functions as F

    from ordermill.sources.schemas import SCHEMAS

    rnd = random.Random(3)
    t0 = dt.datetime(2025, 1, 1)
    bodies = ['{"a": 1}', '{"b": 2}', '{"a":11}', '{"x": "yy"}', '{"c": 3}']
    rows = [request(seq, ORDER_FORM, rnd.choice(bodies), at=t0 + dt.timedelta(seconds=rnd.randrange(10**5)))
            for seq in rnd.sample(range(1, 1000), 150)]
    df = spark.createDataFrame(rows, SCHEMAS["api_requests"])
    expect = {}
    for r in sorted(rows):
        earlier = [e for e in sorted(rows) if e[6] == r[6] and e[0] < r[0]]
        if earlier:
            gap = int((r[1] - earlier[-1][1]).total_seconds())
            expect[r[0]] = (earlier[0][0], earlier[-1][0], gap)
    for digest in (I.body_digest, lambda b: F.length(b).cast("string")):
        got = {r.seq: tuple(r)[1:] for r in I.duplicate_order_requests(df, digest).collect()}
        assert got == expect
