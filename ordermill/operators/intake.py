"""Order-form requests of the web service: parsing, validation, normalisation,
retried submissions and a per-route summary of the request log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions import json_fields as J
from ordermill.functions.exprs import js_trim, micros_between, utf16_length
from ordermill.functions.positions import with_position
from ordermill.sources.schemas import ROUTE_ORDER_FORM

# The browser's rule for a valid e-mail address (the HTML form's built-in check):
# local part of ASCII letters, digits and .!#$%&'*+/=?^_`{|}~- ; one @ ; dot-separated
# labels of at most 63 ASCII letters, digits and inner hyphens.
EMAIL_PATTERN = (
    r"^[a-zA-Z0-9.!#$%&'*+/=?^_`{|}~-]+@[a-zA-Z0-9](?:[a-zA-Z0-9-]{0,61}[a-zA-Z0-9])?"
    r"(?:\.[a-zA-Z0-9](?:[a-zA-Z0-9-]{0,61}[a-zA-Z0-9])?)*\z"
)

FORM_KEYS = ("name", "tel", "email", "services", "message")


def order_form_requests(api_requests: DataFrame) -> DataFrame:
    """Requests of the public order form."""
    return api_requests.where(F.col("route") == ROUTE_ORDER_FORM)


def parse_order_requests(requests: DataFrame) -> DataFrame:
    """The five form fields of each body as typed columns, and a `malformed` flag.

    A body that is NULL, not JSON or not a JSON object is malformed and gets NULL
    fields. A string keeps its text untouched, "" included; missing fields, null, false
    and 0 are NULL and other scalars their text; services becomes an array (a scalar gives one element).
    """
    b = J.with_body_fields(requests, FORM_KEYS)
    ok = J.is_object()
    return b.select(
        "seq", "received_at",
        *[F.when(ok, J.field_as_sent(k)).alias(k) for k in ("name", "tel", "email")],
        F.when(ok, J.services_array()).alias("services"),
        F.when(ok, J.field_as_sent("message")).alias("message"),
        (~ok).alias("malformed"),
    )


def lenient_outcome() -> Column:
    """The service's rule over body columns from `with_body_fields`: malformed, else
    missing_field without name or tel, else ok."""
    return (
        F.when(~J.is_object(), "malformed")
        .when(J.field_absent("name") | J.field_absent("tel"), "missing_field")
        .otherwise("ok")
    )


def validate_order_requests(requests: DataFrame) -> DataFrame:
    """Outcome of the service's lenient check for each order-form request."""
    b = J.with_body_fields(requests, ("name", "tel"))
    return b.select("seq", lenient_outcome().alias("outcome"))


def validate_order_forms(requests: DataFrame) -> DataFrame:
    """The first rule of the public form that each request breaks, or ok."""
    p = parse_order_requests(requests)
    name, tel, email = F.col("name"), F.col("tel"), F.col("email")

    def empty(c):
        return c.isNull() | (c == "")

    outcome = (
        F.when(F.col("malformed"), "malformed")
        .when(empty(name), "bad_name")
        .when(empty(tel), "bad_tel")
        .when(~empty(email) & ~F.regexp_like(email, F.lit(EMAIL_PATTERN)), "bad_email")
        .when(utf16_length(js_trim(name)) < 2, "bad_name")
        .when(utf16_length(js_trim(tel)) < 5, "bad_tel")
        .when(F.col("services").isNull() | (F.size("services") == 0), "no_service")
        .otherwise("ok")
    )
    return p.select("seq", outcome.alias("outcome"))


def normalized_columns() -> list:
    """Order columns a request would be stored as, over `with_body_fields` columns."""
    return [
        J.field_string("name").alias("customer_name"),
        J.field_string("tel").alias("customer_phone"),
        J.field_text("email").alias("customer_email"),
        J.services_joined().alias("services"),
        J.field_text("message").alias("message"),
    ]


def normalize_order_requests(requests: DataFrame) -> DataFrame:
    """Order columns for every request whose body is a JSON object."""
    b = J.with_body_fields(requests, FORM_KEYS)
    return b.where(J.is_object()).select("seq", *normalized_columns())


def body_digest(body: Column) -> Column:
    return F.sha2(body, 256)


def duplicate_order_requests(requests: DataFrame, digest=body_digest) -> DataFrame:
    """Retried submissions: requests whose exact body appeared at a smaller seq.

    Bodies are keyed by their SHA-256 digest, so long bodies are hashed once and only
    32-byte digests enter sort keys (a range sort samples its keys on the driver).
    The previous copy of a body is the row one position earlier in a global sort by
    (digest, seq), found by an equi-join on the position; a body repeated very many
    times is thus spread over many tasks instead of one window partition. Bodies are
    compared in full once, and not carried further: a digest shared by different bodies
    (a hash collision) sends its rows to an exact per-body window instead.
    """
    rows = requests.where(F.col("body").isNotNull()).select(
        "seq", "received_at", "body", digest(F.col("body")).alias("digest")
    )
    shared = (
        rows.select("digest", "body").distinct()
        .groupBy("digest").agg(F.count(F.lit(1)).alias("bodies")).where(F.col("bodies") > 1).select("digest")
    )

    plain = rows.drop("body").join(shared, "digest", "left_anti")
    ordered = with_position(plain, [F.col("digest"), F.col("seq")])
    prev = ordered.select(
        (F.col("pos") + 1).alias("pos"), F.col("digest").alias("p_digest"),
        F.col("seq").alias("prev_seq"), F.col("received_at").alias("p_received_at"),
    )
    firsts = ordered.groupBy("digest").agg(F.min("seq").alias("first_seq"))
    found = ["seq", "received_at", "first_seq", "prev_seq", "p_received_at"]
    repeats = ordered.join(prev, "pos").where(F.col("digest") == F.col("p_digest")).join(firsts, "digest").select(*found)

    by_body = Window.partitionBy("digest", "body").orderBy("seq")
    collided = (
        rows.join(shared, "digest", "left_semi")
        .select(
            "seq", "received_at", F.first("seq").over(by_body).alias("first_seq"),
            F.lag("seq").over(by_body).alias("prev_seq"),
            F.lag("received_at").over(by_body).alias("p_received_at"),
        )
        .where(F.col("prev_seq").isNotNull())
    )
    return repeats.unionByName(collided).select(
        "seq", "first_seq", "prev_seq",
        F.call_function(
            "div", micros_between(F.col("p_received_at"), F.col("received_at")), F.lit(1_000_000)
        ).cast("long").alias("gap_seconds"),
    )


def request_route_summary(api_requests: DataFrame) -> DataFrame:
    """Per route: requests, unparseable bodies, bodiless requests and time range."""
    body = F.col("body")
    b = J.with_body_fields(api_requests, ())
    return b.groupBy("route").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(body.isNotNull() & ~J.is_object()).alias("malformed"),
        F.count_if(body.isNull()).alias("no_body"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
