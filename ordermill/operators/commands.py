"""Write requests of the web service applied as set operations.

The service applies requests one at a time. Here a whole request log is applied at
once, with the same result as applying it in `seq` order: each rule is restated as
a per-key aggregate (first or last qualifying `seq` per key) joined back on the unique
`seq`. Aggregates are partial on every executor, so a key that receives a large share
of the requests does not end up in one task. Nothing is written here (see
`ordermill.plans.commands`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions import json_fields as J
from ordermill.operators.intake import lenient_outcome, normalized_columns
from ordermill.sources.schemas import (
    ORDER_COLUMNS,
    ROUTE_ORDER_DELETE,
    ROUTE_ORDER_FORM,
    ROUTE_STATUS_UPDATE,
    ROUTE_USER_CREATE,
    ROUTE_USER_DELETE,
    USER_COLUMNS,
)


REQUEST_KEYS = ("name", "tel", "email", "services", "message", "status", "username", "password",
                "full_name", "role")


def parse_request_log(api: DataFrame) -> DataFrame:
    """Every request with the fields of its body as typed columns, parsed once.

    Jobs that derive several outputs from the same requests (outcomes and new rows)
    should materialise this table (e.g. `checkpoint()`) and pass it instead of the
    raw log, so bodies are never parsed twice.
    """
    b = J.with_body_fields(api, REQUEST_KEYS)
    username = J.field_text("username")
    return b.select(
        "seq", "received_at", "route", "actor_id", "order_id", "user_id",
        J.is_object().alias("is_object"),
        lenient_outcome().alias("form_outcome"),
        *normalized_columns(),
        J.field_text("status").alias("new_status"),
        J.field_absent("status").alias("status_absent"),
        username.alias("username"),
        (J.field_absent("username") | J.field_absent("password")).alias("account_incomplete"),
        J.field_text("full_name").alias("full_name"),
        F.when(J.field_text("role") == "ADMIN", "ADMIN").otherwise("MANAGER").alias("role"),
        _hash_password(username, J.field_text("password")).alias("password_hash"),
    )


def _requests(api: DataFrame, route: str) -> DataFrame:
    """Requests of one route, parsed (unless `api` is already a parsed log)."""
    api = api.where(F.col("route") == route)
    return api if "is_object" in api.columns else parse_request_log(api)


def _route(api: DataFrame, route: str) -> DataFrame:
    return api.where(F.col("route") == route)


def _flag_existing(req: DataFrame, key: str, table: DataFrame, flag: str) -> DataFrame:
    """Add boolean `flag`: the request's `key` names a row of `table` (by id)."""
    ids = table.select(F.col("id").alias(key), F.lit(True).alias(flag))
    return req.join(ids, key, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def _first_per_key(cand: DataFrame, key: str, flag: str) -> DataFrame:
    """(seq, flag=True) for the smallest seq per key among candidate requests."""
    return cand.groupBy(key).agg(F.min("seq").alias("seq")).select("seq", F.lit(True).alias(flag))


def _mark(req: DataFrame, marks: DataFrame, flag: str) -> DataFrame:
    return req.join(marks, "seq", "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def id_base(*columns: tuple[DataFrame, str]) -> Column:
    """The largest id among the given (table, column) pairs, as a scalar subquery; new
    ids are this base plus the request's seq, so they are distinct and never collide
    with an existing id or one named by a request."""
    parts = [df.select(F.max(c).cast("long")).scalar() for df, c in columns]
    return F.greatest(*parts, F.lit(0).cast("long"))


# --- orders ----------------------------------------------------------------------------

def status_changes(api: DataFrame) -> DataFrame:
    """Status-change requests with the body rule applied: seq, received_at, actor_id,
    order_id, new_status, body_outcome (NULL when the body is valid)."""
    return _requests(api, ROUTE_STATUS_UPDATE).select(
        "seq", "received_at", "actor_id", "order_id", "new_status",
        F.when(~F.col("is_object"), "malformed").when(F.col("status_absent"), "missing_field").alias("body_outcome"),
    )


def status_update_requests(api: DataFrame, orders: DataFrame) -> DataFrame:
    """`status_changes` and whether the order exists (`found`)."""
    return _flag_existing(status_changes(api), "order_id", orders, "found")


def status_update_outcomes(api: DataFrame, orders: DataFrame) -> DataFrame:
    """One outcome per status-change request; ok ones carry the new status and its time."""
    outcome = F.coalesce(
        F.col("body_outcome"),
        F.when(F.col("order_id").isNull() | ~F.col("found"), "not_found").otherwise("ok"),
    )
    ok = F.col("outcome") == "ok"
    return status_update_requests(api, orders).withColumn("outcome", outcome).select(
        "seq", "order_id", "outcome",
        F.when(ok, F.col("new_status")).alias("status"),
        F.when(ok, F.col("received_at")).alias("updated_at"),
    )


def apply_order_updates(orders: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Orders with each one's highest-seq ok update applied (status, updated_at)."""
    last = outcomes.where(F.col("outcome") == "ok").groupBy(F.col("order_id").alias("id")).agg(
        F.max_by(F.struct("status", "updated_at"), F.col("seq")).alias("u")
    )
    return orders.join(last, "id", "left").select(*[
        F.when(F.col("u").isNotNull(), F.col(f"u.{c}")).otherwise(F.col(c)).alias(c) if c in ("status", "updated_at") else c
        for c in ORDER_COLUMNS
    ])


def _order_delete_marks(api: DataFrame, orders: DataFrame) -> DataFrame:
    req = _route(api, ROUTE_ORDER_DELETE).select("seq", "order_id")
    req = _flag_existing(req, "order_id", orders, "found")
    firsts = _first_per_key(req.where(F.col("found")), "order_id", "first")
    return _mark(req, firsts, "first")


def order_delete_outcomes(api: DataFrame, orders: DataFrame) -> DataFrame:
    """Delete orders by id in seq order: the first request for an existing order is ok."""
    return _order_delete_marks(api, orders).select(
        "seq", "order_id", F.when(F.col("first"), "ok").otherwise("not_found").alias("outcome")
    )


def without_deleted(table: DataFrame, outcomes: DataFrame, key: str) -> DataFrame:
    """`table` without the rows whose id an ok delete request names in `key`."""
    return table.join(outcomes.where(F.col("outcome") == "ok").select(F.col(key).alias("id")), "id", "left_anti")


def order_intake_rows(api: DataFrame, base: Column) -> DataFrame:
    """Order-form requests with outcome, new id (ok only) and the order columns."""
    ok = F.col("form_outcome") == "ok"
    return _requests(api, ROUTE_ORDER_FORM).select(
        "seq", "received_at", F.col("form_outcome").alias("outcome"),
        F.when(ok, base + F.col("seq")).alias("new_order_id"),
        "customer_name", "customer_phone", "customer_email", "services", "message",
    )


def order_intake_outputs(rows: DataFrame):
    """(outcomes, new order rows) from `order_intake_rows`."""
    ok = F.col("outcome") == "ok"
    outcomes = rows.select(
        "seq", "outcome", "new_order_id", F.when(ok, F.col("received_at")).alias("created_at")
    )
    new_orders = rows.where(ok).select(
        F.col("new_order_id").alias("id"),
        F.lit(None).cast("long").alias("customer_id"),
        "customer_name", "customer_phone", "customer_email", "services", "message",
        F.lit("NEW").alias("status"),
        F.lit(None).cast("int").alias("priority"),
        F.lit(None).cast("date").alias("due_date"),
        F.col("received_at").alias("created_at"),
        F.lit(None).cast("timestamp_ntz").alias("updated_at"),
    )
    return outcomes, new_orders


def order_intake(api: DataFrame, base: Column):
    """Order-form requests with outcome and, for ok ones, the new order row."""
    return order_intake_outputs(order_intake_rows(api, base))


def order_id_base(api: DataFrame, orders: DataFrame) -> Column:
    return id_base((orders, "id"), (api, "order_id"))


def order_intake_batch(api: DataFrame, orders: DataFrame, base: Column | None = None):
    """Turn order-form requests into new orders appended to the orders table.

    New ids are `base` + seq; `base` defaults to the largest order id of `orders`
    and of `api`, so pass it explicitly when `api` holds only some routes."""
    base = order_id_base(api, orders) if base is None else base
    outcomes, new_orders = order_intake(api, base)
    return outcomes, orders.select(*ORDER_COLUMNS).unionByName(new_orders)


# --- users -----------------------------------------------------------------------------

def _hash_password(username: Column, password: Column) -> Column:
    """A salted SHA-256 digest standing in for the service's password hash; the
    plain password is never stored or returned."""
    return F.concat(F.lit("$sha256$"), F.sha2(F.concat_ws("\u0000", F.lit("ordermill"), username, password), 256))


def user_create_requests(api: DataFrame) -> DataFrame:
    obj = F.col("is_object")
    return _requests(api, ROUTE_USER_CREATE).select(
        "seq", "received_at",
        *[F.when(obj, F.col(c)).alias(c) for c in ("username", "full_name")],
        "role",
        F.when(obj, F.col("password_hash")).alias("password_hash"),
        F.when(~obj, "malformed").when(F.col("account_incomplete"), "missing_field").alias("body_outcome"),
    )


def user_id_base(api: DataFrame, users: DataFrame) -> Column:
    return id_base((users, "id"), (api, "user_id"), (api, "actor_id"))


def _user_create_result(req: DataFrame, ok_marks: DataFrame, base: Column):
    req = _mark(req, ok_marks, "first")
    outcome = F.coalesce(F.col("body_outcome"), F.when(F.col("first"), "ok").otherwise("duplicate"))
    req = req.withColumn("outcome", outcome)
    ok = F.col("outcome") == "ok"
    req = req.withColumn("new_user_id", F.when(ok, base + F.col("seq")))
    outcomes = req.select(
        "seq", "outcome", "new_user_id",
        *[F.when(ok, F.col(c)).alias(c) for c in ("username", "full_name", "role")],
        F.when(ok, F.col("received_at")).alias("created_at"),
    )
    new_users = req.where(ok).select(
        F.col("new_user_id").alias("id"), "username", "password_hash", "full_name", "role",
        F.col("received_at").alias("created_at"),
    )
    return outcomes, new_users


def user_create_batch(api: DataFrame, users: DataFrame, base: Column | None = None):
    """Create accounts in seq order; a taken or earlier-created username is a duplicate.

    New ids are `base` + seq; `base` defaults to the largest user id of `users` and
    of `api`, so pass it explicitly when `api` holds only some routes."""
    req = user_create_requests(api)
    taken = users.select("username", F.lit(True).alias("taken"))
    valid = req.where(F.col("body_outcome").isNull()).join(taken, "username", "left_anti")
    firsts = _first_per_key(valid, "username", "first")
    base = user_id_base(api, users) if base is None else base
    outcomes, new_users = _user_create_result(req, firsts, base)
    return outcomes, users.select(*USER_COLUMNS).unionByName(new_users)


def _user_delete_marks(api: DataFrame, users: DataFrame) -> DataFrame:
    req = _route(api, ROUTE_USER_DELETE).select("seq", "actor_id", "user_id")
    req = _flag_existing(req, "user_id", users, "found")
    req = req.withColumn("self", F.coalesce(F.col("user_id") == F.col("actor_id"), F.lit(False)))
    firsts = _first_per_key(req.where(F.col("found") & ~F.col("self")), "user_id", "first")
    return _mark(req, firsts, "first")


def user_delete_outcomes(api: DataFrame, users: DataFrame) -> DataFrame:
    """Delete accounts in seq order, refusing self-deletion."""
    outcome = F.when(F.col("self"), "self_delete").when(F.col("first"), "ok").otherwise("not_found")
    return _user_delete_marks(api, users).select("seq", "actor_id", "user_id", outcome.alias("outcome"))


# --- the whole log ---------------------------------------------------------------------

def command_log_replay(api: DataFrame, orders: DataFrame, users: DataFrame):
    """Apply every request of the log, across routes, as if one by one in seq order.

    Returns (outcomes[seq, route, outcome], final_orders, final_users). Cross-route
    effects are restated per key: an update is ok only before its order's first ok
    delete; a username held by an existing account becomes free after that account's
    ok delete, so the first valid create after that delete succeeds. New ids never
    equal an id named by any request, so later requests never touch created rows.
    """
    # Orders: deletes first, since they decide which updates still find their order.
    deletes = _order_delete_marks(api, orders)
    deleted_at = deletes.where(F.col("first")).select("order_id", F.col("seq").alias("deleted_seq"))
    updates = status_update_requests(api, orders).join(deleted_at, "order_id", "left")
    alive = F.col("found") & (F.col("deleted_seq").isNull() | (F.col("seq") < F.col("deleted_seq")))
    updates = updates.withColumn(
        "outcome",
        F.coalesce(
            F.col("body_outcome"),
            F.when(F.col("order_id").isNotNull() & alive, "ok").otherwise("not_found"),
        ),
    )
    intake_out, new_orders = order_intake(api, order_id_base(api, orders))

    # Users: deletes, then creates against the usernames they free.
    udel = _user_delete_marks(api, users)
    udel_out = F.when(F.col("self"), "self_delete").when(F.col("first"), "ok").otherwise("not_found")
    freed = (
        udel.where(F.col("first")).select(F.col("user_id").alias("id"), F.col("seq").alias("freed_seq"))
        .join(users.select("id", "username"), "id")
        .select("username", "freed_seq")
    )
    holders = users.select("username").join(freed, "username", "left")
    creates = user_create_requests(api)
    valid = (
        creates.where(F.col("body_outcome").isNull())
        .join(holders.withColumn("held", F.lit(True)), "username", "left")
        .where(F.col("held").isNull() | (F.col("freed_seq").isNotNull() & (F.col("seq") > F.col("freed_seq"))))
    )
    create_out, new_users = _user_create_result(
        creates, _first_per_key(valid, "username", "first"), user_id_base(api, users)
    )

    outcomes = (
        updates.select("seq", F.lit(ROUTE_STATUS_UPDATE).alias("route"), "outcome")
        .unionByName(deletes.select(
            "seq", F.lit(ROUTE_ORDER_DELETE).alias("route"),
            F.when(F.col("first"), "ok").otherwise("not_found").alias("outcome"),
        ))
        .unionByName(intake_out.select("seq", F.lit(ROUTE_ORDER_FORM).alias("route"), "outcome"))
        .unionByName(create_out.select("seq", F.lit(ROUTE_USER_CREATE).alias("route"), "outcome"))
        .unionByName(udel.select("seq", F.lit(ROUTE_USER_DELETE).alias("route"), udel_out.alias("outcome")))
    )
    known = (ROUTE_ORDER_FORM, ROUTE_STATUS_UPDATE, ROUTE_ORDER_DELETE, ROUTE_USER_CREATE, ROUTE_USER_DELETE)
    unknown = api.where(~F.col("route").isin(*known) | F.col("route").isNull()).select(
        "seq", "route", F.lit("unknown_route").alias("outcome")
    )
    outcomes = outcomes.unionByName(unknown)

    kept = orders.join(deleted_at.select(F.col("order_id").alias("id")), "id", "left_anti")
    changes = updates.select(
        "seq", "order_id", "outcome", F.col("new_status").alias("status"), F.col("received_at").alias("updated_at")
    )
    final_orders = apply_order_updates(kept, changes).unionByName(new_orders)
    gone = udel.where(F.col("first")).select(F.col("user_id").alias("id"))
    final_users = users.join(gone, "id", "left_anti").select(*USER_COLUMNS).unionByName(new_users)
    return outcomes, final_orders, final_users
