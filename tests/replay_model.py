"""A plain one-request-at-a-time model of the web service's write routes, used to
check the set-based jobs. It mirrors the rules request by request in seq order."""

from __future__ import annotations

import json

ORDER_FORM, STATUS, ODEL, UCREATE, UDEL = (
    "POST /send", "PATCH /orders/:id/status", "DELETE /orders/:id", "POST /users", "DELETE /users/:id",
)


def parse_object(body):
    if body is None:
        return None
    try:
        v = json.loads(body)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def absent(obj, key):
    v = obj.get(key)
    return v is None or v is False or v == "" or (isinstance(v, (int, float)) and not isinstance(v, bool) and v == 0)


def text(v):
    if isinstance(v, str):
        return v
    if v is True:
        return "true"
    return json.dumps(v, ensure_ascii=False)


def replay(requests, orders, users, order_base, user_base, routes=None):
    """Apply requests (tuples of the request-log schema) in seq order.

    Returns ({seq: outcome}, orders {id: (status, updated_at)}, users {id: username},
    {seq: new_id})."""
    orders = dict(orders)
    users = dict(users)
    outcomes, new_ids = {}, {}
    for seq, received, route, actor, order_id, user_id, body in sorted(requests):
        if routes is not None and route not in routes:
            continue
        obj = parse_object(body)
        if route == ORDER_FORM:
            if obj is None:
                outcomes[seq] = "malformed"
            elif absent(obj, "name") or absent(obj, "tel"):
                outcomes[seq] = "missing_field"
            else:
                outcomes[seq] = "ok"
                new_ids[seq] = order_base + seq
                orders[order_base + seq] = ("NEW", None)
        elif route == STATUS:
            if obj is None:
                outcomes[seq] = "malformed"
            elif absent(obj, "status"):
                outcomes[seq] = "missing_field"
            elif order_id is None or order_id not in orders:
                outcomes[seq] = "not_found"
            else:
                outcomes[seq] = "ok"
                orders[order_id] = (text(obj["status"]), received)
        elif route == ODEL:
            if order_id is not None and order_id in orders:
                outcomes[seq] = "ok"
                del orders[order_id]
            else:
                outcomes[seq] = "not_found"
        elif route == UCREATE:
            if obj is None:
                outcomes[seq] = "malformed"
            elif absent(obj, "username") or absent(obj, "password"):
                outcomes[seq] = "missing_field"
            elif text(obj["username"]) in users.values():
                outcomes[seq] = "duplicate"
            else:
                outcomes[seq] = "ok"
                new_ids[seq] = user_base + seq
                users[user_base + seq] = text(obj["username"])
        elif route == UDEL:
            if user_id is not None and actor is not None and user_id == actor:
                outcomes[seq] = "self_delete"
            elif user_id is not None and user_id in users:
                outcomes[seq] = "ok"
                del users[user_id]
            else:
                outcomes[seq] = "not_found"
        else:
            outcomes[seq] = "unknown_route"
    return outcomes, orders, users, new_ids
