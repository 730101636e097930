"""Declared schemas of the shop's tables.

Tables are read with these schemas rather than inferred ones, so a file that lacks a
column or stores an incompatible type fails loudly instead of yielding NULLs.
"""

from pyspark.sql import types as T

_L, _I, _S = T.LongType(), T.IntegerType(), T.StringType()
_TS, _D = T.TimestampNTZType(), T.DateType()


def _schema(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS = {
    "workshops": _schema(("id", _L), ("name", _S)),
    "operations": _schema(("id", _L), ("name", _S), ("default_minutes", _I)),
    "equipment": _schema(("id", _L), ("name", _S), ("workshop_id", _L)),
    "users": _schema(
        ("id", _L), ("username", _S), ("password_hash", _S), ("full_name", _S),
        ("role", _S), ("created_at", _TS),
    ),
    "catalog": _schema(("id", _L), ("kind", _S), ("name", _S)),
    "customers": _schema(("id", _L), ("name", _S)),
    "shop_orders": _schema(
        ("id", _L), ("customer_id", _L), ("customer_name", _S), ("customer_phone", _S),
        ("customer_email", _S), ("services", _S), ("message", _S), ("status", _S),
        ("priority", _I), ("due_date", _D), ("created_at", _TS), ("updated_at", _TS),
    ),
    "order_items": _schema(
        ("id", _L), ("order_id", _L), ("product_id", _L), ("material_id", _L),
        ("quantity", _I), ("notes", _S),
    ),
    "route_steps": _schema(
        ("id", _L), ("order_item_id", _L), ("step_no", _I), ("operation_id", _L),
        ("workshop_id", _L), ("status", _S), ("planned_minutes", _I),
        ("planned_start", _TS), ("planned_finish", _TS),
    ),
    "operation_logs": _schema(
        ("id", _L), ("route_step_id", _L), ("equipment_id", _L), ("operator_id", _L),
        ("started_at", _TS), ("finished_at", _TS), ("status", _S), ("result_note", _S),
    ),
    "order_status_history": _schema(
        ("order_id", _L), ("status", _S), ("changed_at", _TS), ("changed_by", _L),
        ("comment", _S),
    ),
    "api_requests": _schema(
        ("seq", _L), ("received_at", _TS), ("route", _S), ("actor_id", _L),
        ("order_id", _L), ("user_id", _L), ("body", _S),
    ),
    "order_stats": _schema(("day", _D), ("status", _S), ("orders_count", _L)),
}

# The eleven tables of the operational database, in dependency order.
SHOP_TABLES = (
    "workshops", "operations", "equipment", "users", "catalog", "customers",
    "shop_orders", "order_items", "route_steps", "operation_logs", "order_status_history",
)

ORDER_COLUMNS = [f.name for f in SCHEMAS["shop_orders"].fields]
USER_COLUMNS = [f.name for f in SCHEMAS["users"].fields]

# Columns of the managers' order list (search results, exports).
LIST_COLUMNS = [
    "id", "customer_name", "customer_phone", "customer_email", "services", "message",
    "status", "created_at",
]

# Dashboard statuses, in the order the dashboard shows them.
DASHBOARD_STATUSES = ("NEW", "IN_PROGRESS", "DONE", "CANCELED")
# Order statuses that count as active work in progress.
ACTIVE_STATUSES = ("PLANNED", "IN_PROGRESS")
# Order statuses that close an order.
CLOSED_STATUSES = ("DONE", "CANCELED")

# Routes of the web service's request log.
ROUTE_ORDER_FORM = "POST /send"
ROUTE_STATUS_UPDATE = "PATCH /orders/:id/status"
ROUTE_ORDER_DELETE = "DELETE /orders/:id"
ROUTE_USER_CREATE = "POST /users"
ROUTE_USER_DELETE = "DELETE /users/:id"
