"""The managers' order search: status filter, text search, sort and the day timeline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.exprs import js_trim_text, like_contains_pattern
from ordermill.functions.positions import with_position
from ordermill.sources.schemas import DASHBOARD_STATUSES, LIST_COLUMNS

# Columns the text search looks into, each matched on its own.
SEARCH_COLUMNS = ("customer_name", "customer_phone", "customer_email", "services", "message")
SORTABLE = ("customer_name", "status")


def filter_orders_by_status(orders: DataFrame, status: str | None) -> DataFrame:
    """Keep orders in one of the four dashboard statuses; any other value filters nothing."""
    if status in DASHBOARD_STATUSES:
        orders = orders.where(F.col("status") == status)
    return orders.select(*LIST_COLUMNS)


def search_orders_text(orders: DataFrame, q: str | None) -> DataFrame:
    """Case-insensitive match of `q` (with % and _ wildcards) inside any search column."""
    q = js_trim_text(q)
    if q:
        pattern = like_contains_pattern(q)
        cond = None
        for name in SEARCH_COLUMNS:
            hit = F.coalesce(F.col(name).ilike(pattern), F.lit(False))
            cond = hit if cond is None else cond | hit
        orders = orders.where(cond)
    return orders.select(*LIST_COLUMNS)


def _sort_order(sort: str | None, direction: str | None):
    column = sort if sort in SORTABLE else "created_at"
    ascending = (direction or "").lower() == "asc"
    key = F.col(column).asc_nulls_last() if ascending else F.col(column).desc_nulls_first()
    return [key, F.col("id").asc()]


def sort_orders(orders: DataFrame, sort: str | None = None, direction: str | None = None) -> DataFrame:
    """The order list sorted by creation time, customer name or status, with positions."""
    return with_position(orders.select(*LIST_COLUMNS), _sort_order(sort, direction))


def order_search(orders: DataFrame, q: str | None = None, status: str | None = None,
                 sort: str | None = None, direction: str | None = None) -> DataFrame:
    """Status filter and text search combined, then sorted; `pos` counts kept orders."""
    kept = search_orders_text(filter_orders_by_status(orders, status), q)
    return with_position(kept, _sort_order(sort, direction))


def orders_timeline(orders: DataFrame, q: str | None = None, status: str | None = None) -> DataFrame:
    """Orders per UTC creation day within the search result (days without orders absent)."""
    kept = search_orders_text(filter_orders_by_status(orders, status), q)
    return (
        kept.groupBy(F.to_date("created_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("orders_count"))
        .orderBy("day")
    )


# Alternative name: the full search (filter, text, sort) over the order list.
search_orders = order_search
