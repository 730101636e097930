"""The sixteen production reports: order tracking, routes, lateness, machine load and
work-in-progress cost.

Each report takes the table bundle (`ordermill.sources.tables.Tables`) and returns a
lazy, sorted DataFrame. Joins against the small fixed directories (workshops,
operations, equipment, users, catalog) are left to Spark's size-checked broadcast
choice; large tables are aggregated before they are joined wherever the result allows.
Long reports are dealt out in ranges of their sort order before names are looked up, so the
shuffle moves ids; the final `orderBy` then sorts in place, and shuffles again only where a
directory has outgrown a broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.exprs import (
    exact_sum,
    hours_one_decimal,
    micros_between,
    minutes_cost,
    minutes_to_hours_2dp,
    ts_literal,
)
from ordermill.sources.schemas import ACTIVE_STATUSES, CLOSED_STATUSES

DEFAULT_RATE = 1500  # roubles per production hour


def _names(df: DataFrame, alias: str) -> DataFrame:
    return df.select(F.col("id").alias(f"{alias}_id"), F.col("name").alias(alias))


def order_list(t) -> DataFrame:
    """Orders of registered customers with the customer's name, by id."""
    customers = t.customers.select(F.col("id").alias("customer_id"), F.col("name").alias("customer"))
    return (
        t.shop_orders.join(customers, "customer_id")
        .select("id", "customer", "status", "priority", "due_date", "created_at", "updated_at")
        .orderBy("id")
    )


def _existing_items(t) -> DataFrame:
    """Order lines whose order exists (a semi join: it never duplicates lines)."""
    orders = t.shop_orders.select(F.col("id").alias("order_id"))
    return t.order_items.join(orders, "order_id", "left_semi")


def order_contents(t) -> DataFrame:
    """Product, material, quantity and notes of every line of an existing order."""
    order = ["order_id", "id"]
    items = _existing_items(t).repartitionByRange(*order)
    return (
        items.join(_names(t.catalog, "product"), "product_id")
        .join(_names(t.catalog, "material"), "material_id", "left")
        .orderBy(*order)
        .select("order_id", "product", "material", "quantity", "notes")
    )


def step_lines(t) -> DataFrame:
    """Route steps with their line and its order and product, all by id: the join of large
    tables that the route reports share."""
    items = _existing_items(t).select(F.col("id").alias("item_id"), "order_id", "product_id")
    return t.route_steps.withColumnsRenamed({"id": "route_step_id", "order_item_id": "item_id"}).join(items, "item_id")


def step_context(t, lines: DataFrame | None = None, order: list | None = None) -> DataFrame:
    """Route steps with their line, order, product and operation (all required) and
    workshop (optional): the shared base of the route reports.

    `lines` may pass a ready `step_lines(t)`, or rows with its product, operation and workshop
    ids. With `order`, the rows are dealt out in ranges of it as soon as the product is known."""
    ops = t.operations.select(
        F.col("id").alias("operation_id"), F.col("name").alias("operation"), "default_minutes"
    )
    rows = (lines if lines is not None else step_lines(t)).join(_names(t.catalog, "product"), "product_id")
    return (
        (rows.repartitionByRange(*order) if order else rows)
        .join(ops, "operation_id")
        .join(_names(t.workshops, "workshop"), "workshop_id", "left")
    )


def production_route(t, lines: DataFrame | None = None) -> DataFrame:
    """Every step of every order line with its operation, workshop, status and plan.
    `lines` may pass a ready `step_lines(t)` shared by several reports."""
    order = ["order_id", "item_id", "step_no", "route_step_id"]
    lines = (lines if lines is not None else step_lines(t)).repartitionByRange(*order)
    return (
        step_context(t, lines)
        .orderBy(*order)
        .select(
            "order_id", "item_id", "product", "step_no", "operation", "workshop",
            F.col("status").alias("step_status"), "planned_minutes", "planned_start",
            "planned_finish",
        )
    )


def operation_history(t, lines: DataFrame | None = None) -> DataFrame:
    """Every recorded attempt at a step: machine, operator, times and result."""
    steps = (lines if lines is not None else step_lines(t)).select(
        "route_step_id", "order_id", "step_no", "product_id", "operation_id", "workshop_id"
    )
    equipment = t.equipment.select(F.col("id").alias("equipment_id"), F.col("name").alias("equipment"))
    users = t.users.select(F.col("id").alias("operator_id"), F.col("full_name").alias("operator"))
    order = [F.col("order_id"), F.col("product").asc_nulls_last(), F.col("step_no"), F.col("id")]
    return (
        step_context(t, t.operation_logs.join(steps, "route_step_id"), order)
        .join(equipment, "equipment_id", "left")
        .join(users, "operator_id", "left")
        .orderBy(*order)
        .select(
            "order_id", "product", "step_no", "operation", "equipment", "operator",
            "started_at", "finished_at", "status", "result_note",
        )
    )


def open_steps(t, lines: DataFrame | None = None) -> DataFrame:
    """Every running or planned step of each order, running steps first."""
    return (
        step_context(t, lines)
        .where(F.col("status").isin("IN_PROGRESS", "PLANNED"))
        .orderBy(
            "order_id", F.col("product").asc_nulls_last(),
            F.when(F.col("status") == "IN_PROGRESS", 0).otherwise(1), "step_no", "route_step_id",
        )
        .select("order_id", "product", "route_step_id", "step_no", "operation", "workshop", "status")
    )


def status_history(t) -> DataFrame:
    """Status changes of existing orders with the author's full name."""
    orders = t.shop_orders.select(F.col("id").alias("order_id"))
    users = t.users.select(F.col("id").alias("changed_by"), F.col("full_name").alias("author"))
    order = ["order_id", "changed_at"]
    return (
        t.order_status_history.join(orders, "order_id", "left_semi")
        .repartitionByRange(*order)
        .join(users, "changed_by", "left")
        .orderBy(*order)
        .select("order_id", "status", "changed_at", F.col("author").alias("changed_by"), "comment")
    )


def _overdue_orders_base(t, as_of) -> DataFrame:
    today = F.to_date(ts_literal(as_of))
    customers = t.customers.select(F.col("id").alias("customer_id"), F.col("name").alias("customer"))
    return (
        t.shop_orders.where(
            F.col("due_date").isNotNull()
            & (F.col("due_date") < today)
            & ~F.col("status").isin(*CLOSED_STATUSES)
        )
        .join(customers, "customer_id")
        .withColumn("days_overdue", F.datediff(today, F.col("due_date")).cast("int"))
    )


def overdue_orders(t, as_of) -> DataFrame:
    """Registered customers' unfinished orders past their due date, most overdue first."""
    return (
        _overdue_orders_base(t, as_of)
        .orderBy(F.col("days_overdue").desc(), "id")
        .select("id", "customer", "status", "due_date", "days_overdue")
    )


def overdue_orders_by_priority(t, as_of) -> DataFrame:
    """Overdue orders with priority; more urgent first among equally late ones."""
    return (
        _overdue_orders_base(t, as_of)
        .orderBy(F.col("days_overdue").desc(), F.col("priority").asc_nulls_last(), "id")
        .select("id", "customer", "status", "due_date", "days_overdue", "priority")
    )


def machine_log_counts(logs: DataFrame) -> DataFrame:
    """Per machine id: running records and all records (logs without a machine skipped)."""
    return (
        logs.where(F.col("equipment_id").isNotNull())
        .groupBy("equipment_id")
        .agg(
            F.count_if(F.col("status") == "IN_PROGRESS").alias("active_ops"),
            F.count(F.lit(1)).alias("total_logs"),
        )
    )


def equipment_load_from_counts(equipment: DataFrame, workshops: DataFrame, counts: DataFrame) -> DataFrame:
    """The machine-load report from per-machine counts (see `machine_log_counts`).

    A machine without records reports one record, as a row-counting left join would.
    """
    return (
        equipment.select("id", F.col("name").alias("equipment"), "workshop_id")
        .join(_names(workshops, "workshop"), "workshop_id", "left")
        .join(counts, F.col("id") == F.col("equipment_id"), "left")
        .select(
            "id", "equipment", "workshop",
            F.coalesce("active_ops", F.lit(0)).cast("long").alias("active_ops"),
            F.coalesce("total_logs", F.lit(1)).cast("long").alias("total_logs"),
        )
        .orderBy(F.col("active_ops").desc(), F.col("equipment").asc_nulls_last(), "id")
    )


def equipment_load(t) -> DataFrame:
    """Per machine: running operations and all operation records.

    Logs are aggregated per machine before the join (partial aggregation absorbs a
    machine that carries a large share of the logs).
    """
    return equipment_load_from_counts(t.equipment, t.workshops, machine_log_counts(t.operation_logs))


def timed_logs_per_step(t) -> DataFrame:
    """Logs with both times, summed per step: (route_step_id, micros, n)."""
    return (
        t.operation_logs.where(F.col("started_at").isNotNull() & F.col("finished_at").isNotNull())
        .groupBy("route_step_id")
        .agg(
            exact_sum(micros_between(F.col("started_at"), F.col("finished_at"))).alias("micros"),
            F.count(F.lit(1)).alias("n"),
        )
    )


def operation_durations(t) -> DataFrame:
    """Mean actual minutes and number of timed records per operation name."""
    steps = t.route_steps.select(F.col("id").alias("route_step_id"), "operation_id")
    ops = t.operations.select(F.col("id").alias("operation_id"), F.col("name").alias("operation"))
    return (
        timed_logs_per_step(t)
        .join(steps, "route_step_id")
        .join(ops, "operation_id")
        .groupBy("operation")
        .agg(F.sum("micros").alias("micros"), F.sum("n").alias("done_count"))
        .select(
            "operation",
            (F.col("micros").cast("double") / F.col("done_count").cast("double") / F.lit(60_000_000.0)).alias("avg_minutes"),
            F.col("done_count").cast("long"),
        )
        .orderBy(F.col("avg_minutes").desc(), F.col("operation").asc_nulls_last())
    )


def workshop_summary(t) -> DataFrame:
    """Planned, running and finished steps per workshop name (NULL group last)."""
    per_id = t.route_steps.groupBy("workshop_id").agg(
        F.count_if(F.col("status") == "PLANNED").alias("p"),
        F.count_if(F.col("status") == "IN_PROGRESS").alias("i"),
        F.count_if(F.col("status") == "DONE").alias("d"),
    )
    return (
        per_id.join(_names(t.workshops, "workshop"), "workshop_id", "left")
        .groupBy("workshop")
        .agg(
            F.sum("p").cast("long").alias("planned_steps"),
            F.sum("i").cast("long").alias("in_progress_steps"),
            F.sum("d").cast("long").alias("done_steps"),
        )
        .orderBy(F.col("workshop").asc_nulls_last())
    )


def top_products(t) -> DataFrame:
    """Total ordered quantity and number of distinct orders per product name."""
    return (
        t.order_items.join(_names(t.catalog, "product"), "product_id")
        .groupBy("product")
        .agg(
            F.sum("quantity").cast("long").alias("total_qty"),
            F.count_distinct("order_id").alias("orders_cnt"),
        )
        .orderBy(F.col("total_qty").desc_nulls_first(), F.col("product").asc_nulls_last())
    )


def overdue_steps(t, as_of, lines: DataFrame | None = None) -> DataFrame:
    """Unfinished steps planned to finish before `as_of`, with hours of delay."""
    now = ts_literal(as_of)
    return (
        step_context(t, lines)
        .where(
            F.col("planned_finish").isNotNull()
            & (F.col("planned_finish") < now)
            & (F.col("status") != "DONE")
        )
        .select(
            "order_id", "product", "step_no", "operation", "workshop",
            F.col("status").alias("step_status"), "planned_finish",
            now.alias("checked_at"),
            hours_one_decimal(micros_between(F.col("planned_finish"), now)).alias("hours_overdue"),
            "route_step_id",
        )
        .orderBy(F.col("hours_overdue").desc(), "route_step_id")
        .drop("route_step_id")
    )


def _open_minutes() -> Column:
    """Planned minutes, else the operation's default, else 0, for unfinished steps."""
    return F.when(
        F.col("status") != "DONE",
        F.coalesce(F.col("planned_minutes"), F.col("default_minutes"), F.lit(0)),
    )


def wip_cost_by_order(t, rate: int = DEFAULT_RATE) -> DataFrame:
    """Remaining minutes, hours and cost of the open steps of each active order.

    Steps are summed per order line first, so only one row per line meets the
    order join; an order whose steps are all done keeps NULL measures.
    """
    ops = t.operations.select(F.col("id").alias("operation_id"), "default_minutes")
    per_item = (
        t.route_steps.join(ops, "operation_id")
        .groupBy("order_item_id")
        .agg(F.sum(_open_minutes()).alias("minutes"))
    )
    active = t.shop_orders.where(F.col("status").isin(*ACTIVE_STATUSES)).select(
        F.col("id").alias("order_id")
    )
    items = t.order_items.select(F.col("id").alias("order_item_id"), "order_id").join(
        active, "order_id", "left_semi"
    )
    minutes = F.col("remaining_minutes")
    return (
        per_item.join(items, "order_item_id")
        .groupBy("order_id")
        .agg(F.sum("minutes").cast("long").alias("remaining_minutes"))
        .select(
            "order_id", "remaining_minutes",
            minutes_to_hours_2dp(minutes).alias("remaining_hours"),
            F.lit(int(rate)).cast("int").alias("rate_rub_per_hour"),
            minutes_cost(minutes, rate).alias("nzp_cost_rub"),
        )
        .orderBy(F.col("nzp_cost_rub").desc_nulls_first(), "order_id")
    )


def wip_cost_by_workshop(t, rate: int = DEFAULT_RATE) -> DataFrame:
    """Open minutes, hours and cost per workshop name over all steps; zero groups dropped."""
    ops = t.operations.select(F.col("id").alias("operation_id"), "default_minutes")
    per_id = (
        t.route_steps.join(ops, "operation_id")
        .groupBy("workshop_id")
        .agg(F.sum(_open_minutes()).alias("minutes"))
    )
    minutes = F.col("wip_minutes")
    return (
        per_id.join(_names(t.workshops, "workshop"), "workshop_id", "left")
        .groupBy("workshop")
        .agg(F.sum("minutes").cast("long").alias("wip_minutes"))
        .where(minutes > 0)
        .select(
            "workshop", "wip_minutes",
            minutes_to_hours_2dp(minutes).alias("wip_hours"),
            F.lit(int(rate)).cast("int").alias("rate_rub_per_hour"),
            minutes_cost(minutes, rate).alias("wip_cost_rub"),
        )
        .orderBy(F.col("wip_cost_rub").desc(), F.col("workshop").asc_nulls_last())
    )
