"""Order life-cycle analytics over the status history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ordermill.functions.asof import as_of_join
from ordermill.functions.exprs import exact_sum, hours_between, micros_between, ts_literal

HISTORY_COLUMNS = ["order_id", "status", "changed_at", "changed_by", "comment"]


def _epoch():
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def status_history_dedup(history: DataFrame) -> DataFrame:
    """Distinct history rows (NULL equals NULL) with the number of copies of each."""
    return history.groupBy(*HISTORY_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def _distinct_by_order(history: DataFrame) -> tuple[DataFrame, WindowSpec]:
    """Distinct history rows brought together by order, and the window that puts each
    order's rows in (changed_at, status) order.

    An order has a handful of status changes however large the table grows, so its rows
    fit one task; removing copies and looking at neighbours then needs no further
    shuffle. Rows tied on (changed_at, status) are interchangeable for every use here; a
    hash of the remaining columns keeps long comments out of the sort key.
    """
    rows = history.select(*HISTORY_COLUMNS).repartition("order_id").distinct()
    return rows, Window.partitionBy("order_id").orderBy(
        "changed_at", "status", F.xxhash64("changed_by", "comment")
    )


def status_transition_counts(history: DataFrame) -> DataFrame:
    """How often orders move from one status to the next, over distinct history rows."""
    rows, in_order = _distinct_by_order(history)
    pairs = rows.select(
        "order_id", F.lag("status").over(in_order).alias("from_status"), F.col("status").alias("to_status")
    )
    per_order = pairs.groupBy("order_id", "from_status", "to_status").agg(F.count(F.lit(1)).alias("n"))
    return per_order.groupBy("from_status", "to_status").agg(
        F.sum("n").alias("transitions"), F.count("order_id").alias("orders")
    )


def status_dwell_hours(history: DataFrame) -> DataFrame:
    """Hours orders spend in each status before their next recorded change.

    Over distinct history rows in (changed_at, status) order per order, every row
    followed by another row of the same order is one stay in its status, lasting
    until that next row's changed_at. One row per status: stays, orders, total,
    mean and longest hours (exact sums of microseconds).
    """
    rows, in_order = _distinct_by_order(history)
    following = F.lead("changed_at").over(in_order)
    stays = rows.select("order_id", "status", micros_between(F.col("changed_at"), following).alias("us"))
    per_order = stays.where(F.col("us").isNotNull()).groupBy("order_id", "status").agg(
        F.count(F.lit(1)).alias("n"), exact_sum(F.col("us")).alias("us"), F.max("us").alias("longest")
    )
    hour = F.lit(3_600_000_000.0)
    total = exact_sum(F.col("us")).cast("double")
    return per_order.groupBy("status").agg(
        F.sum("n").alias("stays"),
        F.count("order_id").alias("orders"),
        (total / hour).alias("total_hours"),
        (total / F.sum("n").cast("double") / hour).alias("avg_hours"),
        (F.max("longest").cast("double") / hour).alias("max_hours"),
    )


def order_status_as_of(history: DataFrame, at) -> DataFrame:
    """Each order's status at moment `at`: the status of its latest change at or
    before `at`; NULL and ambiguous when different statuses share that moment.

    One partial aggregate per order: the largest (time, status) and the smallest
    (-time, status) pairs give the latest time with its largest and smallest status.
    """
    cutoff = ts_literal(at)
    neg_micros = -micros_between(_epoch(), F.col("changed_at"))
    agg = (
        history.where(F.col("changed_at") <= cutoff)
        .groupBy("order_id")
        .agg(
            F.max(F.struct(F.col("changed_at"), F.col("status"))).alias("hi"),
            F.min(F.struct(neg_micros.alias("t"), F.col("status"))).alias("lo"),
        )
    )
    ambiguous = ~F.col("hi.status").eqNullSafe(F.col("lo.status"))
    return agg.select(
        "order_id",
        F.when(~ambiguous, F.col("hi.status")).alias("status"),
        F.col("hi.changed_at").alias("changed_at"),
        ambiguous.alias("ambiguous"),
    )


def order_lead_times(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Hours from creation to the first recorded DONE, for orders that have one."""
    done = (
        history.where(F.col("status") == "DONE")
        .groupBy("order_id")
        .agg(F.min("changed_at").alias("done_at"))
    )
    return (
        orders.select(F.col("id").alias("order_id"), "created_at")
        .join(done, "order_id")
        .select(
            "order_id", "created_at", "done_at",
            hours_between(F.col("created_at"), F.col("done_at")).alias("lead_hours"),
        )
    )


def delivery_promise_accuracy(orders: DataFrame, customers: DataFrame, history: DataFrame) -> DataFrame:
    """Per registered customer: how often finished orders met their due date.

    An order counts when it has a due date and at least one DONE in its history; it
    is on time when the UTC date of its first DONE is on or before the due date.
    days_late sums the days past the due date over late orders.
    """
    done = (
        history.where(F.col("status") == "DONE")
        .groupBy("order_id")
        .agg(F.min("changed_at").alias("done_at"))
    )
    late_days = F.datediff(F.to_date("done_at"), F.col("due_date"))
    per_customer = (
        orders.where(F.col("customer_id").isNotNull() & F.col("due_date").isNotNull())
        .select(F.col("id").alias("order_id"), "customer_id", "due_date")
        .join(done, "order_id")
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("finished_orders"),
            F.count_if(late_days <= 0).alias("on_time_orders"),
            F.sum(F.when(late_days > 0, late_days)).alias("days_late"),
        )
    )
    return (
        customers.select(F.col("id").alias("customer_id"), "name")
        .join(per_customer, "customer_id")
        .select(
            "customer_id", "name", F.col("finished_orders").cast("long"),
            F.col("on_time_orders").cast("long"),
            F.coalesce(F.col("days_late"), F.lit(0)).cast("long").alias("days_late"),
            (F.col("on_time_orders") / F.col("finished_orders")).alias("on_time_share"),
        )
    )


def log_order_status(t) -> DataFrame:
    """The status each order had when work on it began, one row per operation record.

    `order_status` is what the history says at or before the record's start, as stored;
    `status_since` is when it was set. Where the history gives several statuses for that
    moment, `ambiguous` is true and the status NULL. Records without a known order or start,
    and those older than the order's history, have no status.
    """
    steps = t.route_steps.select(F.col("id").alias("route_step_id"), "order_item_id")
    lines = t.order_items.select(F.col("id").alias("order_item_id"), "order_id")
    logs = (
        t.operation_logs.select(F.col("id").alias("log_id"), "route_step_id", "started_at")
        .join(steps.join(lines, "order_item_id"), "route_step_id", "left")
        .select("log_id", "order_id", "started_at")
    )
    changes = t.order_status_history.groupBy("order_id", "changed_at").agg(
        F.min("status").alias("status"), (F.min("status") != F.max("status")).alias("ambiguous")
    )
    found, ambiguous = as_of_join(logs, changes, "order_id", "started_at", "changed_at", "latest"), F.col("latest.ambiguous")
    return found.select(
        "log_id", "order_id", "started_at", F.when(~ambiguous, F.col("latest.status")).alias("order_status"),
        F.col("latest.changed_at").alias("status_since"), F.coalesce(ambiguous, F.lit(False)).alias("ambiguous"),
    )
