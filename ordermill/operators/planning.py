"""Production planning views: where each order is, route progress, customer and
service summaries, workshop workload, late work per workshop, data integrity and a
learned estimate of step durations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.exprs import exact_sum, hours_one_decimal, micros_between, ts_literal
from ordermill.operators.reports import step_context
from ordermill.operators.shopfloor import actual_per_step
from ordermill.sources.schemas import CLOSED_STATUSES


def order_current_step(t) -> DataFrame:
    """Each order's running step with the smallest step_no, else its next planned step.

    A single partial aggregate per order (`min_by` over a ranking struct), so an order
    with very many steps does not gather them in one task.
    """
    open_ = step_context(t).where(F.col("status").isin("IN_PROGRESS", "PLANNED"))
    rank = F.struct(
        F.when(F.col("status") == "IN_PROGRESS", 0).otherwise(1),
        F.col("step_no"), F.col("route_step_id"),
    )
    pick = F.struct("route_step_id", "item_id", "product", "step_no", "operation", "workshop", "status")
    return (
        open_.groupBy("order_id")
        .agg(F.min_by(pick, rank).alias("c"))
        .select("order_id", "c.*")
    )


def order_route_progress(t) -> DataFrame:
    """Per existing order: steps in total, done, running and planned, and the share done."""
    per_item = t.route_steps.groupBy("order_item_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("status") == "DONE").alias("d"),
        F.count_if(F.col("status") == "IN_PROGRESS").alias("i"),
        F.count_if(F.col("status") == "PLANNED").alias("p"),
    )
    items = t.order_items.select(F.col("id").alias("order_item_id"), "order_id")
    orders = t.shop_orders.select(F.col("id").alias("order_id"), "status")
    per_order = (
        per_item.join(items, "order_item_id")
        .groupBy("order_id")
        .agg(*[F.sum(c).cast("long").alias(c) for c in ("n", "d", "i", "p")])
    )
    return per_order.join(orders, "order_id").select(
        "order_id", "status",
        F.col("n").alias("total_steps"), F.col("d").alias("done_steps"),
        F.col("i").alias("in_progress_steps"), F.col("p").alias("planned_steps"),
        (F.col("d") / F.col("n")).alias("done_share"),
    )


def _open_order() -> Column:
    return F.col("status").isNotNull() & ~F.col("status").isin(*CLOSED_STATUSES)


def customer_order_summary(t, as_of) -> DataFrame:
    """Per registered customer: orders, open and overdue ones, first and last order time."""
    today = F.to_date(ts_literal(as_of))
    open_ = _open_order()
    per_customer = (
        t.shop_orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(open_).alias("open_orders"),
            F.count_if(open_ & F.col("due_date").isNotNull() & (F.col("due_date") < today)).alias("overdue_orders"),
            F.min("created_at").alias("first_order_at"),
            F.max("created_at").alias("last_order_at"),
        )
    )
    return (
        t.customers.select(F.col("id").alias("customer_id"), "name")
        .join(per_customer, "customer_id", "left")
        .select(
            "customer_id", "name",
            *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("orders", "open_orders", "overdue_orders")],
            "first_order_at", "last_order_at",
        )
    )


def orders_by_service(orders: DataFrame) -> DataFrame:
    """Orders and open orders per service label of the stored ', '-joined lists."""
    labels = F.array_distinct(F.filter(F.split(F.col("services"), ", ", -1), lambda s: s != ""))
    per_label = orders.where(F.col("services").isNotNull()).select(
        F.explode(labels).alias("service"), _open_order().alias("open")
    )
    return per_label.groupBy("service").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if("open").alias("open_orders")
    )


def workshop_daily_planned_minutes(t) -> DataFrame:
    """Open planned minutes per workshop name and UTC day of planned start."""
    ops = t.operations.select(F.col("id").alias("operation_id"), "default_minutes")
    minutes = F.coalesce(F.col("planned_minutes"), F.col("default_minutes"), F.lit(0))
    per_id = (
        t.route_steps.where(
            F.col("status").isNotNull() & (F.col("status") != "DONE") & F.col("planned_start").isNotNull()
        )
        .join(ops, "operation_id")
        .groupBy("workshop_id", F.to_date("planned_start").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum(minutes).alias("m"))
    )
    names = t.workshops.select(F.col("id").alias("workshop_id"), F.col("name").alias("workshop"))
    return (
        per_id.join(names, "workshop_id", "left")
        .groupBy("workshop", "day")
        .agg(F.sum("n").cast("long").alias("open_steps"), F.sum("m").cast("long").alias("planned_minutes"))
    )


def overdue_steps_by_workshop(t, as_of) -> DataFrame:
    """Late steps per workshop: how many, total hours late and the oldest missed finish."""
    now = ts_literal(as_of)
    late = step_context(t).where(
        F.col("planned_finish").isNotNull() & (F.col("planned_finish") < now) & (F.col("status") != "DONE")
    )
    return late.groupBy("workshop").agg(
        F.count(F.lit(1)).alias("late_steps"),
        hours_one_decimal(exact_sum(micros_between(F.col("planned_finish"), now))).alias("total_hours_overdue"),
        F.min("planned_finish").alias("oldest_planned_finish"),
    )


# (child table, column, parent table) for every reference between the shop's tables.
REFERENCES = (
    ("order_items", "order_id", "shop_orders"),
    ("order_items", "product_id", "catalog"),
    ("order_items", "material_id", "catalog"),
    ("route_steps", "order_item_id", "order_items"),
    ("route_steps", "operation_id", "operations"),
    ("route_steps", "workshop_id", "workshops"),
    ("operation_logs", "route_step_id", "route_steps"),
    ("operation_logs", "equipment_id", "equipment"),
    ("operation_logs", "operator_id", "users"),
    ("equipment", "workshop_id", "workshops"),
    ("shop_orders", "customer_id", "customers"),
    ("order_status_history", "order_id", "shop_orders"),
    ("order_status_history", "changed_by", "users"),
)


def referential_integrity_report(t) -> DataFrame:
    """Per reference: child rows with a value, and those whose parent is missing.

    Child values are counted per distinct value first, so the check against the
    parent ids joins one row per value (a heavily repeated value costs nothing extra).
    """
    parts = []
    for child, col, parent in REFERENCES:
        values = (
            getattr(t, child).where(F.col(col).isNotNull())
            .groupBy(F.col(col).alias("v")).agg(F.count(F.lit(1)).alias("n"))
        )
        ids = getattr(t, parent).select(F.col("id").alias("v"), F.lit(True).alias("hit"))
        parts.append(
            values.join(ids, "v", "left").agg(
                F.lit(f"{child}.{col}").alias("reference"),
                F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("child_rows"),
                F.coalesce(F.sum(F.when(F.col("hit").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("orphan_rows"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def step_duration_model(t) -> DataFrame:
    """Learned duration per operation from finished steps with timed records.

    For every finished step the actual minutes are the sum of its valid record
    intervals. Per operation the model keeps the approximate median ratio of actual
    to planned minutes (steps with a positive plan) and the median actual minutes,
    with their sample counts. Medians are mergeable quantile summaries, so the
    model is a partial aggregate over any number of steps.
    """
    actual = actual_per_step(t.operation_logs).where(F.col("timed") > 0)
    done = (
        t.route_steps.where(F.col("status") == "DONE")
        .select(F.col("id").alias("route_step_id"), "operation_id", "planned_minutes")
        .join(actual, "route_step_id")
        .select(
            "operation_id",
            (F.col("micros").cast("double") / F.lit(60_000_000.0)).alias("minutes"),
            F.when(F.col("planned_minutes") > 0,
                   F.col("micros").cast("double") / F.lit(60_000_000.0) / F.col("planned_minutes")).alias("ratio"),
        )
    )
    return done.groupBy("operation_id").agg(
        F.count(F.lit(1)).alias("samples"),
        F.percentile_approx("minutes", 0.5, 10_000).alias("median_minutes"),
        F.count("ratio").alias("ratio_samples"),
        F.percentile_approx("ratio", 0.5, 10_000).alias("median_ratio"),
    )


def with_estimate(steps: DataFrame, operations: DataFrame, model: DataFrame, prior_weight: float = 5) -> DataFrame:
    """The given steps with default_minutes, the model's columns, estimated_minutes and basis.

    A learned value counts with weight n / (n + `prior_weight`), n being the finished
    steps it comes from; what was planned has the rest. For a step with a positive plan
    that is plan x (weighted mean of the median ratio and 1), for any other the weighted
    mean of the median minutes and the planned or default minutes, 0 if there are none.
    `basis` names what was used.
    """
    ops = operations.select(F.col("id").alias("operation_id"), "default_minutes")
    rows = steps.join(ops, "operation_id", "left").join(model, "operation_id", "left")
    planned, prior = F.col("planned_minutes") > 0, F.coalesce("planned_minutes", "default_minutes").cast("double")

    def blend(learned: str, count: str, known: Column) -> Column:
        weight = F.col(count) / (F.col(count) + F.lit(float(prior_weight)))
        return F.coalesce(weight * F.col(learned) + (1 - weight) * known, known)

    estimate = (
        F.when(planned, F.col("planned_minutes") * blend("median_ratio", "ratio_samples", F.lit(1.0)))
        .when(F.col("median_minutes").isNotNull(), blend("median_minutes", "samples", F.coalesce(prior, F.lit(0.0))))
        .otherwise(prior)
    )
    basis = (
        F.when(planned & F.col("median_ratio").isNotNull(), "learned_ratio")
        .when(~F.coalesce(planned, F.lit(False)) & F.col("median_minutes").isNotNull(), "learned_median")
        .when(F.col("planned_minutes").isNotNull(), "planned")
        .when(F.col("default_minutes").isNotNull(), "default").otherwise("none")
    )
    return rows.withColumns({"estimated_minutes": estimate, "basis": basis})


def estimate_step_minutes(steps: DataFrame, operations: DataFrame, model: DataFrame,
                          prior_weight: float = 5) -> DataFrame:
    """Estimated minutes for the given steps, what they rest on and how many samples."""
    return with_estimate(steps, operations, model, prior_weight).select(
        F.col("id").alias("route_step_id"), "order_item_id", "operation_id", "planned_minutes", "default_minutes",
        "estimated_minutes", "basis", F.coalesce(F.col("samples"), F.lit(0)).cast("long").alias("samples"),
    )


def step_duration_estimate(t, prior_weight: float = 5) -> DataFrame:
    """Estimated minutes for every open step (status set and not DONE), learned from
    finished steps, to replace planned or default minutes in costing."""
    open_ = t.route_steps.where(F.col("status").isNotNull() & (F.col("status") != "DONE"))
    return estimate_step_minutes(open_, t.operations, step_duration_model(t), prior_weight)


def wip_cost_by_order_learned(t, rate: int = 1500, prior_weight: float = 5) -> DataFrame:
    """Work-in-progress cost per active order with learned step durations.

    Same orders and steps as `reports.wip_cost_by_order`, but each open step counts
    its estimate from `step_duration_estimate` (0 when nothing is known) instead of
    its planned or default minutes. Minutes stay fractional; hours are rounded to
    two decimals and cost to a whole number, half away from zero.
    """
    known = t.route_steps.join(t.operations.select(F.col("id").alias("operation_id")), "operation_id", "left_semi")
    minutes = F.when(F.col("status") != "DONE", F.coalesce(F.col("estimated_minutes"), F.lit(0.0)).cast("decimal(28,9)"))
    per_item = (
        with_estimate(known, t.operations, step_duration_model(t), prior_weight)
        .groupBy("order_item_id")
        .agg(F.sum(minutes).alias("minutes"))
    )
    active = t.shop_orders.where(F.col("status").isin("PLANNED", "IN_PROGRESS")).select(
        F.col("id").alias("order_id")
    )
    items = t.order_items.select(F.col("id").alias("order_item_id"), "order_id").join(active, "order_id", "left_semi")
    m = F.col("remaining_minutes")
    return (
        per_item.join(items, "order_item_id")
        .groupBy("order_id")
        .agg(F.sum("minutes").cast("double").alias("remaining_minutes"))  # an exact sum
        .select(
            "order_id", "remaining_minutes",
            F.round(m / 60.0, 2).alias("remaining_hours"),
            F.lit(int(rate)).cast("int").alias("rate_rub_per_hour"),
            F.round(m * F.lit(float(rate)) / 60.0, 0).cast("long").alias("cost_rub"),
        )
        .orderBy(F.col("cost_rub").desc_nulls_first(), "order_id")
    )
