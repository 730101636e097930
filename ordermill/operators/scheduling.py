"""A plan for the open production steps on the shop's machines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.exprs import idiv, ts_literal
from ordermill.functions.positions import with_running_total
from ordermill.sources.schemas import ACTIVE_STATUSES


def _steps_to_plan(t) -> DataFrame:
    """Unfinished steps of active orders with their minutes, and their place in the line as
    `wave`: steps with a line's smallest step number are in wave 1, and so on."""
    operations = t.operations.select(F.col("id").alias("operation_id"), "default_minutes")
    orders = t.shop_orders.where(F.col("status").isin(*ACTIVE_STATUSES)).select(F.col("id").alias("order_id"), "priority", "due_date")
    lines = t.order_items.select(F.col("id").alias("order_item_id"), "order_id").join(orders, "order_id")
    minutes = F.greatest(F.coalesce("planned_minutes", "default_minutes", F.lit(0)), F.lit(0)).cast("long")
    return (
        t.route_steps.where(F.col("status") != "DONE")
        .join(operations, "operation_id")
        .join(lines, "order_item_id")
        .select(
            F.col("id").alias("route_step_id"), "order_id", "order_item_id", "workshop_id", "priority", "due_date",
            minutes.alias("minutes"), F.dense_rank().over(Window.partitionBy("order_item_id").orderBy("step_no")).alias("wave"),
        )
    )


def production_schedule(t, as_of) -> DataFrame:
    """Machine, start and finish of every open step of the active orders, from `as_of` on, and
    when each order will be finished.

    Work goes in waves: all first steps, then all second ones, so a step never starts before
    the earlier ones of its line are finished. Within a wave the steps of a workshop form one
    queue, the most urgent orders first, that is cut into equal lengths for its machines:
    a step's machine follows from the minutes queued before it. No machine works longer than
    its share of the wave and one more step. Steps of workshops without machines, and those
    without a workshop, start with their wave and have no machine.
    """
    machines = t.equipment.where(F.col("workshop_id").isNotNull()).groupBy("workshop_id").agg(F.array_sort(F.collect_list("id")).alias("machines"))
    steps = _steps_to_plan(t).join(machines, "workshop_id", "left").checkpoint()

    shop = ["wave", "workshop_id"]
    urgency = [F.asc_nulls_last("priority"), F.asc_nulls_last("due_date"), F.asc("order_id"), F.asc("route_step_id")]
    queue = with_running_total(steps.where("machines is not null"), shop, urgency, "minutes", "queued")
    shares = queue.groupBy(*shop).agg(F.greatest(F.sum("minutes"), F.lit(1)).alias("wave_minutes"))
    # Steps of no length at the end of the queue belong to the last machine.
    place = F.least(idiv(F.col("queued") * F.size("machines"), F.col("wave_minutes")), F.size("machines") - 1)
    queue = queue.join(shares, shop).withColumn("equipment_id", F.get("machines", place.cast("int")))
    first = queue.groupBy("wave", "equipment_id").agg(F.min("queued").alias("first"))
    queue = queue.join(first, ["wave", "equipment_id"]).withColumn("start", F.col("queued") - F.col("first"))

    free = steps.where("machines is null").withColumn("equipment_id", F.lit(None).cast("long")).withColumn("start", F.lit(0).cast("long"))
    columns = ["route_step_id", "order_id", "order_item_id", "minutes", "equipment_id", "wave", "start"]
    placed = queue.select(*columns).unionByName(free.select(*columns)).checkpoint()

    # One row per wave, and as many waves as the longest route has steps.
    lengths = placed.groupBy("wave").agg(F.max(F.col("start") + F.col("minutes")).alias("length"))
    earlier = Window.orderBy("wave").rowsBetween(Window.unboundedPreceding, -1)
    waves = lengths.select("wave", F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("wave_start"))
    begin = F.col("wave_start") + F.col("start")
    timed = placed.join(waves, "wave").select(
        *columns[:5],
        F.timestamp_add("MINUTE", begin, ts_literal(as_of)).alias("start_at"),
        F.timestamp_add("MINUTE", begin + F.col("minutes"), ts_literal(as_of)).alias("finish_at"),
    )
    orders = timed.groupBy("order_id").agg(F.max("finish_at").alias("order_finish_at"))
    return timed.join(orders, "order_id").select(*columns[:5], "start_at", "finish_at", "order_finish_at")
