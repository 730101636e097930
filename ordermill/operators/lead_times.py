"""Where orders lose time: waiting, work and idle time per order, and machines that slowed down."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.exprs import MICROS_PER_HOUR, MICROS_PER_MINUTE, micros_between, ts_literal
from ordermill.functions.positions import with_running_total
from ordermill.operators.shopfloor import hourly_busy_runs, interval_micros, valid_interval

MIN_RECORDS = 20


def order_time_breakdown(t) -> DataFrame:
    """Lead time of every order that was ever DONE, split into the wait for its first
    operation, the time at least one operation was going on, and the rest.

    Work before the order was made or after it was first DONE does not count.
    """
    done = t.order_status_history.where("status = 'DONE'").groupBy("order_id").agg(F.min("changed_at").alias("done_at"))
    orders = t.shop_orders.select(F.col("id").alias("order_id"), "created_at").join(done, "order_id").where("done_at > created_at")
    lines = t.order_items.select(F.col("id").alias("order_item_id"), "order_id")
    steps = t.route_steps.select(F.col("id").alias("route_step_id"), "order_item_id").join(lines, "order_item_id")
    records = t.operation_logs.where(valid_interval()).select("route_step_id", "started_at", "finished_at")
    inside = records.join(steps, "route_step_id").join(orders, "order_id").select(
        "order_id", F.greatest("started_at", "created_at").alias("started_at"), F.least("finished_at", "done_at").alias("finished_at")
    )
    work = hourly_busy_runs(inside, "order_id").groupBy("order_id").agg(F.min("s").alias("first"), F.sum(F.col("e") - F.col("s")).alias("work"))
    lead = micros_between(F.col("created_at"), F.col("done_at"))
    queue = F.coalesce(F.col("first") - micros_between(ts_literal("1970-01-01"), F.col("created_at")), lead)
    times = orders.join(work, "order_id", "left").select(
        "order_id", "created_at", "done_at", lead.alias("lead"), queue.alias("queue"), F.coalesce("work", F.lit(0)).alias("work")
    )
    times = times.withColumn("idle", F.col("lead") - F.col("queue") - F.col("work"))
    hours = [(F.col(part) / F.lit(float(MICROS_PER_HOUR))).alias(f"{part}_hours") for part in ("lead", "queue", "work", "idle")]
    return times.select("order_id", "created_at", "done_at", *hours)


def machine_slowdowns(t, least: int = MIN_RECORDS) -> DataFrame:
    """When each machine began to take longer than planned: the moment that best parts its
    records into faster earlier and slower later ones, by actual over planned minutes.

    The score is the difference of the two means in standard deviations, weighted by how
    many records lie on either side, at least `least`. Machines that never slowed down are
    absent. A busy machine's records are spread over many tasks.
    """
    plans = t.route_steps.where("planned_minutes > 0").select(F.col("id").alias("route_step_id"), "planned_minutes")
    records = t.operation_logs.where(F.col("equipment_id").isNotNull() & valid_interval())
    ratio = interval_micros() / F.lit(float(MICROS_PER_MINUTE)) / F.col("planned_minutes")
    records = records.join(plans, "route_step_id").select("equipment_id", "started_at", "id", ratio.alias("ratio"), F.lit(1).alias("one"))
    # However many records there are, a machine makes only so many in a week.
    sums = with_running_total(
        records, ["equipment_id"], [F.col("started_at"), F.col("id")], ["ratio", "one"], ["sum", "k"], part=F.trunc("started_at", "week")
    )
    k, n = F.col("k"), F.col("k_all")
    before, after = F.col("sum") / k, (F.col("sum_all") - F.col("sum")) / (n - k)
    weight = F.sqrt(k * (n - k) / n)
    # All splits of a machine are measured in the same deviation, so the best one is known without it.
    split = F.struct(((after - before) * weight).alias("gain"), (-k).alias("earliest"), "started_at", before.alias("before"), after.alias("after"), weight.alias("weight"))
    machines = sums.groupBy("equipment_id").agg(
        F.max(F.when((k >= least) & (n - k >= least), split)).alias("best"),
        F.stddev_pop("ratio").alias("spread"), (F.max("ratio") > F.min("ratio")).alias("varies"),
    )
    return machines.where("varies and best.gain > 0").select(
        "equipment_id", F.col("best.started_at").alias("changed_at"), F.col("best.before").alias("ratio_before"), F.col("best.after").alias("ratio_after"),
        ((F.col("best.after") - F.col("best.before")) / F.col("spread") * F.col("best.weight")).alias("score"),
    )
