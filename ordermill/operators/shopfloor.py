"""Shop-floor analytics over operation records: machine busy time and concurrency,
operator workload, plan against actual, and duration percentiles.

A record's interval is [started_at, finished_at), used only when both times are
present and finished_at is later. Per-machine timelines are cut into UTC hours so a
machine that carries a large share of all records is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.exprs import MICROS_PER_HOUR, exact_sum, idiv, micros_between


def _epoch():
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def valid_interval() -> Column:
    s, f = F.col("started_at"), F.col("finished_at")
    return s.isNotNull() & f.isNotNull() & (f > s)


def interval_micros() -> Column:
    return F.when(valid_interval(), micros_between(F.col("started_at"), F.col("finished_at")))


def hourly_busy_runs(logs: DataFrame, key: str = "equipment_id") -> DataFrame:
    """Busy runs per `key` (machine or operator) and UTC hour: (key, day, s, e, n).

    Intervals are split at full hours; within one (key, hour) the sorted pieces are
    merged by comparing each start with the running maximum of earlier ends, so
    overlapping or touching records form one run. Hours keep the groups that are sorted
    small even for a machine with very many records. s and e are microseconds since
    1970; n counts the records whose first piece of the day lies in the run, so that the
    sum over a day is the number of records that touch it.
    """
    start, end = (micros_between(_epoch(), F.col(c)) for c in ("started_at", "finished_at"))
    records = logs.where(F.col(key).isNotNull() & valid_interval()).select(
        key, start.alias("start"), end.alias("end"), _hour(start).alias("first"), _hour(end - 1).alias("last")
    )
    pieces = records.select("*", F.explode(F.sequence("first", "last")).alias("hour")).select(
        key, "hour",
        F.greatest("start", F.col("hour") * MICROS_PER_HOUR).alias("s"),
        F.least("end", (F.col("hour") + 1) * MICROS_PER_HOUR).alias("e"),
        ((F.col("hour") == F.col("first")) | (F.col("hour") % 24 == 0)).cast("int").alias("opens_day"),
    )
    w = Window.partitionBy(key, "hour").orderBy("s", "e")
    prev_end = F.max("e").over(w.rowsBetween(Window.unboundedPreceding, -1))
    marked = pieces.withColumn(
        "new_run", F.when(prev_end.isNull() | (F.col("s") > prev_end), 1).otherwise(0)
    ).withColumn("run", F.sum("new_run").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    runs = marked.groupBy(key, "hour", "run").agg(
        F.min("s").alias("s"), F.max("e").alias("e"), F.sum("opens_day").alias("n")
    )
    day = F.date_from_unix_date(F.floor(F.col("hour") / 24).cast("int"))
    return runs.select(key, day.alias("day"), "s", "e", "n")


def _hour(micros: Column) -> Column:
    """Number of the hour since 1970, rounded down for earlier times too."""
    return idiv(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)), MICROS_PER_HOUR)


def daily_busy_minutes(logs: DataFrame, key: str) -> DataFrame:
    """Busy minutes per `key` and UTC day, overlapping records counted once."""
    return hourly_busy_runs(logs, key).groupBy(key, "day").agg(
        (exact_sum(F.col("e") - F.col("s")).cast("double") / F.lit(60_000_000.0)).alias("busy_minutes"),
        F.sum("n").cast("long").alias("logs"),
    )


def equipment_daily_busy_minutes(logs: DataFrame) -> DataFrame:
    """Minutes each machine was busy per UTC day, overlapping records counted once."""
    return daily_busy_minutes(logs, "equipment_id")


def operator_daily_busy_minutes(logs: DataFrame) -> DataFrame:
    """Minutes each operator was busy per UTC day: the union of their record
    intervals, so parallel records on several machines count once."""
    return daily_busy_minutes(logs, "operator_id")


def equipment_idle_gaps(logs: DataFrame) -> DataFrame:
    """Idle time between busy runs per machine and UTC day, for maintenance windows.

    One row per (machine, day) with busy time. runs counts the merged busy runs;
    idle_minutes is the time between the first run's start and the last run's end
    not covered by any run; longest_gap_minutes is the longest such gap (NULL with a
    single run); first_start and last_end bound the day's busy time.
    """
    runs = hourly_busy_runs(logs)
    by_day = Window.partitionBy("equipment_id", "day").orderBy("s")
    idle = F.col("s") - F.lag("e").over(by_day)  # 0 where a run goes on over a full hour
    gaps = runs.withColumn("idle", idle).withColumn("gap", F.when(F.col("idle") > 0, F.col("idle")))
    return gaps.groupBy("equipment_id", "day").agg(
        F.count_if(F.col("idle").isNull() | (F.col("idle") > 0)).alias("runs"),
        (F.coalesce(exact_sum(F.col("gap")), F.lit(0)).cast("double") / F.lit(60_000_000.0)).alias("idle_minutes"),
        (F.max("gap").cast("double") / F.lit(60_000_000.0)).alias("longest_gap_minutes"),
        F.timestamp_add("MICROSECOND", F.min("s"), _epoch()).alias("first_start"),
        F.timestamp_add("MICROSECOND", F.max("e"), _epoch()).alias("last_end"),
    )


def equipment_peak_concurrency(logs: DataFrame, bucket: str = "hour") -> DataFrame:
    """Per machine, the most records running at one instant and the earliest such instant.

    Starts count +1 and ends -1 (ends first at equal times, as intervals are half
    open). The running count is computed per (machine, time bucket) from a
    carried-in count: the net of all earlier buckets, summed over a per-machine
    series of buckets. Hour buckets spread even a burst on one busy machine over
    many tasks; the carried-in series has one row per busy bucket.
    """
    iv = logs.where(F.col("equipment_id").isNotNull() & valid_interval())
    events = iv.select(
        "equipment_id",
        F.explode(
            F.array(
                F.struct(F.col("started_at").alias("ts"), F.lit(1).alias("delta")),
                F.struct(F.col("finished_at").alias("ts"), F.lit(-1).alias("delta")),
            )
        ).alias("ev"),
    ).select("equipment_id", "ev.ts", "ev.delta", F.date_trunc(bucket, "ev.ts").alias("bucket"))
    per_bucket = events.groupBy("equipment_id", "bucket").agg(F.sum("delta").alias("net"))
    carry = per_bucket.select(
        "equipment_id", "bucket",
        F.coalesce(
            F.sum("net").over(
                Window.partitionBy("equipment_id").orderBy("bucket")
                .rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("carry"),
    )
    w = (
        Window.partitionBy("equipment_id", "bucket").orderBy("ts", "delta")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running = events.join(carry, ["equipment_id", "bucket"]).select(
        "equipment_id", "ts", (F.col("carry") + F.sum("delta").over(w)).alias("running")
    )
    return running.groupBy("equipment_id").agg(
        F.max("running").cast("long").alias("peak"),
        F.min_by(F.col("ts"), F.struct(-F.col("running"), F.col("ts"))).alias("peak_at"),
    )


def operator_workload(logs: DataFrame, users: DataFrame) -> DataFrame:
    """Per operator id: records, done and reworked records, and minutes worked."""
    per_op = (
        logs.where(F.col("operator_id").isNotNull())
        .groupBy("operator_id")
        .agg(
            F.count(F.lit(1)).alias("logs"),
            F.count_if(F.col("status") == "DONE").alias("done_logs"),
            F.count_if(F.col("status") == "REWORK").alias("rework_logs"),
            exact_sum(interval_micros()).alias("micros"),
        )
    )
    names = users.select(F.col("id").alias("operator_id"), "full_name")
    return per_op.join(names, "operator_id", "left").select(
        "operator_id", "full_name",
        F.col("logs").cast("long"), F.col("done_logs").cast("long"),
        F.col("rework_logs").cast("long"),
        (F.coalesce(F.col("micros"), F.lit(0)).cast("double") / F.lit(60_000_000.0)).alias("worked_minutes"),
    )


def actual_per_step(logs: DataFrame) -> DataFrame:
    """Per step: all attempts, number of valid intervals and their total microseconds."""
    return logs.groupBy("route_step_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(valid_interval()).alias("timed"),
        exact_sum(interval_micros()).alias("micros"),
    )


def step_plan_vs_actual(steps: DataFrame, logs: DataFrame) -> DataFrame:
    """Planned against actual minutes for finished steps that have timed records."""
    done = steps.where((F.col("status") == "DONE") & F.col("planned_minutes").isNotNull()).select(
        F.col("id").alias("route_step_id"), "planned_minutes"
    )
    actual = actual_per_step(logs).where(F.col("timed") > 0)
    minutes = F.col("micros").cast("double") / F.lit(60_000_000.0)
    return done.join(actual, "route_step_id").select(
        "route_step_id", "planned_minutes",
        minutes.alias("actual_minutes"),
        F.col("attempts").cast("long"),
        F.when(F.col("planned_minutes") != 0, minutes / F.col("planned_minutes")).alias("deviation_ratio"),
    )


def operation_duration_percentiles(logs: DataFrame, steps: DataFrame, operations: DataFrame,
                                   accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of actual minutes per operation name.

    `percentile_approx` keeps a mergeable quantile summary per group, so it is a
    partial aggregate; with the default accuracy the rank error is 1/10,000 of the
    group size.
    """
    timed = logs.where(F.col("started_at").isNotNull() & F.col("finished_at").isNotNull()).select(
        "route_step_id",
        (micros_between(F.col("started_at"), F.col("finished_at")) / F.lit(60_000_000.0)).alias("m"),
    )
    st = steps.select(F.col("id").alias("route_step_id"), "operation_id")
    ops = operations.select(F.col("id").alias("operation_id"), F.col("name").alias("operation"))
    q = F.percentile_approx("m", F.array(F.lit(0.5), F.lit(0.9)), accuracy)
    return (
        timed.join(st, "route_step_id").join(ops, "operation_id")
        .groupBy("operation")
        .agg(F.count(F.lit(1)).alias("done_count"), q.alias("q"))
        .select("operation", "done_count", F.col("q")[0].alias("p50_minutes"), F.col("q")[1].alias("p90_minutes"))
    )


def rework_rate_by_operation(logs: DataFrame, steps: DataFrame, operations: DataFrame) -> DataFrame:
    """Per operation name: operation records, reworked ones and the reworked share,
    to find unstable processes. Records are counted per step first, so only one row
    per step meets the join with the steps table."""
    per_step = logs.groupBy("route_step_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("status") == "REWORK").alias("r")
    )
    st = steps.select(F.col("id").alias("route_step_id"), "operation_id")
    ops = operations.select(F.col("id").alias("operation_id"), F.col("name").alias("operation"))
    return (
        per_step.join(st, "route_step_id").join(ops, "operation_id")
        .groupBy("operation")
        .agg(F.sum("n").cast("long").alias("logs"), F.sum("r").cast("long").alias("rework_logs"))
        .withColumn("rework_share", F.col("rework_logs") / F.col("logs"))
    )
