"""Live figures kept current while rows stream in: machine load, daily intake counts
and the dashboard record.

Each job is a streaming aggregation whose state lives in Spark's checkpointed state
store; in update mode each micro-batch yields only the keys it changed, with their
full current values, and commits just those rows as one batch folder. Readers take
each key's row from the newest batch. A restart resumes from the checkpoint, and a
replayed batch whose folder exists is skipped, so no row is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermill.functions import json_fields as J
from ordermill.operators import commands as C
from ordermill.operators import dashboard as D
from ordermill.operators.intake import lenient_outcome
from ordermill.operators.reports import equipment_load_from_counts, machine_log_counts
from ordermill.sources.schemas import (
    ROUTE_ORDER_DELETE,
    ROUTE_ORDER_FORM,
    ROUTE_STATUS_UPDATE,
    ROUTE_USER_CREATE,
    ROUTE_USER_DELETE,
)
from ordermill.streaming.common import commit_changes, read_latest_by_key, trigger_kwargs

MACHINE_COUNTS = T.StructType([
    T.StructField("equipment_id", T.LongType()), T.StructField("active_ops", T.LongType()),
    T.StructField("total_logs", T.LongType()),
])
DAILY_COUNTS = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("requests", T.LongType()),
    T.StructField("accepted", T.LongType()),
])
FACTS = T.StructType([
    T.StructField("fact_key", T.StringType()), T.StructField("kind", T.StringType()),
    T.StructField("k_long", T.LongType()), T.StructField("k_str", T.StringType()),
    T.StructField("n", T.LongType()), T.StructField("min_seq", T.LongType()),
    T.StructField("max_seq", T.LongType()), T.StructField("status", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
])


def start_keyed(agg: DataFrame, root: str, checkpoint: str, available_now: bool, interval):
    """Start a streaming aggregation that commits the keys each micro-batch changed."""
    def commit(batch: DataFrame, batch_id: int) -> None:
        commit_changes(batch, root, batch_id)

    return (
        agg.writeStream.outputMode("update").foreachBatch(commit)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_kwargs(available_now, interval))
        .start()
    )


# --- machine load ----------------------------------------------------------------------

def start_equipment_load(logs: DataFrame, out_root: str, checkpoint: str,
                         available_now: bool = True, interval: str | None = None):
    """Per-machine record counts over a stream of operation records."""
    counts = machine_log_counts(logs).select(
        "equipment_id", F.col("active_ops").cast("long"), F.col("total_logs").cast("long")
    )
    return start_keyed(counts, f"{out_root}/machine_counts", checkpoint, available_now, interval)


def equipment_load_now(spark: SparkSession, equipment: DataFrame, workshops: DataFrame, out_root: str) -> DataFrame:
    counts = read_latest_by_key(spark, f"{out_root}/machine_counts", MACHINE_COUNTS, ["equipment_id"])
    return equipment_load_from_counts(equipment, workshops, counts)


# --- daily intake counts ---------------------------------------------------------------

def start_intake_daily_counts(requests: DataFrame, out_root: str, checkpoint: str,
                              available_now: bool = True, interval: str | None = None):
    """Order-form requests and accepted ones per UTC day of arrival; late rows count
    toward their own day (no watermark, so no day is ever closed)."""
    forms = J.with_body_fields(requests.where(F.col("route") == ROUTE_ORDER_FORM), ("name", "tel"))
    accepted = lenient_outcome() == "ok"
    daily = (
        forms.groupBy(F.to_date("received_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("requests"), F.count_if(accepted).alias("accepted"))
    )
    return start_keyed(daily, f"{out_root}/daily", checkpoint, available_now, interval)


def intake_daily_counts_now(spark: SparkSession, out_root: str) -> DataFrame:
    return read_latest_by_key(spark, f"{out_root}/daily", DAILY_COUNTS, ["day"])


# --- dashboard over the command log ----------------------------------------------------

def command_facts(requests: DataFrame) -> DataFrame:
    """Each request reduced to a keyed fact whose per-key aggregate is order-free:
    ok intakes (a count), valid status changes per order (last by seq), order deletes
    (first seq), user deletes other than of oneself (first seq) and valid account
    requests per username (last seq).

    The route decides the fact, so requests are read and parsed once. Facts of unknown
    orders or users are kept; `dashboard_from_facts` finds no row for them.
    """
    route, order, user = F.col("route"), F.col("order_id"), F.col("user_id")
    rules = (  # kind, condition, numeric key, text key
        ("intake", (route == ROUTE_ORDER_FORM) & (F.col("form_outcome") == "ok"), None, None),
        ("upd", (route == ROUTE_STATUS_UPDATE) & F.col("is_object") & ~F.col("status_absent") & order.isNotNull(), order, None),
        ("odel", (route == ROUTE_ORDER_DELETE) & order.isNotNull(), order, None),
        ("udel", (route == ROUTE_USER_DELETE) & user.isNotNull() & ~user.eqNullSafe(F.col("actor_id")), user, None),
        ("ucreate", (route == ROUTE_USER_CREATE) & F.col("is_object") & ~F.col("account_incomplete"), None, F.col("username")),
    )
    fact = F.coalesce(*[
        F.when(condition, F.struct(
            F.lit(kind).alias("kind"),
            (F.lit(None) if number is None else number).cast("long").alias("k_long"),
            (F.lit(None) if text is None else text).cast("string").alias("k_str"),
        ))
        for kind, condition, number, text in rules
    ])
    facts = C.parse_request_log(requests).select(
        fact.alias("fact"), "seq", F.struct(F.col("new_status").alias("status"), F.col("received_at").alias("ts")).alias("change")
    ).where(F.col("fact").isNotNull()).select("fact.*", "seq", "change")
    key = F.concat_ws(":", F.col("kind"), F.coalesce(F.col("k_long").cast("string"), F.col("k_str"), F.lit("")))
    return (
        facts.withColumn("fact_key", key)
        .groupBy("fact_key", "kind", "k_long", "k_str")
        .agg(
            F.count(F.lit(1)).alias("n"), F.min("seq").alias("min_seq"), F.max("seq").alias("max_seq"),
            F.max_by("change", "seq").alias("last"),
        )
        .select("fact_key", "kind", "k_long", "k_str", "n", "min_seq", "max_seq", "last.status", "last.ts")
    )


def dashboard_from_facts(orders: DataFrame, users: DataFrame, facts: DataFrame) -> DataFrame:
    """The dashboard record of the snapshots left after the requests behind `facts`."""
    kind = F.col("kind")
    upd = facts.where(kind == "upd").select(
        F.col("k_long").alias("id"), F.col("status").alias("u_status"), F.col("ts").alias("u_ts")
    )
    gone = facts.where(kind == "odel").select(F.col("k_long").alias("id"))
    final_orders = (
        orders.join(gone, "id", "left_anti").join(upd, "id", "left")
        .withColumn("status", F.when(F.col("u_ts").isNotNull(), F.col("u_status")).otherwise(F.col("status")))
        .withColumn("updated_at", F.when(F.col("u_ts").isNotNull(), F.col("u_ts")).otherwise(F.col("updated_at")))
    )
    new_orders = facts.where(kind == "intake").select(
        F.lit("NEW").alias("status"), F.lit(None).cast("timestamp_ntz").alias("created_at"),
        F.lit(None).cast("timestamp_ntz").alias("updated_at"), F.col("n"),
    )
    order_rows = final_orders.select("status", "created_at", "updated_at", F.lit(1).cast("long").alias("n")).unionByName(new_orders)

    deleted_users = facts.where(kind == "udel").select(F.col("k_long").alias("id"), F.col("min_seq").alias("freed"))
    holders = users.select("id", "username").join(deleted_users, "id", "left")
    creates = facts.where(kind == "ucreate").select(F.col("k_str").alias("username"), "max_seq")
    new_users = creates.join(holders, "username", "left").where(
        F.col("id").isNull() | (F.col("freed").isNotNull() & (F.col("max_seq") > F.col("freed")))
    )
    user_rows = users.join(deleted_users, "id", "left_anti").select(F.lit(1).cast("long").alias("n")).unionByName(
        new_users.select(F.lit(1).cast("long").alias("n"))
    )
    return D.dashboard_stats_weighted(order_rows, user_rows)


def start_dashboard(requests: DataFrame, out_root: str, checkpoint: str,
                    available_now: bool = True, interval: str | None = None):
    return start_keyed(command_facts(requests), f"{out_root}/facts", checkpoint, available_now, interval)


def dashboard_now(spark: SparkSession, orders: DataFrame, users: DataFrame, out_root: str) -> DataFrame:
    facts = read_latest_by_key(spark, f"{out_root}/facts", FACTS, ["fact_key"])
    return dashboard_from_facts(orders, users, facts)
