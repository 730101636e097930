"""Continuous order intake and status changes from the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermill.operators import commands as C
from ordermill.sources import fs
from ordermill.sources.schemas import ORDER_COLUMNS, ROUTE_ORDER_FORM, SCHEMAS
from ordermill.streaming.common import (
    batch_path,
    latest,
    latest_before,
    read_batches,
    run,
    trigger_kwargs,
)

INTAKE_OUTCOMES = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("outcome", T.StringType()),
    T.StructField("new_order_id", T.LongType()), T.StructField("created_at", T.TimestampNTZType()),
])
STATUS_OUTCOMES = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("order_id", T.LongType()),
    T.StructField("outcome", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])


def fixed_id_base(spark: SparkSession, out_root: str, compute) -> int:
    """The id base of a stream, fixed for its whole life: computed once on the first
    start and stored beside the outputs, then read back on every restart."""
    path = f"{out_root.rstrip('/')}/_id_base"
    if not fs.exists(spark, path):
        fs.write_once(spark.createDataFrame([(int(compute()),)], "id_base long"), path)
    return int(spark.read.parquet(path).first()["id_base"])


def start_order_intake(requests: DataFrame, orders: DataFrame, request_log: DataFrame,
                       out_root: str, checkpoint: str, available_now: bool = True,
                       interval: str | None = None):
    """Run order intake over a stream of request-log rows.

    Each micro-batch parses, validates and normalises its order-form requests and
    commits its outcomes and new orders to `batch_id=N` folders under `out_root`
    (append only; a replayed batch finds its folders committed and writes nothing).
    New ids are a fixed base plus seq, the base lying above every starting order id
    and every order id named in `request_log`.
    """
    spark = requests.sparkSession
    base = fixed_id_base(
        spark, out_root,
        lambda: max(
            orders.agg(F.max("id")).first()[0] or 0,
            request_log.agg(F.max("order_id")).first()[0] or 0,
        ),
    )
    forms = requests.where(F.col("route") == ROUTE_ORDER_FORM)

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = C.order_intake_rows(batch, F.lit(base).cast("long")).persist()
        outcomes, new_orders = C.order_intake_outputs(rows)
        fs.write_once(outcomes, batch_path(f"{out_root}/outcomes", batch_id))
        fs.write_once(new_orders, batch_path(f"{out_root}/orders", batch_id))
        rows.unpersist()

    q = (
        forms.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_kwargs(available_now, interval))
        .start()
    )
    return q


def intake_outcomes(spark: SparkSession, out_root: str) -> DataFrame:
    return read_batches(spark, f"{out_root}/outcomes", INTAKE_OUTCOMES)


def intake_orders(spark: SparkSession, orders: DataFrame, out_root: str) -> DataFrame:
    """The orders table: the starting snapshot plus every appended batch."""
    appended = read_batches(spark, f"{out_root}/orders", SCHEMAS["shop_orders"])
    return orders.select(*ORDER_COLUMNS).unionByName(appended)


def start_status_updates(requests: DataFrame, orders: DataFrame, out_root: str, checkpoint: str,
                         available_now: bool = True, interval: str | None = None):
    """Apply status-change requests continuously; returns the two streaming queries.

    Outcomes depend only on the body and the starting snapshot, so one query writes
    them batch by batch. The other keeps, in Spark's checkpointed state store, the
    highest-seq ok change of every order (`max_by` over seq), so a change that
    arrives late with a lower seq never wins; each batch commits a full orders
    snapshot: the previous snapshot with that batch's changed orders replaced.
    """
    outcomes = C.status_update_outcomes(requests, orders)

    def write_outcomes(batch: DataFrame, batch_id: int) -> None:
        fs.write_once(batch, batch_path(f"{out_root}/outcomes", batch_id))

    # Changes of unknown orders may stay in the state: the snapshot join drops them.
    last = (
        C.status_changes(requests).where(F.col("body_outcome").isNull() & F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.max_by(F.struct("new_status", "received_at", "seq"), F.col("seq")).alias("u"))
        .select(
            F.col("order_id").alias("id"), F.col("u.new_status").alias("new_status"),
            F.col("u.received_at").alias("new_updated_at"), F.col("u.seq").alias("last_seq"),
        )
    )

    def write_snapshot(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        target = batch_path(f"{out_root}/snapshots", batch_id)
        if fs.exists(spark, target):
            return
        prev_path = latest_before(spark, f"{out_root}/snapshots", batch_id)
        prev = orders if prev_path is None else spark.read.schema(SCHEMAS["shop_orders"]).parquet(prev_path)
        merged = (
            prev.join(changed, "id", "left")
            .withColumn("status", F.coalesce(F.when(F.col("last_seq").isNotNull(), F.col("new_status")), F.col("status")))
            .withColumn("updated_at", F.when(F.col("last_seq").isNotNull(), F.col("new_updated_at")).otherwise(F.col("updated_at")))
            .select(*ORDER_COLUMNS)
        )
        fs.write_once(merged, target)

    trig = trigger_kwargs(available_now, interval)
    q1 = (
        outcomes.writeStream.foreachBatch(write_outcomes)
        .option("checkpointLocation", f"{checkpoint}/outcomes").trigger(**trig).start()
    )
    q2 = (
        last.writeStream.outputMode("update").foreachBatch(write_snapshot)
        .option("checkpointLocation", f"{checkpoint}/state").trigger(**trig).start()
    )
    return q1, q2


def status_outcomes(spark: SparkSession, out_root: str) -> DataFrame:
    return read_batches(spark, f"{out_root}/outcomes", STATUS_OUTCOMES)


def status_snapshot(spark: SparkSession, orders: DataFrame, out_root: str) -> DataFrame:
    path = latest(spark, f"{out_root}/snapshots")
    return orders if path is None else spark.read.schema(SCHEMAS["shop_orders"]).parquet(path)


def run_all(*queries):
    for q in queries:
        run(q)
