"""Alerts for orders that are deleted soon after a change of their status.

The stream keeps the few columns of status changes and deletions that matter and commits them
once per micro-batch. Alerts are derived on read: each change meets the one deletion of its
order, so an order with very many changes costs no more than its rows, and a request that
arrives late still counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.exprs import micros_between
from ordermill.operators import commands as C
from ordermill.sources import fs
from ordermill.sources.schemas import ROUTE_ORDER_DELETE
from ordermill.streaming.common import batch_path, committed_batches, trigger_kwargs

WINDOW_DAYS = 30
DAY = 86_400_000_000
STEPS = "order_id long, seq long, at timestamp_ntz, actor_id long, deleted boolean, status string"


def start_deletion_watch(requests: DataFrame, out_root: str, checkpoint: str, available_now: bool = True, interval: str | None = None):
    """Follow valid status changes and deletions of orders over a stream of requests."""
    deletes = requests.where((F.col("route") == ROUTE_ORDER_DELETE) & F.col("order_id").isNotNull())
    deletes = deletes.select("order_id", "seq", F.col("received_at").alias("at"), "actor_id", F.lit(True).alias("deleted"), F.lit(None).cast("string").alias("status"))
    changes = C.status_changes(requests).where(F.col("body_outcome").isNull() & F.col("order_id").isNotNull())
    changes = changes.select("order_id", "seq", F.col("received_at").alias("at"), "actor_id", F.lit(False).alias("deleted"), F.col("new_status").alias("status"))

    def commit(batch: DataFrame, batch_id: int) -> None:
        fs.write_once(batch, batch_path(f"{out_root}/steps", batch_id))

    stream = deletes.unionByName(changes).writeStream.foreachBatch(commit).option("checkpointLocation", checkpoint)
    return stream.trigger(**trigger_kwargs(available_now, interval)).start()


def deletion_alerts(spark: SparkSession, orders: DataFrame, out_root: str, window_days: int = WINDOW_DAYS) -> DataFrame:
    """First deletions of known orders whose last status change before them, by seq, was
    received at most `window_days` earlier. One row per order."""
    root = f"{out_root}/steps"
    steps = spark.read.schema(STEPS).parquet(root) if committed_batches(spark, root) else spark.createDataFrame([], STEPS)
    first = steps.where("deleted").groupBy("order_id").agg(F.min_by(F.struct("seq", "at", "actor_id"), "seq").alias("gone"))
    first = first.join(orders.select(F.col("id").alias("order_id")), "order_id", "left_semi")
    last = (
        steps.where("NOT deleted").join(first, "order_id").where(F.col("seq") < F.col("gone.seq"))
        .groupBy("order_id").agg(F.max_by(F.struct("seq", "at", "actor_id", "status", "gone"), "seq").alias("last"))
    )
    soon = micros_between(F.col("last.at"), F.col("last.gone.at")) <= window_days * DAY
    return last.where(soon).select(
        "order_id", F.col("last.gone.seq").alias("delete_seq"), F.col("last.gone.at").alias("deleted_at"),
        F.col("last.gone.actor_id").alias("deleted_by"), F.col("last.seq").alias("change_seq"),
        F.col("last.at").alias("changed_at"), F.col("last.actor_id").alias("changed_by"), "last.status",
    )
