"""A stored orders table that takes batches of requests without being rewritten as a whole.

Orders lie in buckets by id, one folder each. A batch writes new folders for the buckets in
which it changes an order, and then a new list of the folders that make up the table. The list
appears in one step, so readers see the table before the batch or after it, never between,
and a batch that was stopped can be applied again. Folders of earlier versions stay as they
are, so that a query that still reads them can finish.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermill.operators import commands as C
from ordermill.sources import fs
from ordermill.sources.schemas import ORDER_COLUMNS, ROUTE_ORDER_DELETE, SCHEMAS

BUCKET_IDS = 1 << 16  # ids per bucket: new orders fill buckets of their own

_STORED = T.StructType([*SCHEMAS["shop_orders"].fields, T.StructField("last_seq", T.LongType())])


class OrderStore:
    """The stored table under `folder`; `create` makes a new one."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.bucket_ids, self.id_base = spark.read.parquet(f"{self.folder}/settings").select("bucket_ids", "id_base").first()

    @classmethod
    def create(cls, orders: DataFrame, folder: str, id_base: int, bucket_ids: int = BUCKET_IDS) -> OrderStore:
        """Store `orders`. An order created by a request gets the id `id_base` + seq, so the
        base must be no smaller than any id that exists or that a request names by mistake."""
        spark, folder = orders.sparkSession, folder.rstrip("/")
        settings = spark.range(1).select(F.lit(bucket_ids).cast("long").alias("bucket_ids"), F.lit(id_base).cast("long").alias("id_base"))
        fs.write_once(settings, f"{folder}/settings")
        store = cls(spark, folder)
        store._commit("00000000-start", orders.select(*ORDER_COLUMNS, F.lit(None).cast("long").alias("last_seq")), {})
        return store

    def versions(self) -> list[str]:
        """Complete versions, oldest first, named by number and batch."""
        return sorted(v for v in fs.list_dirs(self.spark, f"{self.folder}/versions") if v[0] != "_")

    def buckets(self) -> dict[int, str]:
        """Folder of each bucket in the newest version."""
        return dict(self.spark.read.parquet(f"{self.folder}/versions/{self.versions()[-1]}").select("bucket", "path").collect())

    def read(self, buckets: set[int] | None = None) -> DataFrame:
        """The orders as of the newest version, or those in some of its buckets. `last_seq` is
        the last request that created or changed an order."""
        paths = [path for bucket, path in sorted(self.buckets().items()) if buckets is None or bucket in buckets]
        return self.spark.read.schema(_STORED).parquet(*paths) if paths else self.spark.createDataFrame([], _STORED)

    def apply(self, api: DataFrame, batch: str) -> bool:
        """Apply a batch of requests as if one by one in seq order; batches come in that order
        too. `batch` names it: one that the table already contains changes nothing, and the
        result is False."""
        versions = self.versions()
        if any(v.partition("-")[2] == batch for v in versions):
            return False
        log = C.parse_request_log(api).checkpoint()
        changes, created = self._changes(log).checkpoint(), self._created(log)

        old = self.buckets()
        named = changes.select(self._bucket("id")).distinct()
        known = self.read(self._collected(named) & old.keys())
        changed = known.join(changes, "id", "left_semi").select(self._bucket("id"))
        touched = self._collected(changed.unionByName(created.select(self._bucket("id"))).distinct())

        rows = self.read(touched & old.keys()).unionByName(created).join(changes, "id", "left")
        update = F.col("update").isNotNull()
        replaced = {"status": "update.new_status", "updated_at": "update.received_at", "last_seq": "update.seq"}
        rows = rows.where(F.col("deleted").isNull()).select(*[
            F.when(update, F.col(replaced[c])).otherwise(F.col(c)).alias(c) if c in replaced else c for c in _STORED.names
        ])
        self._commit(f"{len(versions):08d}-{batch}", rows, {b: path for b, path in old.items() if b not in touched})
        return True

    def _bucket(self, column: str):
        return F.floor(F.col(column) / self.bucket_ids).alias("bucket")

    @staticmethod
    def _collected(buckets: DataFrame) -> set[int]:
        """Numbers of buckets: at most one for every folder of the table."""
        return {r.bucket for r in buckets.collect()}

    def _changes(self, log: DataFrame) -> DataFrame:
        """Per order id its first deletion and its last valid status change before that."""
        # What names an order before it was created finds nothing.
        log = log.where((F.col("order_id") <= self.id_base) | (F.col("seq") > F.col("order_id") - self.id_base))
        deleted = log.where(F.col("route") == ROUTE_ORDER_DELETE).groupBy("order_id").agg(F.min("seq").alias("deleted"))
        updates = C.status_changes(log).where("body_outcome is null").join(deleted, "order_id", "left")
        last = updates.where("deleted is null or seq < deleted").groupBy("order_id").agg(
            F.max_by(F.struct("new_status", "received_at", "seq"), "seq").alias("update")
        )
        return deleted.join(last, "order_id", "full").withColumnRenamed("order_id", "id")

    def _created(self, log: DataFrame) -> DataFrame:
        new = C.order_intake(log, F.lit(self.id_base))[1]
        return new.withColumn("last_seq", F.col("id") - self.id_base)

    def _commit(self, version: str, rows: DataFrame, kept: dict[int, str]) -> None:
        """Write the orders of some buckets, then the list of these and the kept folders."""
        data = f"{self.folder}/data/{version}"
        rows = rows.withColumn("bucket", self._bucket("id"))
        fs.write_once(rows.repartition("bucket"), data, partition_by=["bucket"])
        written = {int(name.partition("=")[2]): f"{data}/{name}" for name in fs.list_dirs(self.spark, data)}
        listed = self.spark.createDataFrame(sorted({**kept, **written}.items()), "bucket long, path string")
        fs.write_once(listed.coalesce(1), f"{self.folder}/versions/{version}")


def merge_request_log(orders: DataFrame, api: DataFrame, folder: str, batches: int, bucket_ids: int = BUCKET_IDS) -> OrderStore:
    """Store `orders` and apply the request log in `batches` parts of equal seq length."""
    first, last, named = api.agg(F.min("seq"), F.max("seq"), F.max("order_id")).first()
    highest = orders.agg(F.max("id")).first()[0]
    store = OrderStore.create(orders, folder, max(highest or 0, named or 0), bucket_ids)
    if first is not None:
        edges = [first + (last + 1 - first) * i // batches for i in range(batches + 1)]
        for start, end in zip(edges, edges[1:]):
            store.apply(api.where(F.col("seq").between(start, end - 1)), f"{start}-{end - 1}")
    return store
