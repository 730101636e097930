"""As-of join: for every row the latest change of its key at or before its time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(
    rows: DataFrame, changes: DataFrame, key: str, at: str, since: str, name: str, partitions: int | None = None
) -> DataFrame:
    """`rows` with a struct `name` of the columns of the change that held at time `at`: the
    one of the same `key` with the greatest `since` at or before it, NULL if there is none.

    `changes` has one row per key and time, and `since` the type of `at`. Both tables are put in
    one order of key and time and cut into ranges, so a key that holds most rows or most changes
    lies in many tasks and no row meets more than one change. A range that starts within a key
    takes over the last change of the ranges before it: one small row for each range.
    """
    n = partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    change = F.struct(*[c for c in changes.columns if c != key])
    events = (
        changes.where(F.col(key).isNotNull() & F.col(since).isNotNull())
        .select(key, F.col(since).alias(at), change.alias(name))
        .unionByName(rows, allowMissingColumns=True)
    )
    is_row = F.col(name).isNull()
    order = [F.col(at), is_row]
    others = F.xxhash64(*[c for c in rows.columns if c not in (key, at)])  # also rows of one key and time can lie in several ranges
    tagged = events.repartitionByRange(n, key, *order, others).withColumn("_part", F.spark_partition_id()).checkpoint()

    so_far = Window.partitionBy("_part", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    ranges = tagged.groupBy("_part").agg(F.max_by(F.struct(key, name), F.when(~is_row, F.struct(key, at))).alias("_last"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranges.select("_part", F.last("_last", ignorenulls=True).over(before).alias("_last")).select(
        "_part", F.col("_last")[key].alias(key), F.col("_last")[name].alias("_carried")
    )
    return (
        tagged.withColumn("_found", F.last(name, ignorenulls=True).over(so_far))
        .where(is_row)
        .join(carried, ["_part", key], "left")
        .select(*rows.columns, F.coalesce("_found", "_carried").alias(name))
    )
