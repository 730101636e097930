"""Moving closed orders out of the live tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.exprs import ts_literal
from ordermill.sources import fs
from ordermill.sources.schemas import SCHEMAS

LIVE, ARCHIVE, ORPHANS = PLACES = ("live", "archive", "orphans")

# Each table's parent, and the column that names the parent's row.
PARENTS = {
    "shop_orders": None,
    "order_items": ("shop_orders", "order_id"),
    "order_status_history": ("shop_orders", "order_id"),
    "route_steps": ("order_items", "order_item_id"),
    "operation_logs": ("route_steps", "route_step_id"),
}


def _closed(cutoff) -> Column:
    """Whether an order was closed before `cutoff`, by its last change."""
    closed = F.col("status").isin("DONE", "CANCELED") & (F.coalesce("updated_at", "created_at") < ts_literal(cutoff))
    return F.coalesce(closed, F.lit(False))


def _stored(spark, out_root: str, table: str) -> DataFrame:
    """All rows of a table that was split, each with its `place`."""
    parts = [
        spark.read.schema(SCHEMAS[table]).parquet(f"{out_root}/{place}/{table}").withColumn("place", F.lit(place))
        for place in PLACES
    ]
    return reduce(DataFrame.unionByName, parts)


def _split(rows: DataFrame, out_root: str, table: str) -> None:
    """Write rows to the folder of their `place`: one pass over the data, then renames."""
    spark, staged = rows.sparkSession, f"{out_root}/_split/{table}"
    rows.write.partitionBy("place").parquet(staged)
    for place in PLACES:
        target = f"{out_root}/{place}/{table}"
        if fs.exists(spark, f"{staged}/place={place}"):
            if not fs.rename(spark, f"{staged}/place={place}", target):
                raise FileExistsError(f"{target} already exists; give each run a fresh output folder")
        else:  # no rows: an empty table
            spark.createDataFrame([], SCHEMAS[table]).write.parquet(target)


def run_order_archive(t, cutoff, out_root: str) -> DataFrame:
    """Split five tables into live, archived and orphaned rows under `out_root`, which
    holds a folder of tables for each place; `out_root/live` replaces the live tables.

    Orders closed before `cutoff` are archived; lines and history follow their order,
    steps their line and records their step. Rows whose parents don't lead to an order are
    orphans. A child of an id that repeats stays live if any row of that id does. Returns
    the number of rows written to each place.
    """
    spark = t.shop_orders.sparkSession
    counts = []
    for table, parent in PARENTS.items():
        rows = getattr(t, table)
        if parent is None:
            placed = rows.withColumn("place", F.when(_closed(cutoff), ARCHIVE).otherwise(LIVE))
        else:
            above, key = parent
            rank = F.array_position(F.array(*map(F.lit, PLACES)), F.col("place"))
            places = _stored(spark, out_root, above).where("id IS NOT NULL").groupBy(F.col("id").alias(key)).agg(
                F.min_by("place", rank).alias("place")
            )
            placed = rows.join(places, key, "left").select(*rows.columns, F.coalesce("place", F.lit(ORPHANS)).alias("place"))
        _split(placed, out_root, table)
        counts.append(_stored(spark, out_root, table).agg(
            F.lit(table).alias("table"),
            F.count_if(F.col("place") == LIVE).alias("live_rows"),
            F.count_if(F.col("place") == ARCHIVE).alias("archived_rows"),
            F.count_if(F.col("place") == ORPHANS).alias("orphan_rows"),
        ))
    return reduce(DataFrame.unionByName, counts)
