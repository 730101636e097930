"""1-based global positions in a sort order, computed without a single-partition window.

The rows are range-partitioned on the sort keys (a fixed partition count, so adaptive
execution does not merge partitions) and sorted within partitions. Each row's index
inside its partition comes from `monotonically_increasing_id`. The tagged rows are
checkpointed to the shared checkpoint folder, so the two passes over them (partition
sizes, then offsets) see the same partitions even if a task is recomputed after an
executor loss. The offset of every partition is the running total of the partition
sizes before it; that table has one row per partition, so broadcasting it is bounded
by the partition count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_position(df: DataFrame, order: list[Column], name: str = "pos", partitions: int | None = None) -> DataFrame:
    """Add `name`, the 1-based position of each row in `order`.

    `order` must be a total order (end it with a unique key), so positions are
    deterministic. The result comes out globally sorted by position. The range
    partition count defaults to the session's shuffle partitions; the offsets table has
    one small row for each.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_keys = [c for c in order]
    ranged = df.repartitionByRange(n, *sort_keys).sortWithinPartitions(*sort_keys)
    part = F.spark_partition_id().cast("long")
    tagged = ranged.select(
        "*",
        part.alias("_pos_part"),
        (F.monotonically_increasing_id() - F.shiftleft(part, 33)).alias("_pos_local"),
    ).checkpoint(eager=True)
    sizes = tagged.groupBy("_pos_part").agg(F.count(F.lit(1)).alias("_pos_n"))
    # One row per partition: a window over it is tiny by construction.
    before = Window.orderBy("_pos_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_pos_part", F.coalesce(F.sum("_pos_n").over(before), F.lit(0)).alias("_pos_off")
    )
    return (
        tagged.join(F.broadcast(offsets), "_pos_part")
        .withColumn(name, F.col("_pos_off") + F.col("_pos_local") + 1)
        .drop("_pos_part", "_pos_local", "_pos_off")
    )


def with_running_total(
    df: DataFrame, groups: list[str], order: list[Column], value: str | list[str], name: str | list[str],
    partitions: int | None = None, part: Column | None = None,
) -> DataFrame:
    """Add `name`, the sum of `value` over the rows of the same group that come before in
    `order`, a total order within each group, and `<name>_all`, the sum over the whole group;
    `groups` are never NULL. Lists of values and names are summed in one pass.

    A group that holds most rows is cut into parts that lie in many tasks. Each sums its own
    part; the totals of the parts before it, one small row per part and group, are added.
    Parts are equal ranges of groups and order, which costs a sort of all rows by range. Where
    `part`, never NULL, rises with `order` and takes a bounded number of rows of a group, such
    as the week of an event, it cuts them without that.
    """
    sums = {name: value} if isinstance(name, str) else dict(zip(name, value, strict=True))
    if part is None:
        n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        df, part = df.repartitionByRange(n, *groups, *order), F.spark_partition_id()
    tagged = df.withColumn("_part", part).checkpoint()
    inside = Window.partitionBy(*groups, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*groups)
    earlier = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = tagged.groupBy(*groups, "_part").agg(*[F.sum(v).alias(f"{n}_all") for n, v in sums.items()])
    starts = totals.select(
        *groups, "_part", *[F.coalesce(F.sum(f"{n}_all").over(earlier), F.lit(0)).alias(f"_start_{n}") for n in sums],
        *[F.sum(f"{n}_all").over(whole).alias(f"{n}_all") for n in sums],
    )
    return (
        tagged.withColumns({n: F.coalesce(F.sum(v).over(inside), F.lit(0)) for n, v in sums.items()})
        .join(starts, [*groups, "_part"])
        .withColumns({n: F.col(n) + F.col(f"_start_{n}") for n in sums})
        .drop("_part", *[f"_start_{n}" for n in sums])
    )
