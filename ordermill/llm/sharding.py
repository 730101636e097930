"""Sharding by weighted rendezvous hashing.

Every shard scores every record key; the highest score takes the record. A shard's score
depends on the key and on that shard alone, so adding a shard moves records only into it
and removing one moves only its own records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.positions import with_position


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0-based) that takes `key`; shard i receives records in proportion to
    weights[i]. Equal keys share a shard, and so do all missing keys."""
    scores = []
    for shard, weight in enumerate(weights):
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)
        uniform = (bits + F.lit(0.5)) * F.lit(2.0**-53)
        scores.append(F.struct((F.lit(-float(weight)) / F.ln(uniform)).alias("score"), F.lit(shard).alias("shard")))
    return (F.greatest(*scores) if len(scores) > 1 else scores[0])["shard"]


def assign_shards(
    docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", overhead: int = 16
) -> DataFrame:
    """Shard and slot of every row, and the shard it would have if there were one more.

    The id alone decides the shard. Slots number a shard's rows from 0 without gaps, in
    id order (missing ids first). `size` is the text's UTF-8 bytes plus `overhead` for
    the record frame; a null text has no bytes. Repeated rows get a slot each. Other
    input columns are not read. An empty table gives an empty result.

    Columns: doc_id, size, text_crc32, law, shard, slot, grown_shard.
    """
    key = F.col(id_col)
    placed = docs.select(
        key.alias("doc_id"),
        (F.coalesce(F.octet_length(text_col), F.lit(0)) + overhead).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col(text_col), F.lit(""))).alias("text_crc32"),
        rendezvous_shard(key, [1.0] * shards).alias("shard"),
        rendezvous_shard(key, [1.0] * (shards + 1)).alias("grown_shard"),
    ).checkpoint()
    order = [F.col("shard"), F.col("doc_id"), F.col("text_crc32")]
    # One row per shard: the number of rows in the shards before it.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard").count().select(
        "shard", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")
    )
    return (
        with_position(placed, order, "position")
        .join(F.broadcast(starts), "shard")
        .select(
            "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
            (F.col("position") - 1 - F.col("start")).cast("long").alias("slot"), "grown_shard",
        )
    )


def write_shards(sharded: DataFrame, path: str, shard_col: str = "shard") -> None:
    """Write the rows to one folder per shard under `path`, which must not exist yet."""
    sharded.repartition(shard_col, F.xxhash64(*sharded.columns) % 16).write.partitionBy(shard_col).parquet(path)
