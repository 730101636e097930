"""Exact duplicates, with very frequent texts kept out of the shuffle.

A Misra-Gries summary (Spark's frequent-items sketch) over the text digests names the
few digests that may belong to a large share of the rows. Their groups are counted
exactly, and those that really are frequent are broadcast, so their rows are settled
where they lie. All other digests are rare by the summary's guarantee and go through an
ordinary shuffle by digest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.texts import fold_ascii

# Counters of the summary. Any digest with more than about 4 / COUNTERS of all rows is found.
COUNTERS = 4096


def _frequent_hashes(rows: DataFrame, counters: int) -> DataFrame:
    """At most `counters` digest hashes that may be frequent. Summaries are merged in two
    steps, so no task receives one from every input partition."""
    partial = rows.groupBy((F.spark_partition_id() % 64).alias("part")).agg(
        F.expr(f"approx_top_k_accumulate(hash, {counters})").alias("summary")
    )
    # Grouped by a constant: the sketch functions reject a task without rows otherwise.
    merged = partial.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_estimate(approx_top_k_combine(summary, {counters}), {counters})").alias("top")
    )
    return merged.select(F.explode("top.item").alias("hash"))


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", counters: int = COUNTERS
) -> DataFrame:
    """One row per input row: which row of its group of equal texts stays.

    Texts are equal when identical after lower-casing A-Z; a null text equals an empty
    one. The row with the largest id stays; a missing id is smaller than any other, and
    of rows repeated with the same id exactly one stays. Other input columns are not
    read. An empty table gives an empty result.

    Columns: doc_id, keep_id, group_size, kept, text_sha256.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        F.monotonically_increasing_id().alias("row"),
        F.unhex(F.sha2(fold_ascii(text), 256)).alias("digest"),
    ).withColumn("hash", F.xxhash64("digest")).checkpoint()

    best = F.max(F.struct("doc_id", "row"))
    total = rows.count()
    candidates = F.broadcast(_frequent_hashes(rows, counters))
    winners = (
        rows.join(candidates, "hash", "left_semi")
        .groupBy("digest")
        .agg(F.count(F.lit(1)).alias("group_size"), best.alias("best"))
        .where(F.col("group_size") * counters >= total)  # so there are at most `counters`
        .checkpoint()
    )
    frequent = rows.join(F.broadcast(winners), "digest")
    group = Window.partitionBy("digest")
    rare = (
        rows.join(F.broadcast(winners.select("digest")), "digest", "left_anti")
        .withColumn("group_size", F.count(F.lit(1)).over(group))
        .withColumn("best", best.over(group))
    )
    return frequent.unionByName(rare).select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
