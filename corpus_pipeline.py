"""Corpus preparation: from raw documents to sharded training rows.

Each stage takes (spark, docs, folder of the tables) and returns the documents it leaves.
`run` applies all stages in order; between stages the documents are written as Parquet
under the session's checkpoint folder and read again, so a lost executor costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.decontamination import add_matches
from ordermill.llm.mixing import mix_sources
from ordermill.llm.quality import KEEP_FROM, add_quality
from ordermill.llm.sharding import rendezvous_shard
from ordermill.llm.simhash import add_fingerprints, with_component
from ordermill.llm.texts import read, spare_name, with_row_number
from ordermill.sources.fs import shared_work_dir

SHARDS = 40


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    quality = spare_name(docs, "quality")
    scored = add_quality(docs, read(spark, root, "labels"), quality)
    return scored.where(F.col(quality)["score"] >= KEEP_FROM).drop(quality)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-copies: the one with the smallest id."""
    row, fp = spare_name(docs, "row"), spare_name(docs, "fp")
    prints = with_row_number(add_fingerprints(docs, "text", 3, fp), row)
    # Documents without an id come last in their group; the row number parts equal ids.
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.col(row).alias("row"))
    smallest = prints.groupBy(F.col(fp).alias("fp")).agg(F.min(place).alias("first_id"))
    keep = with_component(smallest.checkpoint(), 2).select(F.col("component_first.row").alias(row)).distinct()
    return prints.join(keep, row, "left_semi").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    match = spare_name(docs, "match")
    found = add_matches(docs, read(spark, root, "benchmark"), match)
    return found.where(F.size(F.col(match)["spans"]) == 0).drop(match)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document as often as the source mix takes it."""
    row, times = spare_name(docs, "row"), spare_name(docs, "times")
    rows = with_row_number(docs, row)
    copies = mix_sources(rows, keep=[row]).where("copies > 0").select(row, F.col("copies").cast("int").alias(times))
    return rows.join(copies, row).withColumn(times, F.explode(F.sequence(F.lit(1), times))).select(*docs.columns)


def shard(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every row with the `shard` that its id belongs to; an older `shard` is replaced."""
    return docs.withColumn("shard", rendezvous_shard(F.col("doc_id"), [1.0] * SHARDS))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("mixing sources to target weights", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The documents under `root` after all stages."""
    docs = read(spark, root, "documents")
    folder = shared_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
