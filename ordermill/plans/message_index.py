"""Ranked search in what customers and planners wrote about orders.

`store_message_index` writes an inverted index once: one row per order and word, in parts by
the word's hash, so that a search reads only the parts of its own words and never the orders.
Scores are BM25: a word counts more the fewer orders hold it, and the shorter the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.sources import fs

PARTS = 64
SATURATION, LENGTH_SHARE = 1.2, 0.75  # BM25's k1 and b


def words(text: Column) -> Column:
    """The runs of letters and numbers of any script in a text, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), F.lit(0)), F.lower)


def _part(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(PARTS)).cast("int")


def store_message_index(orders: DataFrame, lines: DataFrame, folder: str) -> None:
    """Index the message and the line notes of every order under `folder`.

    A frequent word's rows are spread over many files by order id. Orders without words
    are not in the index.
    """
    notes = lines.select(F.col("order_id").alias("id"), F.col("notes").alias("text")).where("text IS NOT NULL")
    texts = orders.select("id", F.col("message").alias("text")).unionByName(notes.join(orders.select("id"), "id", "left_semi"))
    uses = texts.select("id", F.explode(words(F.col("text"))).alias("word")).groupBy("id", "word").agg(F.count(F.lit(1)).alias("uses"))
    uses = uses.checkpoint()
    lengths = uses.groupBy("id").agg(F.sum("uses").alias("length"))
    postings = uses.join(lengths, "id").withColumn("part", _part(F.col("word"))).repartitionByRange("part", "word", "id")
    fs.write_once(postings.sortWithinPartitions("part", "word", "id"), f"{folder}/postings", partition_by=["part"])
    totals = lengths.agg(F.count(F.lit(1)).alias("orders"), F.avg("length").alias("mean_length"))
    fs.write_once(totals, f"{folder}/totals")


def search_messages(spark: SparkSession, folder: str, q: str) -> DataFrame:
    """Orders that hold a word of `q`, with their score: order_id, score."""
    asked = spark.range(1).select(F.explode(F.array_distinct(words(F.lit(q)))).alias("word"))
    asked = [tuple(row) for row in asked.select("word", _part(F.col("word"))).collect()]  # the words of `q` only
    schema = "id long, word string, uses long, length long, part int"
    postings = spark.read.schema(schema).parquet(f"{folder}/postings")
    hits = postings.where(F.col("part").isin([p for _, p in asked]) & F.col("word").isin([w for w, _ in asked]))
    totals = spark.read.schema("orders long, mean_length double").parquet(f"{folder}/totals")
    weights = hits.groupBy("word").agg(F.count(F.lit(1)).alias("holders")).crossJoin(F.broadcast(totals))  # one row of totals
    rarity = F.log1p((F.col("orders") - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    damping = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.col("mean_length"))
    score = rarity * (SATURATION + 1) * F.col("uses") / (F.col("uses") + damping)
    # One row per word of `q`, so the join needs no shuffle of the hits.
    return hits.join(F.broadcast(weights), "word").groupBy(F.col("id").alias("order_id")).agg(F.sum(score).alias("score"))
