"""The corpus operators over the tables under a folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.byte_pairs import tokenized
from ordermill.llm.decontamination import find_contamination
from ordermill.llm.exact_dedup import exact_duplicates
from ordermill.llm.line_dedup import drop_boilerplate
from ordermill.llm.mixing import mix_sources
from ordermill.llm.ngram_model import language_model
from ordermill.llm.quality import quality_scores
from ordermill.llm.repeated_passages import repeated_passages
from ordermill.llm.resampling import resampled
from ordermill.llm.sharding import assign_shards
from ordermill.llm.simhash import near_duplicates
from ordermill.llm.texts import id_bucket, read
from ordermill.llm.toxicity import toxicity_scores

SHARDS = 40


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """Copies of each document that bring every source near its share of the words."""
    return mix_sources(read(spark, root, "documents"))


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document."""
    return assign_shards(read(spark, root, "documents"), SHARDS)


def exact_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of equal documents and the one of each that stays."""
    return exact_duplicates(read(spark, root, "documents"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-copies by SimHash."""
    return near_duplicates(read(spark, root, "documents"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold passages of the benchmark."""
    return find_contamination(read(spark, root, "documents"), read(spark, root, "benchmark"))


def page_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Text of every web page without its site's boilerplate lines."""
    return drop_boilerplate(read(spark, root, "pages"))


def repeated_document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents without passages of 400 bytes or more that occur elsewhere too."""
    return repeated_passages(read(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document by its text and its metadata."""
    return quality_scores(read(spark, root, "documents"), read(spark, root, "labels"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document; a seventh of them is kept out of training."""
    return language_model(read(spark, root, "documents"), id_bucket(F.col("doc_id"), 7) == 2)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels."""
    bucket = id_bucket(F.col("doc_id"), 3)
    found = toxicity_scores(read(spark, root, "documents"), read(spark, root, "labels"), bucket != 1)
    return found.select("doc_id", (bucket == 1).alias("held_out"), "score", "predicted", "spans")


def token_ids(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to.
    `vocabulary` is a file of ranks; by default the 50k one in the folder TOKENIZER_DIR."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return tokenized(read(spark, root, "documents"), path).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """A twentieth of the documents, drawn by their likeness to the benchmark."""
    return resampled(read(spark, root, "documents"), read(spark, root, "benchmark"))
