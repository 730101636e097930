"""Shared pieces of the streaming jobs: typed file sources, exactly-once batch folders
and keyed tables merged batch by batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.sources import fs
from ordermill.sources.schemas import SCHEMAS


def read_stream(spark: SparkSession, path: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of a table's rows from Parquet files arriving under `path`, with the
    table's declared schema (a stream never infers its schema)."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if fs.is_file(spark, path):
        # A table stored as one file: watch its folder for that file name only.
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id:012d}"


def committed_batches(spark: SparkSession, root: str) -> list[int]:
    return sorted(int(d.split("=", 1)[1]) for d in fs.list_dirs(spark, root) if d.startswith("batch_id="))


def latest_before(spark: SparkSession, root: str, batch_id: int) -> str | None:
    """The newest committed batch folder of `root` older than `batch_id`."""
    older = [b for b in committed_batches(spark, root) if b < batch_id]
    return batch_path(root, older[-1]) if older else None


def latest(spark: SparkSession, root: str) -> str | None:
    done = committed_batches(spark, root)
    return batch_path(root, done[-1]) if done else None


def read_batches(spark: SparkSession, root: str, schema) -> DataFrame:
    """All committed batch folders of `root` as one table (empty when none)."""
    if not committed_batches(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(root).select(*schema.fieldNames())


def commit_changes(changes: DataFrame, root: str, batch_id: int) -> bool:
    """Commit the rows a micro-batch changed (update-mode output: each changed key
    with its full current value) as folder `batch_id` of a keyed table. Only the
    changes are written, so a batch costs its own size, not the table's. Returns
    False when that batch is already committed (a replayed batch writes nothing)."""
    return fs.write_once(changes, batch_path(root, batch_id))


def _compactions(spark: SparkSession, root: str) -> list[int]:
    return sorted(
        int(d.split("=", 1)[1]) for d in fs.list_dirs(spark, f"{root}/_compacted") if d.startswith("upto=")
    )


def read_latest_by_key(spark: SparkSession, root: str, schema, keys: list[str]) -> DataFrame:
    """The keyed table: for every key, its row from the newest committed batch
    (a partial `max_by` aggregate). Batches already folded into the newest
    compaction are skipped by partition pruning on `batch_id`."""
    values = [c for c in schema.fieldNames() if c not in keys]
    done = _compactions(spark, root)
    upto = done[-1] if done else -1
    parts = []
    if done:
        parts.append(
            spark.read.schema(schema).parquet(f"{root}/_compacted/upto={upto}")
            .withColumn("batch_id", F.lit(upto).cast("long"))
        )
    if any(b > upto for b in committed_batches(spark, root)):
        parts.append(
            spark.read.schema(schema).parquet(root)
            .withColumn("batch_id", F.col("batch_id").cast("long"))
            .where(F.col("batch_id") > upto)
        )
    if not parts:
        return spark.createDataFrame([], schema)
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values]).select(*schema.fieldNames())


def compact(spark: SparkSession, root: str, schema, keys: list[str]) -> int | None:
    """Fold all committed batches of a keyed table into one snapshot,
    `_compacted/upto=<newest batch>`, so later reads skip the folded batches.
    Nothing is deleted; returns the batch id folded up to (None when empty)."""
    batches = committed_batches(spark, root)
    if not batches:
        return None
    table = read_latest_by_key(spark, root, schema, keys)
    fs.write_once(table, f"{root}/_compacted/upto={batches[-1]}")
    return batches[-1]


def run(query, timeout_s: float | None = None):
    """Wait for a query started with an available-now trigger, re-raising its failure."""
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query


def trigger_kwargs(available_now: bool, interval: str | None) -> dict:
    if available_now:
        return {"availableNow": True}
    return {"processingTime": interval or "10 seconds"}
