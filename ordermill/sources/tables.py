"""Typed table access: every table is read with its declared schema."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from ordermill.sources import fs
from ordermill.sources.schemas import SCHEMAS

# Physical types a declared column may be stored as (lossless widening only).
_WIDENING = {
    T.LongType(): (T.IntegerType(), T.ShortType(), T.ByteType()),
    T.IntegerType(): (T.ShortType(), T.ByteType()),
}


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """`root/name.parquet` when present, else the folder `root/name`."""
    root = root.rstrip("/")
    candidate = f"{root}/{name}.parquet"
    return candidate if fs.exists(spark, candidate) else f"{root}/{name}"


def check_schema(name: str, found: T.StructType, declared: T.StructType) -> None:
    """Raise when a stored file lacks a declared column or holds an incompatible type."""
    stored = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
            continue
        t = stored[field.name]
        if t != field.dataType and t not in _WIDENING.get(field.dataType, ()):
            problems.append(f"{field.name} is {t.simpleString()}, declared {field.dataType.simpleString()}")
    if problems:
        raise ValueError(f"table {name}: " + "; ".join(problems))


def file_schemas(spark: SparkSession, path: str) -> list[T.StructType]:
    """The distinct schemas of the Parquet files in a folder. Tasks read the footers, and
    one row per distinct schema comes back."""
    def footers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = set()
            for file in batch["path"]:
                store, name = (LocalFileSystem(), file[5:]) if file.startswith("file:") else FileSystem.from_uri(file)
                found.add(from_arrow_schema(pq.read_schema(name, filesystem=store), prefer_timestamp_ntz=True).json())
            yield pd.DataFrame({"schema": sorted(found)})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path).select("path")
    return [T.StructType.fromJson(json.loads(r.schema)) for r in files.mapInPandas(footers, "schema string").distinct().collect()]


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a named table with its fixed schema, columns in declared order.

    The stored schema of every file is checked first (Parquet footers only), so that a
    file without a declared column is an error, not a column of NULLs. Then the data is
    read with the declared schema, so column pruning and filter pushdown reach the scan.
    """
    declared = schema or SCHEMAS[name]
    path = table_path(spark, root, name)
    for found in [spark.read.parquet(path).schema] if fs.is_file(spark, path) else file_schemas(spark, path):
        check_schema(name, found, declared)
    return spark.read.schema(declared).parquet(path)


class Tables:
    """The shop's tables under one root folder, each read lazily on first use."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def override(self, **frames: DataFrame) -> "Tables":
        """A copy in which some tables are replaced, e.g. by a new snapshot."""
        t = Tables(self.spark, self.root)
        t._cache = {**self._cache, **frames}
        return t


def load_tables(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def from_frames(spark: SparkSession, **frames: DataFrame) -> Tables:
    """A table bundle built from ready DataFrames (tests, derived snapshots)."""
    t = Tables(spark, "")
    t._cache = dict(frames)
    return t


# Alternative name: a typed scan of one named table.
table_scan = read_table
