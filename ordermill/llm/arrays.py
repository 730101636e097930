"""Sorted arrays in the shared folder, written by tasks and memory-mapped by workers."""

from __future__ import annotations

import functools
import gc
import math
import mmap
import os
import resource
import uuid
from collections.abc import Callable, Iterator
from urllib.parse import urlparse

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.sources.fs import shared_work_dir

# Files that a worker keeps open, each by one descriptor: half of what the system allows it.
_LIMIT = resource.getrlimit(resource.RLIMIT_NOFILE)[0]
OPEN_FILES = _LIMIT // 2 if 0 < _LIMIT < 20_000 else 10_000


def array_folder(spark: SparkSession, name: str) -> str:
    """A new folder for arrays beside the session's checkpoints. Python workers map the
    files, so `spark.checkpoint.dir` must be a path that every machine has mounted."""
    url = urlparse(shared_work_dir(spark, name))
    if url.scheme not in ("", "file"):
        raise ValueError(f"memory-mapped arrays need a mounted spark.checkpoint.dir, not {url.scheme}://")
    os.makedirs(url.path)
    return url.path


def save(folder: str, name: str, shard: int, *arrays: np.ndarray) -> None:
    """Write one shard of an array, or of several that belong together, as one file. A
    repeated task replaces the file in one step."""
    attempt = f"{folder}/{name}-{shard}.{uuid.uuid4().hex[:8]}"
    with open(attempt, "wb") as file:
        for values in arrays:
            np.save(file, np.ascontiguousarray(values))
            file.write(bytes(-file.tell() % _ALIGNED))
    os.replace(attempt, f"{folder}/{name}-{shard}.npy")


_ALIGNED = 64


@functools.lru_cache(maxsize=OPEN_FILES)
def load_all(folder: str, name: str, shard: int) -> tuple[np.ndarray, ...]:
    """Map one shard of the arrays of a file. A worker opens a file once, and again only where
    there are more than `OPEN_FILES`. Every shard has a file, so a missing one is an error:
    the folder is not mounted here, or the file was removed."""
    found = []
    with open(f"{folder}/{name}-{shard}.npy", "rb") as file:
        data = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        while file.tell() < len(data):
            np.lib.format.read_magic(file)
            shape, _, dtype = np.lib.format.read_array_header_1_0(file)
            found.append(np.frombuffer(data, dtype, math.prod(shape), file.tell()).reshape(shape))
            end = file.tell() + found[-1].nbytes
            file.seek(end + -end % _ALIGNED)
    return tuple(found)


def load(folder: str, name: str, shard: int) -> np.ndarray:
    """Map one shard of an array, or of the first one of a file."""
    return load_all(folder, name, shard)[0]


class Counts:
    """Numbers of up to 64 bits, or rows of up to eight such, in a byte each: the place of the
    row among the shard's most frequent ones. The few others have the mark 255 there and
    stand in a list of their own."""

    def __init__(self, folder: str, name: str, shard: int):
        self.low, self.common, self.at, self.high = load_all(folder, name, shard)[-4:]

    def __len__(self) -> int:
        return len(self.low)

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        low = self.low[places]
        found = self.common[low]
        rare = np.flatnonzero(low == 255)
        found[rare] = self.high[np.searchsorted(self.at, places[rare])]
        return found

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """The rows that occur, and how often; the same row may stand there more than once."""
        often = np.bincount(self.low, minlength=256)[:255]
        return np.concatenate([self.common[:255], self.high]), np.r_[often, np.ones(len(self.high), np.int64)]


def counted(values: np.ndarray) -> list[np.ndarray]:
    """Numbers from 0 up, or rows of them, as the arrays that `Counts` reads. They are the last
    ones of their file."""
    rows = values.reshape(len(values), math.prod(values.shape[1:]))
    packed = np.zeros((len(rows), 8), np.uint8)
    packed[:, :rows.shape[1]] = rows
    packed, small = packed.view(np.uint64)[:, 0], (rows < 256).all(axis=1)
    kinds, often = np.unique(packed[small], return_counts=True)
    kinds = np.sort(kinds[np.argsort(-often, kind="stable")[:255]])
    common = np.zeros((256, *values.shape[1:]), np.int64)
    common.reshape(256, rows.shape[1])[:len(kinds)] = kinds.view(np.uint8).reshape(-1, 8)[:, :rows.shape[1]]
    low, found = find_sorted(kinds, packed)
    low = np.where(found & small, low, 255).astype(np.uint8)
    at = np.flatnonzero(low == 255)
    return [low, common, at, values[at].astype(np.int64)]


def save_counts(folder: str, name: str, shard: int, values: np.ndarray) -> None:
    """Write one shard of numbers from 0 up, or of rows of them, to be read as `Counts`."""
    save(folder, name, shard, *counted(values))


def find_sorted(values: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each key in the sorted values, and whether it is there."""
    if not len(values):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(values, keys), len(values) - 1)
    return at, values[at] == keys


class Keys:
    """Sorted 64-bit hashes in about five bytes each. Their leading bits lead to a short
    stretch, in which the next 32 bits are kept and searched for; the rest is given up, so a
    hash that is not there is found by mistake once in some hundred million searches."""

    def __init__(self, folder: str, name: str, shard: int):
        self.low, self.starts = load_all(folder, name, shard)[:2]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each hash, and whether it is there."""
        home, wanted = _stretches(keys, len(self.starts) - 1)
        first, end = self.starts[home].astype(np.int64), self.starts[home + 1].astype(np.int64)
        if not len(keys) or not len(self.low):
            return first, np.zeros(len(keys), bool)
        last = len(self.low) - 1
        for _ in range(int((end - first).max()).bit_length()):
            middle = first + end >> 1
            below = (first < end) & (self.low[np.minimum(middle, last)] < wanted)
            first, end = np.where(below, middle + 1, first), np.where(below, end, middle)
        inside = first < self.starts[home + 1]
        return np.minimum(first, last), inside & (self.low[np.minimum(first, last)] == wanted)


def _stretches(keys: np.ndarray, stretches: int) -> tuple[np.ndarray, np.ndarray]:
    """Stretch of each hash, and its next 32 bits. The number of stretches is a power of 2."""
    bits = np.uint64(stretches.bit_length() - 1)
    home = (keys >> np.uint64(1) >> (np.uint64(63) - bits)).astype(np.int64)
    return home, ((keys << bits) >> np.uint64(32)).astype(np.uint32)


def save_keys(folder: str, name: str, shard: int, keys: np.ndarray, *others: np.ndarray) -> None:
    """Write one shard of sorted hashes, to be read as `Keys`, and other arrays behind them."""
    stretches = 1 << max(len(keys) // 8, 1).bit_length() - 1
    home, low = _stretches(keys, stretches)
    save(folder, name, shard, low, np.searchsorted(home, np.arange(stretches + 1)).astype(np.uint32), *others)


def release_shuffles(spark: SparkSession) -> None:
    """Have the files of finished shuffles deleted now. Spark does so when the JVM collects
    the plans that made them, which may otherwise be long after the last use."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of 64-bit hashes, by their leading bits: shards in order hold keys in order."""
    return ((keys >> np.uint64(40)) * np.uint64(shards) >> np.uint64(24)).astype(np.int64)


def merge_counts(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of the counts of each."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def by_shard(
    rows: DataFrame, shards: int, task: Callable[[int, pd.DataFrame], pd.DataFrame], schema: str, keep: bool = True
) -> DataFrame:
    """Bring the rows of each `shard` together and call `task` on them, also for a shard
    without rows. A shard's rows fit in a worker because there are as many shards as
    `shard_count` says and keys are spread evenly; the result is checkpointed, so that
    `task` may write files. Without `keep` it is not, for a result that one further step
    reads once."""
    none = {f.name: pd.Series(dtype=_DTYPES[f.dataType.simpleString()]) for f in rows.schema}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [b for b in batches if len(b)]
        yield task(TaskContext.get().partitionId(), pd.concat(held) if held else pd.DataFrame(none))

    found = rows.repartitionById(shards, F.col("shard").cast("int")).mapInPandas(run, schema)
    return found.checkpoint() if keep else found


_DTYPES = {"bigint": "int64", "boolean": "bool", "binary": "object", "string": "object"}


def shard_count(texts: DataFrame, shard_bytes: int) -> int:
    """Number of shards for the `text` column (binary), each for about `shard_bytes` of text."""
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return 1 + total // shard_bytes
