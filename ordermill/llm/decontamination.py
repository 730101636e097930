"""Benchmark decontamination by Wu-Manber multi-pattern search over words.

The patterns are runs of consecutive benchmark words. For the last two words under the
search window, a shift table tells how far the window can move without passing over any
pattern; most word pairs are in no pattern, so the search reads about one word in ten.
Where the shift is zero, a bucket keyed by that pair holds the patterns that end in it,
and a direct comparison decides.

A benchmark of any size can be searched for: tasks write its tables in blocks to the shared
folder, and each block has its own pass over all documents. A worker holds one block.
"""

from __future__ import annotations

import functools
import pickle
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.arrays import array_folder, by_shard, load, save, shard_count
from ordermill.llm.texts import TO_WORDS, WORDS, spare_name

WINDOW = 10
BLOCK_BYTES = 4 << 20  # benchmark text per block; its tables take some fifty times as much memory


def words_of(text: bytes | None) -> list[bytes]:
    return text.translate(TO_WORDS).split() if text else []


class PatternTable:
    """Shift table and buckets for patterns of one length, each with the items it is from."""

    def __init__(self, length: int, patterns: dict[tuple[bytes, ...], set]):
        self.length, self.block = length, min(2, length)
        self.default = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[tuple[bytes, ...], set]] = defaultdict(dict)
        for words, items in patterns.items():
            for end in range(self.block, length + 1):
                pair = words[end - self.block:end]
                self.shift[pair] = min(self.shift.get(pair, self.default), length - end)
            self.buckets[words[-self.block:]][words] = items

    def search(self, words: list[bytes], hit: np.ndarray, items: set) -> None:
        """Mark in `hit` the words inside any occurrence and add the patterns' items."""
        length, default, shift = self.length, self.default, self.shift.get
        pairs = list(zip(words, words[1:])) if self.block == 2 else [(w,) for w in words]
        at, last = length - self.block, len(pairs)  # index of the block at the window's end
        while at < last:
            move = shift(pairs[at], default)
            if move:
                at += move
                continue
            start = at + self.block - length
            found = self.buckets[pairs[at]].get(tuple(words[start:start + length]))
            if found is not None:
                hit[start:start + length] = True
                items |= found
            at += 1


def build_tables(benchmark: list[tuple[object, bytes | None]], window: int) -> list[PatternTable]:
    """Search tables for all windows of the items; a shorter item is one window."""
    patterns: dict[int, dict[tuple[bytes, ...], set]] = defaultdict(lambda: defaultdict(set))
    for item, text in benchmark:
        words = words_of(text)
        length = min(window, len(words))
        for start in range(len(words) - length + 1 if words else 0):
            patterns[length][tuple(words[start:start + length])].add(item)
    return [PatternTable(length, dict(found)) for length, found in sorted(patterns.items())]


def _store_tables(benchmark: DataFrame, window: int, block_bytes: int) -> tuple[str, int]:
    """Have tasks build and save the search tables of the benchmark; returns the folder and
    the number of blocks."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("binary").alias("text"))
    folder, blocks = array_folder(benchmark.sparkSession, "patterns"), shard_count(items, block_bytes)

    def store(block: int, rows: pd.DataFrame) -> pd.DataFrame:
        tables = build_tables(list(zip(rows["item"].where(rows["item"].notna(), None), rows["text"])), window)
        save(folder, "tables", block, np.frombuffer(pickle.dumps(tables), np.uint8))
        return pd.DataFrame({"block": [block]})

    by_shard(items.withColumn("shard", F.pmod(F.xxhash64("item", "text"), F.lit(blocks))), blocks, store, "block long")
    return folder, blocks


@functools.lru_cache(maxsize=1)
def _tables(folder: str, block: int) -> list[PatternTable]:
    return pickle.loads(load(folder, "tables", block).tobytes())


_SPANS = "array<struct<start: long, end: long>>"


def _matches(text: Column, folder: str, block: int) -> Column:
    """Words of a text, and where which items of one block occur."""
    def search(body: bytes | None, tables: list[PatternTable]) -> tuple:
        words, found = words_of(body), set()
        hit = np.zeros(len(words) + 2, bool)
        for table in tables:
            table.search(words, hit[1:-1], found)
        edges = np.flatnonzero(hit[1:] != hit[:-1]).tolist()
        runs = [{"start": start, "end": end} for start, end in zip(edges[::2], edges[1::2])]
        return len(words), runs, sorted(found - {None})

    @F.pandas_udf(f"struct<n_words: long, spans: {_SPANS}, items: array<string>>")
    def searched(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tables = _tables(folder, block)
        for texts in batches:
            yield pd.DataFrame([search(t, tables) for t in texts], columns=["n_words", "spans", "items"])

    return searched(text.cast("binary"))


def _joined(spans: Column) -> Column:
    """Spans in order, with those that touch or overlap made one."""
    def add(runs: Column, span: Column) -> Column:
        last = F.get(runs, F.size(runs) - 1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when(last["end"] >= span["start"], F.concat(F.slice(runs, F.lit(1), F.size(runs) - 1), F.array(longer))).otherwise(F.concat(runs, F.array(span)))

    return F.aggregate(F.array_sort(spans), F.array().cast(_SPANS), add)


def add_matches(
    docs: DataFrame, benchmark: DataFrame, name: str, text_col: str = "text", window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """`docs` with a struct column `name`: n_words, spans (start and end of each run of hit
    words) and items (ids of the items that occur, as text, sorted).

    With several blocks, each pass stores the matches of the texts that have any, and these
    are put together in the end."""
    text, (folder, blocks) = F.col(text_col), _store_tables(benchmark, window, block_bytes)
    if blocks == 1:
        return docs.withColumn(name, _matches(text, folder, 0))
    passes = []
    for block in range(blocks):
        found = docs.select(F.sha2(text.cast("binary"), 256).alias("digest"), _matches(text, folder, block).alias("m"))
        passes.append(found.where(F.size("m.spans") > 0).dropDuplicates(["digest"]).checkpoint())
    match = F.struct(
        F.any_value("m.n_words").alias("n_words"), _joined(F.flatten(F.collect_list("m.spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("m.items")))).alias("items"),
    )
    digest = spare_name(docs, "digest")
    matches = functools.reduce(DataFrame.unionByName, passes).groupBy(F.col("digest").alias(digest)).agg(match.alias(name))
    nothing = F.struct(
        F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long").alias("n_words"),
        F.array().cast(_SPANS).alias("spans"), F.array().cast("array<string>").alias("items"),
    )
    kept = docs.withColumn(digest, F.sha2(text.cast("binary"), 256)).drop(name)
    return kept.join(matches, digest, "left").withColumn(name, F.coalesce(name, nothing)).drop(digest)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Which words of each document lie in a passage shared with the benchmark.

    A null or empty text has no words. An item without words matches nothing; an item
    without an id still marks words but is not counted or listed. Repeated items count
    once and repeated documents come out once each. Texts of any length are searched whole. Other input columns are not read. An
    empty benchmark leaves every document clean; no documents give an empty result.

    Columns: doc_id, n_words, n_hit, n_items, items_sha256, contaminated, items, spans.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    found = add_matches(rows, benchmark, "match", window=window, block_bytes=block_bytes).select("doc_id", "match.*")
    hits = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.withColumn("n_hit", hits).select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "items", "spans",
    )
