"""SimHash near-duplicates by exact comparison of fingerprint tiles.

Fingerprints are cut into blocks of bits, and all that share the population counts of
their blocks form a tile. Two fingerprints that differ in r bits lie in tiles whose counts
differ by at most r in total, so only such pairs of tiles are compared: exclusive-or and
bit counts over whole tiles with numpy. All other pairs are skipped without loss.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.components import connected_components

SEED = 42
ROWS_AT_ONCE = 1024  # fingerprints compared with a tile in one numpy operation
SLICE = 1 << 15      # fingerprints of a tile, and visitors to it, that one task compares, about


def fingerprint(text: bytes | None, shingle: int) -> int:
    """64-bit SimHash of the text's word shingles, repeats counted; 0 without words. A bit
    is set if more than half of the shingle hashes have it."""
    words = text.lower().split() if text else []  # bytes: A-Z and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = ends[shingle - 1:] if len(words) >= shingle else ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), last.tolist())), np.uint64, len(last)
    )
    counts = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 4096):  # bounded memory for very long texts
        octets = hashes[part:part + 4096].astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def add_fingerprints(docs: DataFrame, text_col: str, shingle: int, name: str) -> DataFrame:
    """`docs` with the SimHash of `text_col` as a signed 64-bit number."""
    @F.pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return docs.withColumn(name, simhash(F.col(text_col).cast("binary")))


def _blocks(fingerprints: int) -> int:
    """Blocks to cut fingerprints into: more for larger tables, so that tiles stay small."""
    return min(8, max(3, round(np.log(max(fingerprints, 1)) / np.log(10) - 2)))


def _tile_offsets(blocks: int, radius: int) -> list[tuple[int, ...]]:
    """Differences between the counts of two tiles that can hold fingerprints within
    `radius`; of a difference and its opposite only one, as each pair is compared once."""
    steps = itertools.product(range(-radius, radius + 1), repeat=blocks)
    return [d for d in steps if sum(map(abs, d)) <= radius and d > (0,) * blocks]


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Component labels after linking a[i] with b[i]; a label is the smallest member."""
    while True:
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        if (low == high).all():
            return labels
        np.minimum.at(labels, high, low)
        while (labels[labels] != labels).any():
            labels = labels[labels]


def _compare_tile(tile: pd.DataFrame, radius: int) -> pd.DataFrame:
    """Link the fingerprints at home in a slice of a tile with the visitors, and in the first
    slice of visitors also with each other. Returns a spanning forest of the links, not
    every pair."""
    tile = tile.sort_values("visitor", kind="stable")
    bits = tile["fp"].to_numpy().view(np.uint64)
    home = int((~tile["visitor"]).sum())
    labels = np.arange(len(bits))
    for at in range(0, home, ROWS_AT_ONCE):
        for other in range(home if tile["guests"].iloc[0] else at, len(bits), 16 * ROWS_AT_ONCE):
            left, right = bits[at:min(at + ROWS_AT_ONCE, home)], bits[other:other + 16 * ROWS_AT_ONCE]
            a, b = np.nonzero(np.bitwise_count(left[:, None] ^ right[None, :]) <= radius)
            labels = _merge(labels, a + at, b + other)
    linked = np.nonzero(labels != np.arange(len(bits)))[0]
    values = bits.view(np.int64)
    return pd.DataFrame({"a": values[linked], "b": values[labels[linked]]})


def fingerprint_links(fingerprints: DataFrame, radius: int, blocks: int | None = None) -> DataFrame:
    """Links (columns a, b) that connect all distinct fingerprints (column fp) within
    `radius` bits of each other, directly or through a chain of such pairs.

    A tile with many fingerprints or visitors is cut into slices of both, and each slice of
    the one meets each of the other in a task of its own."""
    blocks = blocks or _blocks(fingerprints.count())
    edges = [64 * i // blocks for i in range(blocks + 1)]
    base = 128
    counts = [F.bit_count(F.col("fp").bitwiseAND(F.lit(_mask(a, b)))).cast("long") for a, b in zip(edges, edges[1:])]
    tile = sum((c * F.lit(base**i) for i, c in enumerate(counts)), F.lit(0).cast("long"))
    moves = [F.lit(sum(d * base**i for i, d in enumerate(offset))).cast("long") for offset in _tile_offsets(blocks, radius)]
    neighbours = F.explode(F.array(*[F.col("tile") + m for m in moves])).alias("tile")

    at_home = fingerprints.select("fp", tile.alias("tile"))
    homes = at_home.groupBy("tile").agg(F.count(F.lit(1)).alias("n"))
    visitors = homes.select("n", neighbours).groupBy("tile").agg(F.sum("n").alias("visitors"))
    own = F.when(F.col("n") > SLICE, F.col("n")).otherwise(0)  # those of other slices visit too
    sizes = homes.join(visitors, "tile", "left").select(
        "tile", F.ceil(F.col("n") / SLICE).alias("slices"),
        F.ceil(F.greatest(F.coalesce("visitors", F.lit(0)) + own, F.lit(1)) / SLICE).alias("guest_slices"),
    )
    slice_of, guests_of = (F.pmod(F.xxhash64("fp", F.lit(i)), n) for i, n in enumerate(("slices", "guest_slices")))

    def placed(rows: DataFrame, visitor: bool, slices: Column, guests: Column) -> DataFrame:
        """Rows in the tasks that they belong to, in a tile where some are at home."""
        rows = rows.join(sizes, "tile").withColumn("slice", slices).withColumn("guests", guests)
        return rows.select("tile", "slice", "guests", "fp", F.lit(visitor).alias("visitor"))

    every_slice, every_guest = (F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1)) for n in ("slices", "guest_slices"))
    earlier = F.explode(F.filter(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1), lambda i: i < slice_of))
    tasks = (
        placed(at_home, False, slice_of, every_guest)
        .unionByName(placed(at_home.select("fp", neighbours), True, every_slice, guests_of))
        .unionByName(placed(at_home, True, earlier, guests_of))
    )
    return tasks.groupBy("tile", "slice", "guests").applyInPandas(lambda t: _compare_tile(t, radius), "a long, b long")


def _mask(start: int, end: int) -> int:
    mask = (1 << end) - (1 << start)
    return mask - (1 << 64) if mask >> 63 else mask


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, radius: int = 2
) -> DataFrame:
    """Component of every document under links of at most `radius` differing bits.

    A null or empty text has fingerprint zero, which is linked like any other. The
    component id is the smallest document id reachable, the document's own included;
    missing ids are passed over unless a component has no other. Repeated rows come out
    once each. Other input columns are not read. An empty table gives an empty result.

    Columns: doc_id, fingerprint, component_id.
    """
    prints = add_fingerprints(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), "text", shingle, "fp")
    prints = prints.select("doc_id", "fp").checkpoint()
    smallest = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")).checkpoint()
    return prints.join(with_component(smallest, radius), "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("component_first").alias("component_id")
    )


def with_component(smallest: DataFrame, radius: int) -> DataFrame:
    """Per distinct fingerprint `fp`, the smallest `first_id` of its component, as
    `component_first`."""
    linked = connected_components(fingerprint_links(smallest.select("fp"), radius))
    rooted = smallest.join(linked.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "component", F.coalesce("component", "fp")
    )
    roots = rooted.groupBy("component").agg(F.min("first_id").alias("component_first"))
    return rooted.join(roots, "component").select("fp", "component_first")
